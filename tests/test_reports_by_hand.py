"""Test report queries on small inputs against manually calculated expected values."""

from datetime import UTC, datetime, timedelta
from math import e, inf, nan

import pytest

from seqfeed.queries.catalog import catalog
from tests import odd_tables
from tests.support import assert_same_rows, collect_rows


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def timestamp_at(seconds: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, **tables):
        for table_name, rows in tables.items():
            odd_tables.write(table_name, rows, tmp_path / f"{table_name}.parquet")
        return catalog()[query_name](spark, str(tmp_path))

    return run_report


def assert_rows(df, columns: str, *expected_rows: tuple) -> None:
    assert df.columns == columns.split()
    assert_same_rows(collect_rows(df), table(columns, *expected_rows))


def test_run_summary(report):
    run_log = table(
        "run_id attempt step n_tokens loss lr memory_bytes grad_norm",
        (1, 0, 0, 10, 4.0, 0.1, 100, 1.0),
        (1, 0, 1, 99, nan, 0.9, 900, 9.0),
        (1, 1, 1, 20, 3.0, 0.2, None, 2.0),
        (1, 1, 1, 20, 3.0, 0.2, None, 2.0),
        (1, 0, 5, 30, nan, 0.3, 300, inf),
        (2, 0, 0, 5, None, None, None, None),
    )
    assert_rows(
        report("run_summary", run_log=run_log),
        "run_id n_steps last_step n_tokens peak_memory_bytes mean_memory_bytes mean_grad_norm "
        "max_grad_norm n_nonfinite last_lr last_loss",
        (1, 3, 5, 60, 300, 200.0, 1.5, 2.0, 1, 0.3, 3.0),
        (2, 1, 0, 5, None, None, None, None, 0, None, None),
    )


def test_rolling_throughput(report):
    run_log = table(
        "run_id attempt step elapsed_s n_samples n_tokens",
        (1, 0, 0, 1.0, 8, 80),
        (1, 0, 1, 2.0, 1, 1),
        (1, 1, 1, 3.0, 8, 40),
        (1, 1, 7, 3.0, 8, 40),
        *((2, 0, 10 * n, n / 2, 4, n) for n in range(501)),
    )
    runs = table("run_id world_size", (1, 4), (2, 0))
    assert_rows(
        report("rolling_throughput", run_log=run_log, train_runs=runs).filter(
            "run_id = 1 OR window_size = 500"
        ),
        "run_id step window_size batches_per_s samples_per_s tokens_per_s device_samples_per_s "
        "device_tokens_per_s",
        (1, 1, 1, 0.5, 4.0, 20.0, 1.0, 5.0),
        (1, 7, 1, None, None, None, None, None),
        (2, 5000, 500, 2.0, 8.0, 501.0, None, None),
    )


def test_remaining_time(report):
    run_log = table(
        "run_id attempt step elapsed_s",
        *((1, 0, 2, 10.0), (1, 0, 6, 99.0), (1, 1, 6, 22.0), (1, 1, 12, 30.0)),
        *((2, 0, 0, 0.0), (2, 0, 1, 5.0)),
    )
    runs = table("run_id max_duration batches_per_epoch", (1, "2ep", 5), (2, "9BA", 5))
    assert_rows(
        report("remaining_time", run_log=run_log, train_runs=runs),
        "run_id step total_steps seconds_per_step remaining_s",
        *((1, 2, 10, None, None), (1, 6, 10, 3.0, 9.0), (1, 12, 10, 2.0, 0.0)),
        *((2, 0, None, None, None), (2, 1, None, 5.0, None)),
    )


def test_mlm_metrics(report):
    scored_tokens = table(
        "scorer sample_id token_pos label_id top_ids label_logprob",
        *[("a", 1, 0, 7, [7, 8], -0.5)] * 2,
        ("a", 1, 1, 8, [7, 8], -0.5),
        ("a", 1, 2, 9, [], -0.5),
        ("a", 2, 0, 7, None, -2.5),
        *[("a", 3, 0, 7, [7], -inf)] * 2,
        ("b", 1, 0, None, [7], -1.0),
    )
    assert_rows(
        report("mlm_metrics", scored_tokens=scored_tokens),
        "scorer n_samples n_targets n_skipped loss perplexity accuracy top5_accuracy",
        ("a", 2, 4, 1, 1.0, e, 0.25, 0.5),
        ("b", 0, 0, 1, None, None, None, None),
    )


def test_compare_predictions(report):
    columns = "token_pos top_ids label_logprob"
    rows_by_scorer = {
        "direct": [(0, [1], -1.0), (2, [1, 2], -1.0), (3, None, nan), (4, [1], -1.0)],
        "registered": [
            (1, [1], -1.0),
            (2, [2, 1], -1.5),
            (3, None, -1.0),
            (4, [1], -1.25),
        ]
        * 2,
        "previous": [(6, [1], -1.0)],
    }
    rows_by_scorer["direct"].append((5, [1], 0.0))
    rows_by_scorer["registered"].append((5, [1], -0.0001))
    scored_tokens = [
        row | {"scorer": scorer, "sample_id": 9}
        for scorer, rows in rows_by_scorer.items()
        for row in table(columns, *rows)
    ]
    assert_rows(
        report("compare_predictions", scored_tokens=scored_tokens),
        "sample_id token_pos status gap",
        *(
            (9, 0, "only_direct", None),
            (9, 1, "only_registered", None),
            (9, 2, "top_changed", 0.5),
        ),
        *((9, 3, "unscored", None), (9, 4, "drift", 0.25), (9, 5, "same", 0.0001)),
    )


def test_resume_points(report):
    shard_files = (".metadata", "__0_0.distcp", "__1_0.distcp")
    files = table(
        "run_id file_path size_bytes",
        (1, "a/ep0-ba2-rank0.pt", 5),
        (1, "a/ep1-ba8-rank0.pt", 0),
        (1, "a/ep1-ba9-rank0.pt.tmp", 5),
        *((1, f"a/ba4-shards/{filename}", 5) for filename in shard_files),
        *((1, f"a/ba6-shards/{filename}", 5) for filename in shard_files[:2]),
        *((2, f"b/ba3-shards/{filename}", 5) for filename in shard_files),
        (2, "b/ep0-ba03-rank0.pt", 5),
        *((3, f"c/ba1-shards/{filename}", 5) for filename in shard_files),
    )
    run_log = table(
        "run_id attempt step", (1, 0, 3), (1, 0, 4), (1, 1, 4), (1, 1, 7), (3, 0, 0)
    )
    runs = table("run_id world_size", (1, 2), (2, 2), (3, None))
    assert_rows(
        report(
            "resume_points", train_runs=runs, checkpoint_files=files, run_log=run_log
        ),
        "run_id n_complete resume_step kind steps_to_redo",
        *((1, 2, 4, "sharded", 2), (2, 1, 3, "full", 0), (3, 0, 0, None, 1)),
    )


def test_device_usage_by_epoch(report):
    gpu_util = "system/gpu_0_utilization_percentage"
    gpu_mem = "system/gpu_12_memory_usage_megabytes"
    readings = table(
        "run_id sampled_at metric reading",
        *(
            (1, timestamp_at(39), gpu_util, 1.0),
            (1, timestamp_at(40), gpu_util, 20.0),
            (1, timestamp_at(40), gpu_util, 20.0),
        ),
        *(
            (1, timestamp_at(100), gpu_util, 30.0),
            (1, timestamp_at(100), gpu_util, 70.0),
            (1, timestamp_at(100), gpu_util, nan),
        ),
        *(
            (1, timestamp_at(101), gpu_mem, 512.0),
            (1, timestamp_at(101), "system/cpu", 3.0),
            (1, timestamp_at(121), gpu_mem, 9.0),
        ),
        (2, timestamp_at(100), gpu_util, 5.0),
    )
    run_log = table(
        "run_id attempt step epoch logged_at",
        *(
            (1, 0, 5, 0, timestamp_at(100)),
            (1, 1, 2, 7, timestamp_at(100)),
            (1, 0, 6, 1, timestamp_at(120)),
        ),
    )
    assert_rows(
        report("device_usage_by_epoch", device_metrics=readings, run_log=run_log),
        "run_id epoch device n_readings mean_utilization min_utilization peak_memory_mb",
        (1, 0, 0, 3, 40.0, 20.0, None),
        (1, 1, 12, 1, None, None, 512.0),
    )
