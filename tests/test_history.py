import random
import re

import pytest

from seqfeed.plans.history import merge_run_log, read_history
from seqfeed.sources.storage import Storage
from seqfeed.sources.versions import VersionedTable
from tests.support import assert_same_rows, group_rows, collect_rows, create_table_df


def get_latest_attempts(records):
    attempts_per_step = group_rows(records, "run_id", "step").values()
    return [
        max(attempts, key=lambda record: record["attempt"])
        for attempts in attempts_per_step
    ]


def test_merge_is_atomic_and_idempotent_across_arbitrary_batches(
    spark, odd, tmp_path, monkeypatch
):
    records = random.Random(2).sample(odd["run_log"], len(odd["run_log"]))
    batches = [records[start::3] for start in range(3)]
    first_df, second_df, third_df = (
        create_table_df(spark, "run_log", batch, tmp_path / f"delivery{n}")
        for n, batch in enumerate(batches)
    )
    path = str(tmp_path / "history")

    def interrupt_write(*_):
        raise InterruptedError

    merge_run_log(first_df, path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "write_json", interrupt_write)
        merge_run_log(second_df, path)
    assert_same_rows(
        collect_rows(read_history(spark, path)), get_latest_attempts(batches[0])
    )

    for batch_df in (second_df, third_df, first_df):
        merge_run_log(batch_df, path)
    assert_same_rows(
        collect_rows(read_history(spark, path)), get_latest_attempts(records)
    )


def test_merge_reads_and_compacts_only_affected_bucket(spark, tmp_path, monkeypatch):
    def build_batch(n_runs, attempt):
        steps_df = spark.range(10 * n_runs)
        return steps_df.selectExpr(
            "id DIV 10 AS run_id", "id % 10 AS step", f"{attempt} AS attempt"
        )

    def get_buckets(files):
        return {re.search(r"_bucket=\d+", file)[0] for file in files}

    def spy_on_read(table, *args):
        scanned_files.extend(original_read(table, *args).inputFiles())
        return original_read(table, *args)

    path = str(tmp_path)
    original_read = VersionedTable.read
    scanned_files = []
    merge_run_log(build_batch(100, 0), path, n_buckets=8)
    initial_files = set(read_history(spark, path).inputFiles())
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", spy_on_read)
        patch.setattr("seqfeed.sources.versions._MAX_LAYERS", 2)
        for n_runs, attempt in ((1, 1), (0, 5), (1, 2)):
            merge_run_log(build_batch(n_runs, attempt), path)

    history_df = read_history(spark, path)
    assert len(get_buckets(initial_files)) == len(history_df.inputFiles()) == 8
    assert len(get_buckets(scanned_files)) == 1
    assert get_buckets(initial_files ^ set(history_df.inputFiles())) == get_buckets(
        scanned_files
    )
    assert dict(history_df.groupBy("attempt").count().collect()) == {0: 990, 2: 10}
