"""Validate sketch, sampling and bootstrap estimates against reference values."""

import math
from collections import defaultdict

import numpy as np
import pytest

from seqfeed.analysis.predictions import bootstrap_loss_gap
from seqfeed.analysis.requests import estimate_loss_from_sample
from seqfeed.queries import corpus, predictions, runs, scoring
from seqfeed.sources.tables import read_table
from tests.odd_tables import VOCAB, model
from tests.support import targets, well_formed


def assert_quantiles(rows, groups, percentiles):
    """Check (key 1, key 2, percentile, count, estimate) rows against each group's values."""
    assert len(rows) == len(groups) * len(percentiles)
    assert {row[:3] for row in rows} == {
        (*key, pct) for key in groups for pct in percentiles
    }
    for *key, pct, count, estimate in rows:
        values = np.array(groups[tuple(key)])
        assert count == len(values) and estimate in values
        assert 100 * np.mean(values < estimate) <= pct + 1
        assert 100 * np.mean(values <= estimate) >= pct - 1


def test_length_quantiles_are_within_one_percent(spark, odd, odd_dir):
    groups = defaultdict(list)
    for cell in odd["cells"]:
        if cell["input_ids"] is not None:
            groups["all", None].append(len(cell["input_ids"]))
            groups["study", cell["study_id"]].append(len(cell["input_ids"]))
    rows = corpus.approx_length_quantiles(spark, odd_dir).collect()
    assert_quantiles(rows, groups, (10, 25, 50, 75, 90, 95))


def test_step_time_quantiles_are_within_one_percent(spark, odd, odd_dir):
    run_configs = {
        r["run_id"]: (r["world_size"], r["train_batch_size"]) for r in odd["train_runs"]
    }
    elapsed = {
        (r["run_id"], r["attempt"], r["step"]): r["elapsed_s"] for r in odd["run_log"]
    }
    groups = defaultdict(list)
    for (run_id, attempt, step), end in elapsed.items():
        seconds = end - elapsed.get((run_id, attempt, step - 1), math.inf)
        if seconds > 0 and None not in run_configs.get(run_id, [None]):
            groups[run_configs[run_id]].append(seconds)
    assert_quantiles(
        runs.approx_step_times(spark, odd_dir).collect(), groups, (50, 90, 95)
    )


def test_sampled_loss_matches_reference_with_calibrated_standard_error(
    spark, odd, odd_dir
):
    losses = {
        request["request_id"]: [
            -logprobs[label] for _, label, logprobs in request_targets
        ]
        for request in well_formed(odd["score_requests"])
        if (request_targets := targets(model("ep10"), request))
    }

    def compute_mean_loss(request_ids):
        return np.concatenate([losses[request_id] for request_id in request_ids]).mean()

    (row,) = scoring.sampled_evaluation(spark, odd_dir).collect()
    assert (row.n_requests, row.n_sampled) == (len(losses), math.ceil(len(losses) / 2))
    assert (
        row.request_ids == sorted(set(row.request_ids))
        and len(row.request_ids) == row.n_sampled
    )
    assert row.loss == pytest.approx(compute_mean_loss(row.request_ids), rel=1e-5)
    rng = np.random.default_rng(0)
    resampled = [
        compute_mean_loss(rng.choice(list(losses), row.n_sampled, replace=False))
        for _ in range(500)
    ]
    assert 0.5 < row.std_error / np.std(resampled) < 2


@pytest.mark.parametrize("size", [0, 1])
def test_standard_error_is_null_for_sample_size_below_two(spark, odd_dir, size):
    requests_df = read_table(spark, odd_dir, "score_requests")
    (row,) = estimate_loss_from_sample(
        requests_df, model("ep10"), VOCAB, max_sample=size
    ).collect()
    assert (len(row.request_ids), row.loss is None, row.std_error) == (
        size,
        size == 0,
        None,
    )


def test_bootstrap_interval_matches_classic_resampling(spark, odd, odd_dir):
    valid_logprobs = {
        (row["scorer"], row["sample_id"], row["token_pos"]): row["label_logprob"]
        for row in odd["scored_tokens"]
        if None not in (row["label_id"], row["label_logprob"])
        and math.isfinite(row["label_logprob"])
    }
    loss_gaps = defaultdict(list)
    for (scorer, sample_id, token_pos), logprob in valid_logprobs.items():
        if scorer == "direct" and ("previous", sample_id, token_pos) in valid_logprobs:
            loss_gaps[sample_id].append(
                logprob - valid_logprobs["previous", sample_id, token_pos]
            )
    sums, counts = np.array(
        [(sum(values), len(values)) for values in loss_gaps.values()]
    ).T
    draws = np.random.default_rng(0).integers(len(sums), size=(20_000, len(sums)))
    low, high = np.percentile(
        sums[draws].sum(axis=1) / counts[draws].sum(axis=1), [2.5, 97.5]
    )

    (row,) = predictions.bootstrap_loss_gap(spark, odd_dir).collect()
    assert row[:3] == (
        len(sums),
        counts.sum(),
        pytest.approx(sums.sum() / counts.sum()),
    )
    assert row[3:] == pytest.approx((low, high), abs=(high - low) / 5)
    scored_df = read_table(spark, odd_dir, "scored_tokens")
    assert tuple(bootstrap_loss_gap(scored_df.repartition(5)).first()) == pytest.approx(
        tuple(row)
    )
    assert bootstrap_loss_gap(scored_df, older="absent").first() == (
        0,
        0,
        None,
        None,
        None,
    )
