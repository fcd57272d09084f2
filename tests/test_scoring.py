"""Test scoring queries against a row-by-row reference implementation of the encoder."""

import math

import numpy as np
import pytest
from seqfeed.queries import scoring
from seqfeed.sources.tables import read_table
from tests.odd_tables import VOCAB, model, write
from tests.support import (
    assert_same_rows,
    reference_forward_pass,
    is_valid_sequence,
    is_valid,
    reference_logprobs,
    reference_masking,
    mean_loss,
    collect_rows,
    targets,
    well_formed,
)

FLOAT32_TOLERANCE = 1e-5


@pytest.fixture(scope="module")
def requests(odd):
    return well_formed(odd["score_requests"])


@pytest.fixture(scope="module")
def held_out(odd):
    rows = [
        r
        for r in odd["shard_rows"]
        if r["split"] == "test" and is_valid_sequence(r["input_ids"])
    ]
    return [
        {**row, **dict(zip(("input_ids", "labels"), reference_masking(row)))}
        for row in rows
    ]


def expected_inference_row(checkpoint, row):
    return {
        "sample_id": row["sample_id"],
        "n_tokens": len(row["input_ids"]),
        "masked_ids": row["input_ids"],
        "labels": row["labels"],
        "predicted_ids": reference_logprobs(model(checkpoint), row["input_ids"])
        .argmax(axis=1)
        .tolist(),
        "loss": mean_loss(model(checkpoint), [row]),
    }


def expected_metrics(checkpoint, rows):
    scored_targets = [
        target for row in rows for target in targets(model(checkpoint), row)
    ]
    ranks = np.array(
        [(logprobs > logprobs[label]).sum() for _, label, logprobs in scored_targets]
    )
    loss = -np.mean([logprobs[label] for _, label, logprobs in scored_targets])
    return {
        "checkpoint_name": checkpoint,
        "n_targets": len(scored_targets),
        "loss": loss,
        "perplexity": math.exp(loss),
        "accuracy": np.mean(ranks < 1),
        "top5_accuracy": np.mean(ranks < 5),
    }


def score_attended_tokens(checkpoint, request):
    """Return the token IDs and log-probabilities at a request's attended positions."""
    attended_positions = np.flatnonzero(request["attention_mask"])
    logprobs = reference_logprobs(
        model(checkpoint), request["input_ids"], request["attention_mask"]
    )
    return (
        np.array(request["input_ids"])[attended_positions],
        logprobs[attended_positions],
    )


def test_full_checkpoint_and_registered_model_scores_match(spark, odd_dir, held_out):
    rows = collect_rows(scoring.infer_full_checkpoint(spark, odd_dir))
    assert [row.pop("reloaded_loss") for row in rows] == [row["loss"] for row in rows]
    assert_same_rows(
        rows,
        [expected_inference_row("ep10", row) for row in held_out],
        FLOAT32_TOLERANCE,
    )


def test_sharded_checkpoint_inference_matches_reference(spark, odd_dir, held_out):
    rows = collect_rows(scoring.infer_sharded_checkpoint(spark, odd_dir))
    assert_same_rows(
        rows,
        [expected_inference_row("sharded", row) for row in held_out],
        FLOAT32_TOLERANCE,
    )


def test_evaluation_averages_over_targets(spark, odd_dir, held_out):
    counts = {
        "n_samples": len(held_out),
        "n_tokens": sum(len(row["labels"]) for row in held_out),
    }
    expected = [
        {**expected_metrics(name, held_out), **counts} for name in ("ep5", "ep10")
    ]
    for row in expected:
        del row["top5_accuracy"]
    assert_same_rows(
        collect_rows(scoring.evaluate_model(spark, odd_dir)),
        expected,
        FLOAT32_TOLERANCE,
    )


def test_all_checkpoints_are_compared_on_the_same_requests(spark, odd_dir, requests):
    kinds = {"ep5": "full", "ep10": "full", "sharded": "sharded"}
    expected = [
        {"kind": kind, **expected_metrics(name, requests)}
        for name, kind in kinds.items()
    ]
    actual = collect_rows(scoring.compare_checkpoints(spark, odd_dir))
    assert_same_rows(actual, expected, FLOAT32_TOLERANCE)


def test_returns_top5_genes_per_target(spark, odd, odd_dir, requests):
    id_to_token = {
        entry["token_id"]: entry["token"] for entry in odd["token_dictionary"]
    }
    expected = [
        {
            "request_id": request["request_id"],
            "token_pos": token_pos,
            "place": rank,
            "token_id": token_id,
            "token": id_to_token[token_id],
            "logprob": logprobs[token_id],
            "label_id": label,
            "label_logprob": logprobs[label],
        }
        for request in requests
        for token_pos, label, logprobs in targets(model("ep10"), request)
        for rank, token_id in enumerate(np.argsort(-logprobs)[:5].tolist(), 1)
    ]
    assert_same_rows(
        collect_rows(scoring.score_samples(spark, odd_dir)), expected, FLOAT32_TOLERANCE
    )


def test_predicts_token_at_every_attended_position(spark, odd_dir, requests):
    expected = []
    for request in requests:
        ids, logprobs = score_attended_tokens("ep10", request)
        expected.append(
            {
                "request_id": request["request_id"],
                "n_positions": len(ids),
                "predicted_ids": logprobs.argmax(axis=1).tolist(),
                "mean_top_logprob": logprobs.max(axis=1).mean(),
                "mean_input_logprob": logprobs[range(len(ids)), ids].mean(),
            }
        )
    actual = collect_rows(scoring.score_all_positions(spark, odd_dir))
    assert_same_rows(actual, expected, FLOAT32_TOLERANCE)


def test_each_registered_version_fills_masked_tokens(spark, odd_dir, requests):
    expected = []
    for version, checkpoint in enumerate(("ep5", "ep10"), 1):
        for request in requests:
            ids, logprobs = score_attended_tokens(checkpoint, request)
            masked = ids == VOCAB.mask_id
            expected.append(
                {
                    "request_id": request["request_id"],
                    "model_version": version,
                    "filled_ids": np.where(
                        masked, logprobs.argmax(axis=1), ids
                    ).tolist(),
                    "n_filled": int(masked.sum()),
                    "mean_logprob": (
                        logprobs[masked].max(axis=1).mean() if masked.any() else None
                    ),
                }
            )
    assert_same_rows(
        collect_rows(scoring.register_model(spark, odd_dir)),
        expected,
        FLOAT32_TOLERANCE,
    )


def test_scores_raw_corpus_with_registered_model(spark, odd, odd_dir):
    inference_columns = ["n_tokens", "masked_ids", "labels", "predicted_ids", "loss"]
    expected = []
    for cell in odd["cells"]:
        row = {"sample_id": cell["sample_id"], **dict.fromkeys(inference_columns)}
        if is_valid(cell):
            row = expected_inference_row(
                "ep10",
                cell | dict(zip(("input_ids", "labels"), reference_masking(cell))),
            )
            pred_label_pairs = zip(row["predicted_ids"], row["labels"])
            row["predicted_ids"] = [
                pred for pred, label in pred_label_pairs if label != -100
            ]
        expected.append(row | {"model_version": 2, "rejected": not is_valid(cell)})
    scores_df = scoring.score_new_corpus(spark, odd_dir)
    scores_df = scores_df.selectExpr(
        "* EXCEPT (reject_reason)", "reject_reason IS NOT NULL AS rejected"
    )
    assert_same_rows(collect_rows(scores_df), expected, FLOAT32_TOLERANCE)


def test_embeds_valid_cells_by_mean_pooling_gene_hidden_states(spark, odd, tmp_path):
    pad_only_cell = {
        "sample_id": -1,
        "input_ids": [VOCAB.pad_id],
        "length": 1,
        "study_id": None,
    }
    tables = odd | {"cells": [*odd["cells"], pad_only_cell]}
    for name in ("cells", "token_dictionary", "full_weights"):
        write(name, tables[name], tmp_path / f"{name}.parquet")
    embeddings = {
        row.sample_id: row
        for row in scoring.embed_cells(spark, str(tmp_path)).collect()
    }
    for cell in filter(is_valid, tables["cells"]):
        row, ids = embeddings.pop(cell["sample_id"]), cell["input_ids"]
        states = reference_forward_pass(model("ep10"), ids)[0][
            ~np.isin(ids, [VOCAB.pad_id, VOCAB.mask_id])
        ]
        assert (row.study_id, row.n_genes) == (cell["study_id"], len(states))
        assert row.embedding == (
            pytest.approx(states.mean(0), abs=1e-5) if len(states) else None
        )
    assert not embeddings
