"""Queries on masking and the training feed."""

from pyspark.sql import DataFrame, SparkSession

from seqfeed.analysis import batches, requests
from seqfeed.functions.tokens import NO_LABEL
from seqfeed.operators import batching, masking
from seqfeed.plans import feed
from seqfeed.queries.batches import INTERRUPTED_EPOCH
from seqfeed.queries.inputs import (
    VOCAB_CTE,
    positioned_rows,
    standard_masking,
    stored_rows,
    vocabulary,
)
from seqfeed.session import work_folder
from seqfeed.sources.tables import read_table


def feed_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate batches, tokens, padding and targets for a single-device run on the raw corpus."""
    cells = read_table(spark, data_dir, "cells")
    return batches.estimate_feed_size(cells, standard_masking(spark, data_dir))


def training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten epochs of masked, padded batches for 8 devices and return per-batch statistics."""
    df = stored_rows(spark, data_dir)
    vocab = vocabulary(spark, data_dir)
    return feed.summarize_batches(feed.run_feed(df, vocab, work_folder(spark, "feed")))


def resume_training_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the position of an interrupted run and write the remaining feed."""
    output = work_folder(spark, "feed")
    layout = batching.Layout()
    train_df = stored_rows(spark, data_dir, "train")
    steps_done = layout.steps(train_df.count()) // 2
    position = feed.FeedPosition(INTERRUPTED_EPOCH, steps_done * layout.step_rows)
    feed.save_position(spark, output, position)
    return feed.run_feed(train_df, vocabulary(spark, data_dir), output).select(
        "epoch", "sample_id", "pos", "rank_id", "batch_id", "slot", "width", "n_targets"
    )


def mlm_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 15% of each sample's genes as prediction targets, leaving the input ids unchanged."""
    labelled_df = masking.mlm_labels(
        stored_rows(spark, data_dir), standard_masking(spark, data_dir)
    )
    return labelled_df.select("sample_id", "input_ids", "labels")


def mlm_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each prediction target with its input id after MLM corruption."""
    mask_config = standard_masking(spark, data_dir)
    corrupted_df = masking.mlm_corrupt(
        masking.mlm_labels(stored_rows(spark, data_dir), mask_config), mask_config
    )
    return (
        corrupted_df.selectExpr(
            "sample_id", "posexplode_outer(arrays_zip(labels, masked_ids))"
        )
        .filter(f"col.labels != {NO_LABEL}")
        .selectExpr(
            "sample_id",
            "pos AS token_pos",
            "col.labels AS label_id",
            "col.masked_ids AS shown_id",
        )
    )


def mask_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, label and corrupt the targets of every sample for epoch 0."""
    masked_df = masking.mask_samples(
        stored_rows(spark, data_dir), standard_masking(spark, data_dir)
    )
    return masked_df.selectExpr(
        "sample_id", "bigint(size(input_ids)) AS n_tokens", "masked_ids", "labels"
    )


def collate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate each batch into input id, attention mask and label matrices for training."""
    mask_config = standard_masking(spark, data_dir)
    batched_df = batching.assign_batches(positioned_rows(spark, data_dir))
    partitioned_df = batching.repartition_by_batch(batched_df, batching.Layout())
    masked_df = masking.as_model_inputs(
        masking.mask_samples(batching.with_batch_width(partitioned_df), mask_config)
    )
    return batching.collate_batches(batching.pad_batches(masked_df, mask_config.vocab))


def mask_coverage_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each train token is selected as a target over ten epochs."""
    train_df = stored_rows(spark, data_dir, "train")
    return batches.mask_coverage(train_df, standard_masking(spark, data_dir))


def special_tokens_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the pad and mask positions of each request, which masking must never select."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests.count_special_tokens(requests_df, vocabulary(spark, data_dir))


SPECIAL_TOKENS_MASK_SQL = f"""
WITH {VOCAB_CTE},
sent AS (
    SELECT DISTINCT request_id, input_ids, (SELECT pad_id FROM vocab) AS pad_id,
           (SELECT mask_id FROM vocab) AS mask_id
    FROM score_requests WHERE input_ids IS NOT NULL)
SELECT request_id, [IF(id = pad_id OR id = mask_id, 1, 0) FOR id IN input_ids] AS special_mask,
       len([id FOR id IN input_ids IF id = pad_id])::INT AS n_pad,
       len([id FOR id IN input_ids IF id = mask_id])::INT AS n_mask,
       len([flag FOR flag IN special_mask IF flag = 0])::INT AS n_ordinary
FROM sent
"""


def mask_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit requests by day against the 15% target rate and the 80/10/10 masking rule."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests.mask_rate_audit(requests_df, vocabulary(spark, data_dir))


MASK_RATE_AUDIT_SQL = f"""
WITH {VOCAB_CTE},
tokens AS (
    SELECT request_id, timezone('UTC', sent_at)::DATE AS sent_on, unnest(input_ids) AS id,
           unnest(attention_mask) AS attended, unnest(labels) AS label,
           (SELECT vocab_size - 1 FROM vocab) AS last_id, (SELECT mask_id FROM vocab) AS mask_id
    FROM (SELECT DISTINCT * FROM score_requests)
    WHERE len(input_ids) BETWEEN 1 AND 2048
      AND len(attention_mask) = len(input_ids) AND len(labels) = len(input_ids)),
well_formed AS (
    SELECT request_id FROM tokens GROUP BY request_id
    HAVING max(attended) = 1 AND bool_and(coalesce(id BETWEEN 0 AND last_id AND attended IN (0, 1)
        AND (label = -100 OR (attended = 1 AND label BETWEEN 0 AND last_id)), false)))
SELECT sent_on, count(DISTINCT request_id) AS n_requests, sum(attended)::BIGINT AS n_tokens,
       count(*) FILTER (label != -100) AS n_targets,
       count(*) FILTER (label != -100 AND id = mask_id) AS n_masked,
       count(*) FILTER (id = label AND id != mask_id) AS n_kept,
       count(*) FILTER (label != -100 AND id != label AND id != mask_id) AS n_replaced,
       n_targets / n_tokens AS target_rate, n_masked / nullif(n_targets, 0) AS masked_share
FROM tokens JOIN well_formed USING (request_id) GROUP BY sent_on
"""
