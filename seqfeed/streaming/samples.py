"""Streaming jobs that validate cells, mask shards and score requests as files arrive."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from seqfeed.functions.masking import Masking
from seqfeed.functions.tokens import count_occurrences
from seqfeed.model.architecture import Model
from seqfeed.operators.masking import mask_samples
from seqfeed.operators.records import drop_copies
from seqfeed.operators.requests import is_well_formed
from seqfeed.operators.samples import validate_samples
from seqfeed.operators.scoring import array_mean, with_predictions
from seqfeed.sources.versions import VersionedTable
from seqfeed.streaming.files import append_rows, start
from seqfeed.vocabulary import Vocabulary


def stream_shards(
    rows: DataFrame, masking: Masking, output: str, interval: str | None = None
) -> StreamingQuery:
    """Mask the training rows of incoming shards, producing the same masks as the batch job."""
    masked_df = mask_samples(rows.filter("split = 'train'"), masking).selectExpr(
        "sample_id",
        "shard",
        "shard_row",
        "bigint(size(input_ids)) AS n_tokens",
        "masked_ids",
        "labels",
    )
    return append_rows(masked_df, output, interval)


def stream_score_requests(
    requests: DataFrame,
    model: Model,
    vocab: Vocabulary,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request once, deduplicating retries however late. State stores only request ids.

    Malformed requests do not fail the stream. They are quarantined in the ``status=rejected``
    partition, with the original payload in ``rejected_request``.
    """
    payload_expr = "struct(sent_at, input_ids, attention_mask, labels)"
    validated_df = drop_copies(requests, ["request_id"]).withColumn(
        "fit", is_well_formed(vocab)
    )
    responses_df = with_predictions(
        validated_df, model, labels=expr("IF(fit, labels, NULL)")
    ).select(
        "request_id",
        expr("IF(fit, 'scored', 'rejected') AS status"),
        when(col("fit"), count_occurrences("attention_mask", 1))
        .cast("bigint")
        .alias("n_tokens"),
        expr("bigint(array_size(predictions)) AS n_targets"),
        (-array_mean("predictions.label_logprob")).alias("loss"),
        expr(f"IF(fit, NULL, {payload_expr}) AS rejected_request"),
    )
    return append_rows(responses_df, output, interval, partition_by=["status"])


def stream_validate_cells(
    cells: DataFrame, vocab: Vocabulary, output: str, interval: str | None = None
) -> StreamingQuery:
    """Route cells to the ``accepted`` or ``quarantine`` table and maintain per-study ``counts``.

    Input files are read once for all three tables. Each table tracks its last committed batch id,
    so retrying a partially written batch completes it without duplicating rows.
    """
    spark = cells.sparkSession
    accepted_table = VersionedTable(spark, f"{output}/accepted")
    quarantine_table = VersionedTable(spark, f"{output}/quarantine")
    counts_table = VersionedTable(spark, f"{output}/counts", ["study_id", "verdict"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted_table.write(
                batch_df.filter("verdict = 'valid'").drop("verdict"), batch_id
            )
            quarantine_table.write(batch_df.filter("verdict != 'valid'"), batch_id)
            counts_table.write(
                _compute_updated_counts(batch_df, counts_table), batch_id
            )
        finally:
            batch_df.unpersist()

    validated_df = validate_samples(cells, vocab).selectExpr(
        "* EXCEPT (reject_reason)", "coalesce(reject_reason, 'valid') AS verdict"
    )
    return start(
        spark, validated_df.writeStream.foreachBatch(write_batch), output, interval
    )


def _compute_updated_counts(
    batch_df: DataFrame, counts_table: VersionedTable
) -> DataFrame:
    """Return updated totals for each ``(study_id, verdict)`` key in ``batch_df``."""
    counts_df = batch_df.selectExpr(
        "study_id",
        "verdict",
        "1L AS n_samples",
        "coalesce(array_size(input_ids), 0) AS n_tokens",
        "true AS is_new",
    )
    if counts_table.exists():
        counts_df = counts_df.unionByName(
            counts_table.read().selectExpr("*", "false AS is_new")
        )
    return (
        counts_df.groupBy("study_id", "verdict")
        .agg(
            expr("sum(n_samples) AS n_samples"),
            expr("sum(n_tokens) AS n_tokens"),
            expr("any(is_new) AS is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
