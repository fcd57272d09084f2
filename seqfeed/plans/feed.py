"""Convert shards into the masked, padded batches that each device reads in each epoch.

Rows are shuffled before they are expanded: once if their positions are stored, twice if positions
must be computed. Epochs, masks and padding, which grow the data about a hundredfold, are added in
the write task. The output is partitioned as::

    split=train/epoch=0/rank_id=3/part=0/...parquet

so each device gets its batches in order by reading the parts in its own folder sequentially.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, expr, lit, size

from seqfeed.functions.masking import Masking
from seqfeed.functions.scalars import sql_to_columns
from seqfeed.functions.tokens import NO_LABEL, count_occurrences, has_null
from seqfeed.model.schedule import Clock
from seqfeed.operators import batching
from seqfeed.operators.masking import mask_samples
from seqfeed.operators.ordering import with_positions
from seqfeed.session import session_options, task_count
from seqfeed.settings import FeedSettings, Settings, validate_resume_settings
from seqfeed.sources.shards import SPLITS
from seqfeed.sources.versions import Version, VersionedFolder
from seqfeed.vocabulary import Vocabulary

# A task writes one file per epoch. Up to this many stay open concurrently, each buffering a row
# group; for more epochs the task sorts its rows by epoch instead.
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 16 << 20

# Writing array elements dominates the runtime. Parquet's two-level lists, which Spark uses in its
# legacy format for arrays with non-nullable elements, save a nested group per element.
# Element statistics are disabled because they would not help readers skip any data.
_WRITE_OPTIONS = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{name}.array": "false"
        for name in ("input_ids", "attention_mask", "labels")
    },
}

_PARTITION_COLUMNS = ("split", "epoch", "rank_id", "part")
_COLUMNS = {
    "split": "string",
    "epoch": "int",
    "rank_id": "int",
    "part": "bigint",
    "step": "bigint",
    "batch_id": "bigint",
    "slot": "int",
    "worker": "int",
    "microbatch": "int",
    "sample_id": "bigint",
    "pos": "bigint",
    "is_repeat": "boolean",
    "width": "int",
    "n_tokens": "bigint",
    "n_targets": "bigint",
    "n_masked": "bigint",
    "n_replaced": "bigint",
    "input_ids": "array<int>",
    "attention_mask": "array<int>",
    "labels": "array<int>",
}


@dataclass(frozen=True)
class FeedPosition:
    """Training progress: the current epoch and the number of train rows consumed in it."""

    epoch: int = 0
    rows_consumed: int = 0


def save_position(spark: SparkSession, output: str, position: FeedPosition) -> None:
    """Save the position from which the next ``run_feed`` into ``output`` resumes."""
    with VersionedFolder(spark, f"{output}/position").publish() as version:
        version.details.update(asdict(position))


def load_position(spark: SparkSession, output: str) -> FeedPosition:
    """Return the latest saved position, or the initial position if none exists."""
    version = VersionedFolder(spark, f"{output}/position").latest()
    return FeedPosition(**version.details) if version else FeedPosition()


def run_feed(
    df: DataFrame, vocab: Vocabulary, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the feed from the saved position, record its settings and return the written rows.

    Resuming requires the same seed, masking rate, dictionary and row counts as the original run.
    The batch layout may change, because the position is a row offset.
    """
    spark = df.sparkSession
    split_counts = _count_rows_by_split(df)
    start = load_position(spark, output)
    feed_folder = VersionedFolder(spark, f"{output}/batches")
    metadata = {
        "settings": asdict(settings),
        "draws": settings.draws(vocab, split_counts),
    }
    if start != FeedPosition() and (previous_version := feed_folder.latest()):
        validate_resume_settings(previous_version.details["draws"], metadata["draws"])

    write_concurrently = (
        _build_training_clock(settings, split_counts).epochs <= _MAX_OPEN_FILES
    )
    feed_df = _build_feed(
        df, vocab, settings, start, split_counts, sort_epochs=not write_concurrently
    )
    # Spark falls back to a sort-based write as soon as a task reaches the writer limit.
    options = {
        "spark.sql.maxConcurrentOutputFileWriters": write_concurrently
        * (_MAX_OPEN_FILES + 1)
    }
    with feed_folder.publish(**metadata) as version, session_options(
        spark, options | _WRITE_OPTIONS
    ):
        writer = feed_df.write.option("maxRecordsPerFile", 0).partitionBy(
            *_PARTITION_COLUMNS
        )
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            version.path, compression="zstd"
        )
    return read_feed(spark, output)


def read_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest feed. Filters on split, epoch and rank use partition pruning."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    return (
        spark.read.schema(schema)
        .parquet(_get_latest_feed_version(spark, output).path)
        .selectExpr(*_COLUMNS)
    )


def read_feed_settings(spark: SparkSession, output: str) -> dict[str, Any]:
    """Return the resolved settings of the latest feed, structured like a settings file."""
    return _get_latest_feed_version(spark, output).details["settings"]


def build_training_feed(
    df: DataFrame,
    vocab: Vocabulary,
    settings: Settings = Settings(),
    start: FeedPosition = FeedPosition(),
) -> DataFrame:
    """Return one masked, padded row per epoch and stored sample, beginning at ``start``.

    The train split repeats every epoch, in the same order but with fresh masks, for the run's
    duration in epochs or steps. The test split follows each epoch in which an evaluation
    interval ends; its ``step`` is null.
    """
    return _build_feed(df, vocab, settings, start, _count_rows_by_split(df))


def summarize_batches(feed_df: DataFrame) -> DataFrame:
    """Count samples, real and padding tokens, and targets by type for each batch in a feed."""
    return feed_df.groupBy("split", "epoch", "rank_id", "batch_id").agg(
        *sql_to_columns(
            "count(*) AS n_samples",
            "max(width) AS width",
            "sum(n_tokens) AS real_tokens",
            "sum(width - n_tokens) AS pad_tokens",
            "sum(n_targets) AS n_targets",
            "sum(n_masked) AS n_masked",
            "sum(n_replaced) AS n_replaced",
        )
    )


def _get_latest_feed_version(spark: SparkSession, output: str) -> Version:
    version = VersionedFolder(spark, f"{output}/batches").latest()
    if version is None:
        raise FileNotFoundError(f"No feed has been written to {output}")
    return version


def _count_rows_by_split(df: DataFrame) -> dict[str, int]:
    return (
        df.selectExpr(*(f"count_if(split = '{s}') AS {s}" for s in SPLITS))
        .first()
        .asDict()
    )


def _build_training_clock(settings: Settings, split_counts: Mapping[str, int]) -> Clock:
    return Clock.of(
        settings.max_duration,
        max(settings.feed.steps("train", split_counts["train"]), 1),
    )


def _build_feed(
    df: DataFrame,
    vocab: Vocabulary,
    settings: Settings,
    start: FeedPosition,
    split_counts: Mapping[str, int],
    sort_epochs: bool = False,
) -> DataFrame:
    clock = _build_training_clock(settings, split_counts)
    split_epochs = range(clock.epochs), clock.epochs_ending(settings.eval_interval)
    epochs_sql = _split_case_expr(
        *(f"array({', '.join(map(str, epochs))})" for epochs in split_epochs)
    )
    exploded_df = (
        _repartition_by_rank(
            _assign_feed_batches(df, settings.feed), settings.feed, split_counts
        )
        .selectExpr("*", f"explode(CAST({epochs_sql} AS array<int>)) AS epoch")
        .selectExpr(
            "*",
            _split_case_expr(f"epoch * {clock.per_epoch}L + batch_id", "NULL")
            + " AS step",
        )
        .filter(f"step IS NULL OR step < {clock.total}")
    )
    remaining_df = batching.resume_feed(
        exploded_df, start.epoch, expr(_split_case_expr(start.rows_consumed, 0))
    )
    if sort_epochs:
        remaining_df = remaining_df.sortWithinPartitions(*_PARTITION_COLUMNS, "pos")
    masked_df = mask_samples(
        remaining_df, Masking(vocab, settings.feed.mlm_probability, settings.seed)
    )
    if df.filter(has_null("input_ids")).isEmpty():
        # There are no nulls to remove; this only marks the elements non-nullable for the writer.
        masked_df = masked_df.withColumn("masked_ids", array_compact("masked_ids"))
    return batching.pad_batches(
        _apply_mask_with_counts(masked_df, vocab), vocab
    ).selectExpr(*_COLUMNS)


def _split_case_expr(train: str | int, test: str | int) -> str:
    return f"IF(split = 'train', {train}, {test})"


def _assign_feed_batches(df: DataFrame, settings: FeedSettings) -> DataFrame:
    """Assign the rows of both splits to ranks, batches, loader workers and microbatches."""
    if "pos" not in df.columns:
        df = with_positions(df)
    train_limit, test_limit = (settings.max_rows(split) for split in SPLITS)
    train_limit, test_limit = (
        2**62 if limit is None else limit for limit in (train_limit, test_limit)
    )
    df = df.filter(
        f"split = 'train' AND pos < {train_limit} OR split = 'test' AND pos < {test_limit}"
    )
    df = df.withColumn(
        "split_rows",
        expr(f"least(split_rows, {_split_case_expr(train_limit, test_limit)})"),
    )
    if settings.even:
        df = batching.assign_ranks(df, settings.world_size, even=True)
    else:
        df = df.withColumn("is_repeat", lit(False))
    batched_df = batching.assign_batches(
        df,
        settings.layout("train"),
        settings.drop_last,
        settings.num_workers,
        settings.eval_batch_size,
    )
    return batching.assign_microbatches(batched_df, [settings.microbatch_size])


def _repartition_by_rank(
    df: DataFrame, settings: FeedSettings, split_counts: Mapping[str, int]
) -> DataFrame:
    """Create one sorted partition per split, rank and part, and add ``width``.

    Parts are evenly sized, and small enough to fit in one file and to give every core a task.
    """
    split_steps = [
        max(settings.steps(split, split_counts[split]), 1) for split in SPLITS
    ]
    batches_per_task = -(
        -max(split_steps) * settings.world_size // task_count(df.sparkSession)
    )
    part_counts = [
        -(-n // min(batches_per_task, settings.batches_per_file)) for n in split_steps
    ]
    partition_id_sql = f"int(({_split_case_expr(0, part_counts[0])} + part) * {settings.world_size} + rank_id)"
    batch_window = (
        "PARTITION BY task, batch_id ORDER BY pos "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        df.selectExpr(
            "*",
            f"batch_id * {_split_case_expr(*part_counts)} DIV {_split_case_expr(*split_steps)} AS part",
        )
        .selectExpr("*", f"{partition_id_sql} AS task")
        .repartitionById(sum(part_counts) * settings.world_size, "task")
        .selectExpr("*", f"max(size(input_ids)) OVER ({batch_window}) AS width")
        .sortWithinPartitions("task", "batch_id", "pos")
    )


def _apply_mask_with_counts(masked_df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add per-row masking counts, then replace ``input_ids`` with ``masked_ids``."""
    mask_id = vocab.mask_id
    counts = {
        "n_targets": size("labels") - count_occurrences("labels", NO_LABEL),
        "n_masked": count_occurrences("masked_ids", mask_id)
        - count_occurrences("input_ids", mask_id),
        "n_replaced": expr(
            f"size(filter(masked_ids, (id, i) -> id != input_ids[i] AND id != {mask_id}))"
        ),
    }
    counted_df = masked_df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return counted_df.drop("input_ids").withColumnRenamed("masked_ids", "input_ids")
