"""Convert a downloaded corpus into shuffled train and test shards."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from seqfeed.operators.ordering import require_unique, shuffle_tiers, train_test_split
from seqfeed.operators.samples import (
    conform_samples,
    declared_length_sql,
    validate_samples,
)
from seqfeed.session import materialize
from seqfeed.settings import CorpusSettings
from seqfeed.sources.arrow_dataset import read_arrow_dataset
from seqfeed.sources.shards import fill_dataset, finished_path, new_dataset, read_shards
from seqfeed.vocabulary import Vocabulary

_QUARANTINE_SCHEMA = (
    "sample_id bigint, input_ids array<bigint>, length bigint, reject_reason string"
)


def prepare_corpus(
    spark: SparkSession,
    source: str,
    output: str,
    vocab: Vocabulary,
    seed: int = 42,
    settings: CorpusSettings = CorpusSettings(),
) -> DataFrame:
    """Prepare the Arrow dataset folder ``source`` and return the rows of the written shards.

    A corpus without ``sample_id`` is keyed by row number.
    """
    cells = read_arrow_dataset(spark, source)
    if "sample_id" not in cells.columns:
        cells = cells.withColumnRenamed("row_ordinal", "sample_id")
    return prepare_cells(cells, output, vocab, seed, settings)


def prepare_cells(
    cells: DataFrame,
    output: str,
    vocab: Vocabulary,
    seed: int = 42,
    settings: CorpusSettings = CorpusSettings(),
) -> DataFrame:
    """Validate, shuffle, split and shard ``cells``; write invalid rows to a quarantine table.

    The corpus is read twice and shuffled once. The first pass materializes a few bytes of metadata
    per valid cell, which determine the ordering, the split and the shard boundaries.
    Fails if ``output`` already holds a completed dataset or a ``sample_id`` is null or duplicated.
    An interrupted job is safe to rerun.
    """
    spark = cells.sparkSession
    # Validate before casting the ids so the cast is not repeated in every filter predicate.
    validated_df = validate_samples(cells, vocab)
    is_valid = "reject_reason IS NULL"
    with new_dataset(spark, output) as dataset:
        metadata_df = materialize(
            validated_df.selectExpr(
                "bigint(sample_id) AS sample_id",
                f"CAST(IF({is_valid}, NULL, input_ids) AS array<bigint>) AS input_ids",
                "array_size(input_ids) AS n_tokens",
                f"{declared_length_sql(cells)} AS length",
                "reject_reason",
            )
        )
        require_unique(metadata_df, "sample_id")
        sizes_df = train_test_split(
            metadata_df.filter(is_valid), settings.test_size, seed
        )
        sizes_df = sizes_df.select("sample_id", "split", "n_tokens")
        metadata_df.filter(f"NOT {is_valid}").write.parquet(
            f"{dataset.path}/quarantine", compression="zstd"
        )
        samples = conform_samples(validated_df.filter(is_valid))
        fill_dataset(
            dataset, samples, sizes_df, shuffle_tiers(spark, seed), settings.shard_bytes
        )
        dataset.details["settings"] = {"seed": seed, "corpus": asdict(settings)}
    return read_shards(spark, output)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined cells of a prepared corpus with their rejection reasons."""
    quarantine_path = f"{finished_path(spark, output)}/quarantine"
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(quarantine_path)
