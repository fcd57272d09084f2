"""Shared query inputs and their equivalent SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession

from seqfeed.functions.masking import Masking
from seqfeed.operators.ordering import with_positions
from seqfeed.operators.requests import get_distinct_valid_requests
from seqfeed.operators.samples import to_token_counts
from seqfeed.sources.tables import read_table
from seqfeed.vocabulary import Vocabulary

VOCAB_CTE = """vocab AS (
    SELECT count(*) AS vocab_size,
           max(token_id) FILTER (token = '<pad>') AS pad_id,
           max(token_id) FILTER (token = '<mask>') AS mask_id
    FROM token_dictionary)"""

POSITIONED_CTE = """positioned AS (
    SELECT *, len(input_ids) AS n_tokens,
           row_number() OVER (PARTITION BY split ORDER BY shard, shard_row) - 1 AS pos,
           count(*) OVER (PARTITION BY split) AS n
    FROM shard_rows)"""

BATCHED_CTE = f"""{POSITIONED_CTE}, batched AS (
    SELECT *, (pos % 8)::INT AS rank_id, pos // 128 AS batch_id, (pos // 8 % 16)::INT AS slot,
           (count(*) OVER batch)::INT AS batch_rows, (max(n_tokens) OVER batch)::INT AS width
    FROM positioned
    WINDOW batch AS (PARTITION BY split, pos % 8, pos // 128))"""


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.of(read_table(spark, data_dir, "token_dictionary"))


def standard_masking(spark: SparkSession, data_dir: str) -> Masking:
    return Masking(vocabulary(spark, data_dir))


def stored_rows(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    df = read_table(spark, data_dir, "shard_rows")
    return df if split is None else df.filter(f"split = '{split}'")


def positioned_rows(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return with_positions(stored_rows(spark, data_dir, split))


def positioned_sizes(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return with_positions(to_token_counts(stored_rows(spark, data_dir, split)))


def read_valid_requests(
    spark: SparkSession, data_dir: str, vocab: Vocabulary
) -> DataFrame:
    return get_distinct_valid_requests(
        read_table(spark, data_dir, "score_requests"), vocab
    )
