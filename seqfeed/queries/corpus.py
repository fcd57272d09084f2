"""Queries on the dictionary, the raw corpus and its exports."""

from pyspark.sql import DataFrame, SparkSession

from seqfeed.analysis import corpus
from seqfeed.functions.scalars import sql_to_columns
from seqfeed.functions.tokens import ROW_BYTES, TOKEN_BYTES
from seqfeed.operators import ordering, samples
from seqfeed.queries.inputs import POSITIONED_CTE, VOCAB_CTE, stored_rows, vocabulary
from seqfeed.session import work_folder
from seqfeed.sources import shards
from seqfeed.sources.tables import read_table
from seqfeed.vocabulary import describe_dictionary

_MIN_SHARDS = 16


def read_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dictionary and return its size and special token ids."""
    return describe_dictionary(read_table(spark, data_dir, "token_dictionary"))


READ_VOCAB_SQL = f"""
WITH {VOCAB_CTE}
SELECT vocab_size, vocab_size - 2 AS n_genes, pad_id, mask_id FROM vocab
"""


def conform_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the corpus columns to match the export schema."""
    return samples.conform_samples(read_table(spark, data_dir, "cells"))


CONFORM_SAMPLES_SQL = """
SELECT sample_id, input_ids::INT[] AS input_ids, coalesce(length, len(input_ids)) AS length
FROM cells
"""


def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cells that are not valid model input, with a rejection reason."""
    cells = read_table(spark, data_dir, "cells")
    validated_df = samples.validate_samples(cells, vocabulary(spark, data_dir))
    return validated_df.selectExpr(
        "sample_id", "array_size(input_ids) AS n_ids", "reject_reason"
    )


VALIDATE_SAMPLES_SQL = """
SELECT sample_id, len(input_ids)::INT AS n_ids,
       CASE WHEN input_ids IS NULL THEN 'null_ids'
            WHEN len(input_ids) = 0 THEN 'empty'
            WHEN list_count(input_ids) < len(input_ids) THEN 'null_token'
            WHEN length != len(input_ids) THEN 'length_mismatch'
            WHEN len(input_ids) > 2048 THEN 'too_long'
            WHEN list_min(input_ids) < 0
              OR list_max(input_ids) >= (SELECT count(*) FROM token_dictionary) THEN 'unknown_token'
       END AS reject_reason
FROM cells
"""


def shuffle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell its position in a seeded shuffle of the corpus."""
    return ordering.shuffle_samples(read_table(spark, data_dir, "cells")).select(
        "sample_id", "pos"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus deterministically into train and test sets of exact size."""
    cells = read_table(spark, data_dir, "cells")
    return ordering.train_test_split(cells).select("sample_id", "split", "pos")


def write_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus in order to about 16 or more shards and return per-shard statistics."""
    cells = read_table(spark, data_dir, "cells").filter("input_ids IS NOT NULL")
    bytes_sql = (
        f"{ROW_BYTES} * count(*) + {TOKEN_BYTES} * coalesce(sum(size(input_ids)), 0)"
    )
    ((total_bytes,),) = cells.selectExpr(bytes_sql).collect()
    shard_bytes = min(shards.SHARD_BYTES, max(1, -(-total_bytes // _MIN_SHARDS)))
    path = work_folder(spark, "shards")
    shards.write_shards(samples.conform_samples(cells), path, shard_bytes)
    return (
        shards.read_shards(spark, path)
        .groupBy("shard")
        .agg(
            *sql_to_columns(
                "min(sample_id) AS first_sample_id",
                "max(sample_id) AS last_sample_id",
                "count(*) AS n_samples",
                "sum(size(input_ids)) AS n_tokens",
                f"{bytes_sql} AS n_bytes",
            )
        )
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with the row, token and byte counts and position range of each shard."""
    return shards.shard_manifest(stored_rows(spark, data_dir))


SHARD_MANIFEST_SQL = f"""
WITH {POSITIONED_CTE}
SELECT split, shard, count(*) AS n_samples, sum(n_tokens)::BIGINT AS n_tokens,
       sum(8 + 4 * n_tokens)::BIGINT AS n_bytes, min(pos) AS first_pos, max(pos) AS last_pos
FROM positioned GROUP BY split, shard
"""


def audit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid and missing rows in each shard of an export."""
    return corpus.audit_shards(
        stored_rows(spark, data_dir), vocabulary(spark, data_dir)
    )


AUDIT_SHARDS_SQL = f"""
WITH {VOCAB_CTE}
SELECT split, shard, count(*) AS n_samples,
       count(*) FILTER (len(input_ids) = 0) AS n_empty,
       count(*) FILTER (len(input_ids) > 2048) AS n_too_long,
       count(*) FILTER (list_min(input_ids) < 0
                        OR list_max(input_ids) >= (SELECT vocab_size FROM vocab)) AS n_unknown,
       count(*) FILTER (list_has_any(input_ids, (SELECT [pad_id, mask_id] FROM vocab)))
           AS n_special,
       count(*) FILTER (length != len(input_ids)) AS n_wrong_length,
       max(shard_row)::BIGINT + 1 - count(DISTINCT shard_row) AS n_lost
FROM shard_rows GROUP BY split, shard
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rows, tokens and lengths for the corpus and for each study."""
    return corpus.dataset_summary(read_table(spark, data_dir, "cells"))


DATASET_SUMMARY_SQL = """
SELECT IF(grouping(study_id) = 1, 'all', 'study') AS scope, study_id, count(*) AS n_samples,
       count(*) - count(input_ids) AS n_null, coalesce(sum(len(input_ids)), 0)::BIGINT AS n_tokens,
       min(len(input_ids))::INT AS min_length, max(len(input_ids))::INT AS max_length,
       avg(len(input_ids)) AS mean_length
FROM cells GROUP BY ROLLUP (study_id)
"""


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of cells and tokens within each sequence length limit."""
    return corpus.length_histogram(read_table(spark, data_dir, "cells"))


LENGTH_HISTOGRAM_SQL = """
WITH bins AS (
    SELECT (64 * ceil(len(input_ids) / 64))::INT AS up_to, count(*) AS n_samples,
           sum(len(input_ids))::BIGINT AS n_tokens
    FROM cells WHERE input_ids IS NOT NULL GROUP BY up_to)
SELECT *, sum(n_samples) OVER (ORDER BY up_to) / sum(n_samples) OVER () AS samples_share,
       sum(n_tokens) OVER (ORDER BY up_to) / nullif(sum(n_tokens) OVER (), 0) AS tokens_share
FROM bins
"""


def gene_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's frequency and mean position, including genes that never occur."""
    dictionary = read_table(spark, data_dir, "token_dictionary")
    return corpus.gene_frequencies(read_table(spark, data_dir, "cells"), dictionary)


GENE_FREQUENCIES_SQL = """
WITH tokens AS (
    SELECT sample_id, unnest(input_ids) AS id, generate_subscripts(input_ids, 1) - 1 AS pos
    FROM cells)
SELECT token_id, token, count(pos) AS n_occurrences, count(DISTINCT sample_id) AS n_cells,
       count(*) FILTER (pos = 0) AS n_first, avg(pos) AS mean_pos
FROM token_dictionary LEFT JOIN tokens ON id = token_id GROUP BY token_id, token
"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the length and token distributions of an export's train and test splits."""
    return corpus.compare_split_distributions(stored_rows(spark, data_dir))


SPLIT_BALANCE_SQL = """
WITH sizes AS (
    SELECT len(input_ids) AS size, count(*) FILTER (split = 'train') AS a,
           count(*) FILTER (split = 'test') AS b
    FROM shard_rows GROUP BY size),
ids AS (
    SELECT id, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
    FROM (SELECT split, unnest(input_ids) AS id FROM shard_rows) GROUP BY id),
size_gaps AS (
    SELECT abs(sum(a) OVER (ORDER BY size) / nullif(sum(a) OVER (), 0)
             - sum(b) OVER (ORDER BY size) / nullif(sum(b) OVER (), 0)) AS gap FROM sizes),
id_gaps AS (
    SELECT abs(a / nullif(sum(a) OVER (), 0) - b / nullif(sum(b) OVER (), 0)) AS gap FROM ids)
SELECT count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       (SELECT max(gap) FROM size_gaps) AS length_distance,
       (SELECT sum(gap) / 2 FROM id_gaps) AS token_distance,
       (SELECT count(*) FROM ids WHERE a = 0 AND b > 0) AS n_test_only_ids
FROM shard_rows
"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles for the corpus and each study, to plan batches and memory."""
    return corpus.length_quantiles(read_table(spark, data_dir, "cells"))


def approx_distinct_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct genes in each study and in the whole corpus."""
    cells = read_table(spark, data_dir, "cells")
    gene_counts_df = corpus.count_distinct_genes(cells, vocabulary(spark, data_dir))
    return gene_counts_df.withColumnRenamed("n_genes", "approx_genes")


APPROX_DISTINCT_GENES_SQL = """
WITH genes AS (
    SELECT sample_id, id FROM (SELECT sample_id, unnest(input_ids) AS id FROM cells)
    WHERE id IN (SELECT token_id FROM token_dictionary WHERE token NOT IN ('<pad>', '<mask>')))
SELECT IF(grouping(study_id) = 1, 'all', 'study') AS scope, study_id,
       count(DISTINCT sample_id) AS n_samples, count(DISTINCT id) AS approx_genes
FROM cells LEFT JOIN genes USING (sample_id) GROUP BY ROLLUP (study_id)
"""
