"""Text table schemas and the document conventions shared by all operators.

- Documents are keyed by ``doc_id``. Rows with a null key cannot be referenced and are dropped.
- Rows that share a ``doc_id`` are deduplicated, keeping the lexicographically greatest text.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- An empty table produces an empty result with the usual schema.
- Operators read only the columns they reference, so other columns may have any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    xxhash64,
)

from seqfeed.operators.joins import broadcast_if_small
from seqfeed.session import materialize, task_count
from seqfeed.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from a directory that stores each table as ``<name>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def column(name: str) -> Column:
    """Return a column by its exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each non-null key.

    A key-only job checks for duplicates first, so tables with unique keys are not shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    row = struct(*map(column, df.columns))
    max_row = max_by(row, struct(order_col, xxhash64(row.cast("string"))))
    return non_null_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), text, *extra_cols)
    )


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a table by ``key`` if it is too small for its scan to use all cores.

    A Parquet row group is read by one task, so expensive work on a small table would have low
    parallelism. Tables with at least one file, or one row group's worth of bytes, per core are
    returned unchanged.
    """
    spark, jdf = df.sparkSession, df._jdf
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if n_bytes < n_cores * _ROW_GROUP_BYTES and 0 < len(jdf.inputFiles()) < n_cores:
        return df.repartition(task_count(spark), key)
    return df


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return (
        deduplicate_by_key(docs)
        .join(ids, "doc_id", "left_anti")
        .select(*map(column, docs.columns))
    )


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows, ordered by a hash of ``key``.

    The input is counted first, so it can be pre-filtered to a small candidate set before sorting.
    """
    key_hash = xxhash64(lit("sample"), key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash / 2.0**64 + 0.5 <= fraction).sort(key_hash).limit(size)


def held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``folds`` hash-based folds."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds == 1).alias(
        "held_out"
    )


def words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)
