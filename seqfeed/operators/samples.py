"""Conform cells to the sample schema and validate them as model input."""

from pyspark.sql import DataFrame

from seqfeed.functions.tokens import MAX_LENGTH, reject_reason
from seqfeed.vocabulary import Vocabulary


def conform_samples(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """Select and cast the key, ``input_ids`` and ``length``, dropping all other columns.

    A missing length defaults to the token count. An incorrect one is left for validation to flag.
    """
    return df.selectExpr(
        f"bigint({key}) AS {key}",
        "CAST(input_ids AS array<int>) AS input_ids",
        f"coalesce({declared_length_sql(df)}, array_size(input_ids)) AS length",
    )


def to_token_counts(df: DataFrame) -> DataFrame:
    """Replace ``input_ids`` with its length, ``n_tokens``, to reduce the size of later shuffles."""
    return df.selectExpr("* EXCEPT (input_ids)", "array_size(input_ids) AS n_tokens")


def validate_samples(
    df: DataFrame, vocab: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Add ``reject_reason``, which is null for a valid cell. Rows are not repaired or truncated."""
    reason = reject_reason("input_ids", vocab, declared_length_sql(df), max_length)
    return df.withColumn("reject_reason", reason)


def filter_usable_samples(
    df: DataFrame, vocab: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Keep the rows whose token ids are valid model input, ignoring the declared length."""
    return df.filter(reject_reason("input_ids", vocab, max_length=max_length).isNull())


def filter_unusable_samples(
    df: DataFrame, vocab: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return the rows that ``filter_usable_samples`` rejects, with their ``reject_reason``."""
    reason = reject_reason("input_ids", vocab, max_length=max_length)
    return df.withColumn("reject_reason", reason).filter("reject_reason IS NOT NULL")


def declared_length_sql(df: DataFrame) -> str:
    """Return a SQL expression for the declared length, which is null without a length column."""
    return "bigint(length)" if "length" in df.columns else "bigint(NULL)"
