"""Column expressions for token id arrays. String arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, concat, expr, lit, size, when

from seqfeed.vocabulary import Vocabulary

MAX_LENGTH = 2048
NO_LABEL = -100

# Logical size of a stored row: a 64-bit length plus 32 bits per id.
ROW_BYTES = 8
TOKEN_BYTES = 4


def has_null(ids: str) -> Column:
    """Return whether the array is null or contains a null."""
    # array_contains on an absent value returns null only if there is a null. Unlike exists(), it
    # supports codegen. The second call copies the array, but only runs on invalid rows.
    return expr(
        f"array_contains({ids}, -1) IS NOT FALSE AND array_contains({ids}, {-(2**63)}L) IS NULL"
    )


def has_unknown_id(ids: str, vocab: Vocabulary) -> Column:
    """Return whether the array contains an out-of-vocabulary id."""
    return expr(
        f"coalesce(array_min({ids}) < 0 OR array_max({ids}) >= {vocab.size}, false)"
    )


def count_occurrences(ids: str, value: int) -> Column:
    """Count the elements of the array that equal ``value``."""
    return expr(f"size({ids}) - size(array_remove({ids}, {value}))")


def is_gene(token_id: str, vocab: Vocabulary) -> Column:
    """Return whether an id is in the vocabulary and is not a special token."""
    return expr(
        f"{token_id} >= 0 AND {token_id} < {vocab.size} "
        f"AND {token_id} NOT IN ({vocab.pad_id}, {vocab.mask_id})"
    )


def reject_reason(
    ids: str,
    vocab: Vocabulary,
    declared_length: str = "NULL",
    max_length: int = MAX_LENGTH,
) -> Column:
    """Return the first reason a sequence is invalid as model input, or null if it is valid."""
    return (
        when(expr(f"{ids} IS NULL"), "null_ids")
        .when(expr(f"size({ids}) = 0"), "empty")
        .when(has_null(ids), "null_token")
        .when(expr(f"size({ids}) != {declared_length}"), "length_mismatch")
        .when(expr(f"size({ids}) > {max_length}"), "too_long")
        .when(has_unknown_id(ids, vocab), "unknown_token")
    )


def right_pad(values: Column, width: Column, pad_value: int) -> Column:
    """Right-pad an array to ``width`` with ``pad_value``. Longer arrays are not truncated."""
    return concat(values, array_repeat(lit(pad_value), width - size(values)))


def attention_mask(n_tokens: Column, width: Column) -> Column:
    """Return ``n_tokens`` ones followed by zeros up to ``width``."""
    return concat(
        array_repeat(lit(1), n_tokens), array_repeat(lit(0), width - n_tokens)
    )
