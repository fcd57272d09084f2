"""Validate the masked inference requests that clients send to a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from seqfeed.functions.tokens import MAX_LENGTH, NO_LABEL, has_null, reject_reason
from seqfeed.vocabulary import Vocabulary


def is_well_formed(vocab: Vocabulary, max_length: int = MAX_LENGTH) -> Column:
    """Return a boolean column, never null, indicating whether a request is valid model input.

    The three arrays must have equal lengths and no nulls, the token ids must be valid, at least
    one position must be attended, and each label must be a vocabulary id at an attended position.
    """
    is_consistent = expr(
        f"""size(attention_mask) = size(input_ids) AND size(labels) = size(input_ids)
        AND array_min(attention_mask) >= 0 AND array_max(attention_mask) = 1
        AND array_max(labels) < {vocab.size}
        AND size(filter(labels, (label, i) ->
            label != {NO_LABEL} AND (label < 0 OR get(attention_mask, i) = 0))) = 0"""
    )
    has_valid_ids = reject_reason("input_ids", vocab, max_length=max_length).isNull()
    return (
        has_valid_ids
        & ~has_null("attention_mask")
        & ~has_null("labels")
        & is_consistent
    )


def get_distinct_valid_requests(requests: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Deduplicate valid requests by ``request_id``. Retries are combined before the shuffle."""
    return requests.filter(is_well_formed(vocab)).dropDuplicates(["request_id"])
