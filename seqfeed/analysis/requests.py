"""Reports on the masked inference requests that clients send to a model."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, size

from seqfeed.functions.scalars import sql_to_columns, utc_date
from seqfeed.functions.tokens import NO_LABEL, count_occurrences
from seqfeed.model.architecture import Model
from seqfeed.operators.masking import special_tokens_mask
from seqfeed.operators.requests import is_well_formed
from seqfeed.operators.scoring import array_mean, spread, with_predictions
from seqfeed.session import materialize
from seqfeed.vocabulary import Vocabulary

_MAX_SAMPLE = 100_000


def count_special_tokens(requests: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Flag and count the pad and mask tokens in each request with non-null ``input_ids``."""
    unique_requests = requests.filter("input_ids IS NOT NULL").dropDuplicates(
        ["request_id"]
    )
    return (
        special_tokens_mask(unique_requests, vocab)
        .select(
            "request_id",
            "special_mask",
            count_occurrences("input_ids", vocab.pad_id).alias("n_pad"),
            count_occurrences("input_ids", vocab.mask_id).alias("n_mask"),
        )
        .selectExpr("*", "size(special_mask) - n_pad - n_mask AS n_ordinary")
    )


def mask_rate_audit(requests: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Compute target selection and corruption statistics per UTC day for well-formed requests."""

    def count_targets_sql(condition: str) -> str:
        return (
            f"size(filter(labels, (label, i) -> label != {NO_LABEL} AND {condition}))"
        )

    per_request = requests.filter(is_well_formed(vocab)).select(
        "request_id",
        utc_date("sent_at").alias("sent_on"),
        count_occurrences("attention_mask", 1).alias("tokens"),
        *sql_to_columns(
            f"size(array_remove(labels, {NO_LABEL})) AS targets",
            f"{count_targets_sql(f'input_ids[i] = {vocab.mask_id}')} AS masked",
            f"{count_targets_sql(f'input_ids[i] = label AND label != {vocab.mask_id}')} AS kept",
        ),
    )
    return (
        per_request.distinct()
        .groupBy("sent_on")
        .agg(
            *sql_to_columns(
                "count(*) AS n_requests",
                "sum(tokens) AS n_tokens",
                "sum(targets) AS n_targets",
                "sum(masked) AS n_masked",
                "sum(kept) AS n_kept",
                "sum(targets - masked - kept) AS n_replaced",
                "sum(targets) / sum(tokens) AS target_rate",
                "try_divide(sum(masked), sum(targets)) AS masked_share",
            )
        )
    )


def estimate_loss_from_sample(
    requests: DataFrame,
    model: Model,
    vocab: Vocabulary,
    max_sample: int = 1280,
    seed: int = 42,
) -> DataFrame:
    """Estimate a model's loss from a simple random sample of at most half of the requests.

    The loss is a ratio of two sums over requests, so ``std_error`` uses the ratio estimator with a
    finite population correction for sampling without replacement (Cochran, 1977).
    """
    if not 0 <= max_sample <= _MAX_SAMPLE:
        raise ValueError(
            f"The sample is listed in one row, so it may be at most {_MAX_SAMPLE}"
        )
    eligible = requests.filter(is_well_formed(vocab)).filter("array_max(labels) >= 0")
    population = materialize(eligible.select("request_id").distinct())
    n_requests = population.count()
    n_sampled = min(max_sample, math.ceil(n_requests / 2))
    sampled_ids = population.orderBy(
        expr(f"xxhash64({seed}L, 'sample', request_id)")
    ).limit(n_sampled)
    sample = requests.join(broadcast(sampled_ids), "request_id").dropDuplicates(
        ["request_id"]
    )
    scored = with_predictions(spread(sample, "request_id"), model).select(
        "request_id",
        expr("double(size(predictions)) AS x"),
        (-array_mean("predictions.label_logprob") * size("predictions")).alias("y"),
    )
    population_correction = 1 - n_sampled / max(n_requests, 1)
    return scored.selectExpr(
        "sort_array(collect_list(request_id)) AS request_ids",
        "sum(y) / sum(x) AS loss",
        "avg(x) AS mean_x",
        "sum(y * y) AS yy",
        "sum(x * y) AS xy",
        "sum(x * x) AS xx",
    ).selectExpr(
        f"{n_requests}L AS n_requests",
        f"{n_sampled}L AS n_sampled",
        "request_ids",
        "loss",
        f"""sqrt(try_divide({population_correction}D * greatest(0, yy - 2 * loss * xy + loss * loss * xx),
            {n_sampled * (n_sampled - 1)})) / mean_x AS std_error""",
    )
