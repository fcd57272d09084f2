"""Evaluate and compare the prediction logs of scoring runs.

Logs may contain duplicate rows. Each report projects the columns it needs before deduplicating,
so duplicates are combined map-side and the shuffled rows stay small.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, when

from seqfeed.functions.scalars import sql_to_columns, finite_or_null, utc_date
from seqfeed.operators.joins import fits_broadcast
from seqfeed.operators.records import drop_copies
from seqfeed.session import materialize
from seqfeed.vocabulary import with_token_names

POSITION_KEY = ("sample_id", "token_pos")
DRIFT_TOLERANCE = 1e-4

# Up to this rank, Spark applies a rank filter map-side, which keeps window partitions small.
_MAX_RANK_FILTER = 1000

_TOP1_HIT_EXPR = "int(get(top_ids, 0) <=> label_id) AS hit"


def is_valid_prediction() -> Column:
    """Return a predicate for predictions with a label and a finite label log probability."""
    return expr("label_id IS NOT NULL") & finite_or_null("label_logprob").isNotNull()


def filter_by_scorer(log: DataFrame, scorer: str) -> DataFrame:
    """Return the predictions of a single scoring run."""
    return log.filter(log["scorer"] == scorer)


def join_predictions(
    first_log: DataFrame, second_log: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Full outer join two prediction logs on position. Supports batch and streaming input.

    ``a`` and ``b`` hold each log's row, or null; ``top_changed`` and ``gap`` compare them, and
    ``extra_aggs`` are additional aggregates. A single aggregation deduplicates and pairs the rows,
    whereas a regular join would need three shuffles or, when streaming, six state stores.
    """
    row_expr = "struct(top_ids, label_logprob, scored_at) AS row"
    combined = first_log.selectExpr("*", row_expr, "true AS is_first").unionByName(
        second_log.selectExpr("*", row_expr, "false AS is_first")
    )
    pair_aggs = sql_to_columns(
        "first(IF(is_first, row, NULL), true) AS a",
        "first(IF(is_first, NULL, row), true) AS b",
    )
    return (
        combined.groupBy(*POSITION_KEY)
        .agg(*pair_aggs, *extra_aggs)
        .selectExpr("*", "a.top_ids IS DISTINCT FROM b.top_ids AS top_changed")
        .withColumn(
            "gap",
            F.abs(
                finite_or_null("a.label_logprob") - finite_or_null("b.label_logprob")
            ),
        )
    )


def mlm_metrics(log: DataFrame) -> DataFrame:
    """Compute each scorer's loss, perplexity, and top-1 and top-5 accuracy over its targets."""
    targets = _select_distinct_predictions(
        log.withColumn("used", is_valid_prediction()),
        "IF(used, -label_logprob, NULL) AS loss",
        "IF(used, int(get(top_ids, 0) <=> label_id), NULL) AS hit",
        "IF(used, int(array_contains(top_ids, label_id) IS TRUE), NULL) AS near_hit",
    )
    return targets.groupBy("scorer").agg(
        *sql_to_columns(
            "count(DISTINCT nvl2(loss, sample_id, NULL)) AS n_samples",
            "count(loss) AS n_targets",
            "count_if(loss IS NULL) AS n_skipped",
            "avg(loss) AS loss",
            "exp(avg(loss)) AS perplexity",
            "avg(hit) AS accuracy",
            "avg(near_hit) AS top5_accuracy",
        )
    )


def daily_metrics(log: DataFrame) -> DataFrame:
    """Compute each scorer's loss and accuracy per UTC day. Supports batch and streaming input."""
    with_date = log.filter(is_valid_prediction()).withColumn(
        "scored_on", utc_date("scored_at")
    )
    targets = with_date.selectExpr(
        "scorer", *POSITION_KEY, "scored_on", "label_logprob", _TOP1_HIT_EXPR
    )
    return (
        drop_copies(targets, ["scorer", *POSITION_KEY])
        .groupBy("scorer", "scored_on")
        .agg(
            *sql_to_columns(
                "count(*) AS n_targets",
                "sum(hit) AS n_hits",
                "-avg(label_logprob) AS loss",
                "exp(-avg(label_logprob)) AS perplexity",
                "sum(hit) / count(*) AS accuracy",
            )
        )
    )


def compare_predictions(
    log: DataFrame,
    first_scorer: str = "direct",
    second_scorer: str = "registered",
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Compare two scorers at each position and classify any mismatch."""
    pairs = join_predictions(
        filter_by_scorer(log, first_scorer), filter_by_scorer(log, second_scorer)
    )
    status = (
        when(expr("b IS NULL"), f"only_{first_scorer}")
        .when(expr("a IS NULL"), f"only_{second_scorer}")
        .when(col("top_changed"), "top_changed")
        .when(expr("gap IS NULL"), "unscored")
        .when(col("gap") > tolerance, "drift")
        .otherwise("same")
    )
    return pairs.select(*POSITION_KEY, status.alias("status"), "gap")


def gene_metrics(
    log: DataFrame, dictionary: DataFrame, scorer: str = "direct"
) -> DataFrame:
    """Compute each gene's loss, recall and most frequent misprediction for one scorer."""
    valid_predictions = filter_by_scorer(log, scorer).filter(is_valid_prediction())
    confusion_matrix = (
        _select_distinct_predictions(
            valid_predictions, "label_id", "label_logprob", "get(top_ids, 0) AS guess"
        )
        .groupBy("label_id", "guess")
        .agg(*sql_to_columns("count(*) AS n", "-sum(label_logprob) AS losses"))
    )
    # Each confusion matrix entry counts once for its true label and once for its predicted label.
    label_filter = "FILTER (WHERE side = 0)"
    error_filter = "FILTER (WHERE side = 0 AND guess != gene)"
    gene_stats = (
        confusion_matrix.selectExpr(
            "*", "posexplode(array(label_id, guess)) AS (side, gene)"
        )
        .groupBy("gene")
        .agg(
            *sql_to_columns(
                f"sum(n) {label_filter} AS n_targets",
                f"sum(losses) {label_filter} AS losses",
                f"sum(IF(guess = gene, n, 0)) {label_filter} AS hits",
                "sum(side * n) AS n_predicted",
                f"min_by(guess, struct(-n, guess)) {error_filter} AS confused_with",
                f"max(n) {error_filter} AS n_confused",
            )
        )
        .filter("n_targets > 0")
    )
    return with_token_names(gene_stats, dictionary, "gene").selectExpr(
        "gene AS label_id",
        "token",
        "n_targets",
        "losses / n_targets AS loss",
        "hits / n_targets AS recall",
        "n_predicted",
        "confused_with",
        "coalesce(n_confused, 0) AS n_confused",
    )


def position_metrics(log: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute loss and accuracy by position decile within a cell, most expressed genes first."""
    targets = _select_distinct_predictions(
        log.filter(is_valid_prediction()).filter("token_pos >= 0"),
        "label_logprob",
        _TOP1_HIT_EXPR,
    )
    # Add a position bucket to the join key so a very long sample is spread across tasks.
    bucketed_lengths = samples.selectExpr(
        "sample_id", "size(input_ids) AS size"
    ).selectExpr("*", "explode(sequence(0, shiftright(size, 12))) AS stretch")
    return (
        targets.selectExpr("*", "shiftright(token_pos, 12) AS stretch")
        .join(bucketed_lengths, ["sample_id", "stretch"])
        .filter("token_pos < size")
        .groupBy("scorer", expr("int(10L * token_pos DIV size) AS decile"))
        .agg(
            *sql_to_columns(
                "count(*) AS n_targets",
                "-avg(label_logprob) AS loss",
                "avg(hit) AS accuracy",
            )
        )
    )


def prediction_calibration(log: DataFrame) -> DataFrame:
    """Compare each scorer's top-1 confidence with its accuracy across ten confidence bins."""
    with_confidence = log.withColumn(
        "confidence", exp(finite_or_null("get(top_logprobs, 0)"))
    )
    return (
        _select_distinct_predictions(
            with_confidence.dropna(subset=["label_id", "confidence"]),
            "confidence",
            _TOP1_HIT_EXPR,
        )
        .groupBy("scorer", expr("int(least(9, 10 * confidence)) AS band"))
        .agg(
            *sql_to_columns(
                "count(*) AS n_targets",
                "avg(confidence) AS mean_confidence",
                "avg(hit) AS accuracy",
            )
        )
        .selectExpr(
            "*", "n_targets / sum(n_targets) OVER (PARTITION BY scorer) AS target_share"
        )
    )


def hardest_samples(log: DataFrame, samples: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each scorer's ``top_n`` highest-loss samples with their shard locations."""
    if top_n > _MAX_RANK_FILTER:
        raise ValueError(f"At most {_MAX_RANK_FILTER} samples per scorer can be listed")
    rank_expr = "row_number() OVER (PARTITION BY scorer ORDER BY loss DESC, sample_id)"
    top_samples = materialize(
        _select_distinct_predictions(log.filter(is_valid_prediction()), "label_logprob")
        .groupBy("scorer", "sample_id")
        .agg(
            *sql_to_columns(
                "count(*) AS n_targets",
                "-avg(label_logprob) AS loss",
                "min_by(token_pos, struct(label_logprob, token_pos)) AS worst_pos",
            )
        )
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {top_n}")
        .drop("place")
    )
    locations = samples.select("sample_id", "shard", "shard_row")
    if fits_broadcast(top_samples):
        locations = locations.join(
            broadcast(top_samples.select("sample_id")), "sample_id", "left_semi"
        )
    return top_samples.join(locations, "sample_id", "left").select(
        *top_samples.columns, "shard", "shard_row"
    )


def bootstrap_loss_gap(
    log: DataFrame,
    newer: str = "direct",
    older: str = "previous",
    n_resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Compute the loss reduction from ``older`` to ``newer``, with a 95% bootstrap interval.

    Whole samples are resampled because targets within a cell are not independent. Each sample gets
    an independent Poisson weight per resample (Hanley and MacGibbon, 2006), so all resamples are
    computed in one pass and each task emits one row per resample.
    """

    def scorer_logprob(scorer: str) -> Column:
        return F.max(when(log["scorer"] == scorer, log["label_logprob"]))

    sample_gains = (
        log.filter(log["scorer"].isin(newer, older) & is_valid_prediction())
        .groupBy(*POSITION_KEY)
        .agg((scorer_logprob(newer) - scorer_logprob(older)).alias("gain"))
        .filter("gain IS NOT NULL")
        .groupBy("sample_id")
        .agg(*sql_to_columns("sum(gain) AS gain", "count(*) AS pairs"))
    )
    # Resample 0 gives every sample weight 1, so it yields the observed statistics.
    observed_filter = "FILTER (WHERE resample = 0)"
    bootstrap_filter = "FILTER (WHERE resample > 0)"
    return (
        sample_gains.selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .selectExpr("*", f"xxhash64({seed}L, sample_id, resample) AS draw")
        .selectExpr("*", f"IF(resample = 0, 1, {_poisson_count_sql('draw')}) AS weight")
        .groupBy("resample")
        .agg(
            *sql_to_columns(
                "count(*) AS n_samples",
                "sum(weight * pairs) AS n_pairs",
                "try_divide(sum(weight * gain), sum(weight * pairs)) AS gap",
            )
        )
        .selectExpr(
            f"coalesce(max(n_samples) {observed_filter}, 0) AS n_samples",
            f"coalesce(max(n_pairs) {observed_filter}, 0) AS n_pairs",
            f"max(gap) {observed_filter} AS loss_gap",
            f"percentile(gap, 0.025) {bootstrap_filter} AS gap_low",
            f"percentile(gap, 0.975) {bootstrap_filter} AS gap_high",
        )
    )


def _select_distinct_predictions(log: DataFrame, *exprs: str) -> DataFrame:
    return log.selectExpr("scorer", *POSITION_KEY, *exprs).distinct()


def _poisson_count_sql(draw: str, max_count: int = 12) -> str:
    """Return SQL that maps a uniform 64-bit ``draw`` to a Poisson count with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(max_count))
    cases = (
        f"WHEN {draw} < {int(cumulative_prob * 2**64) - 2**63}L THEN {count}"
        for count, cumulative_prob in enumerate(cdf)
    )
    return f"CASE {' '.join(cases)} ELSE {max_count} END"
