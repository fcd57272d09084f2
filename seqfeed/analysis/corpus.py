"""Profile a corpus or export: size statistics, gene usage and data quality checks.

Tokens are exploded and partially aggregated within the scan task, so shuffle size depends on the
vocabulary size rather than the token count. A skewed study or gene adds only one row per task to
the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count_if, expr, when

from seqfeed.functions.scalars import sql_to_columns, explode_quantiles, quantile_sketch
from seqfeed.functions.tokens import MAX_LENGTH, has_unknown_id, is_gene
from seqfeed.operators.running import (
    RunningAggregate,
    range_tiers,
    with_running_aggregates,
)
from seqfeed.session import materialize
from seqfeed.vocabulary import Vocabulary

_SCOPE_EXPR = "IF(grouping(study_id) = 1, 'all', 'study') AS scope"


def dataset_summary(cells: DataFrame) -> DataFrame:
    """Compute row counts, token counts and length statistics per study and overall (``all``)."""
    study_stats = (
        cells.selectExpr("study_id", "array_size(input_ids) AS size")
        .groupBy("study_id")
        .agg(
            *sql_to_columns(
                "count(*) AS n_samples",
                "count_if(size IS NULL) AS n_null",
                "coalesce(sum(size), 0) AS n_tokens",
                "min(size) AS min_length",
                "max(size) AS max_length",
            )
        )
    )
    overall_stats = study_stats.selectExpr(
        "'all' AS scope",
        "bigint(NULL) AS study_id",
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("n_samples", "n_null", "n_tokens")
        ),
        "min(min_length) AS min_length",
        "max(max_length) AS max_length",
    )
    summary = overall_stats.unionByName(study_stats.selectExpr("'study' AS scope", "*"))
    return summary.selectExpr(
        "*", "try_divide(n_tokens, n_samples - n_null) AS mean_length"
    )


def length_histogram(cells: DataFrame, bin_size: int = 64) -> DataFrame:
    """Bin cells by length, with cumulative cell and token shares at each upper bound ``up_to``."""
    bins = (
        cells.selectExpr("array_size(input_ids) AS size")
        .filter("size IS NOT NULL")
        .groupBy(expr(f"size + pmod(-size, {bin_size}) AS up_to"))
        .agg(*sql_to_columns("count(*) AS n_samples", "sum(size) AS n_tokens"))
    )
    # An unpartitioned window is safe: the bin count depends on the max length, not the row count.
    return bins.selectExpr(
        "*",
        "sum(n_samples) OVER (ORDER BY up_to) / sum(n_samples) OVER () AS samples_share",
        "try_divide(sum(n_tokens) OVER (ORDER BY up_to), sum(n_tokens) OVER ()) AS tokens_share",
    )


def length_quantiles(
    cells: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 95)
) -> DataFrame:
    """Estimate length quantiles per study and overall (``all``) using mergeable sketches."""
    return (
        cells.selectExpr("study_id", "array_size(input_ids) AS size")
        .filter("size IS NOT NULL")
        .rollup("study_id")
        .agg(
            *sql_to_columns(_SCOPE_EXPR, "count(*) AS n_samples"),
            quantile_sketch("size", percentiles),
        )
        .select("*", explode_quantiles(percentiles))
        .selectExpr(
            "scope", "study_id", "percent", "n_samples", "quantile AS approx_length"
        )
    )


def gene_frequencies(cells: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute occurrence counts, cell counts and position statistics for each dictionary token."""
    # Append each cell's distinct ids to its ids so one pass counts both occurrences and cells.
    token_stats = (
        cells.selectExpr("size(input_ids) AS size", "input_ids")
        .selectExpr(
            "size",
            "posexplode(input_ids || array_distinct(input_ids)) AS (pos, token_id)",
        )
        .groupBy("token_id")
        .agg(
            *sql_to_columns(
                "count_if(pos < size) AS n_occurrences",
                "count_if(pos >= size) AS n_cells",
                "count_if(pos = 0) AS n_first",
                "avg(IF(pos < size, pos, NULL)) AS mean_pos",
            )
        )
    )
    return dictionary.join(token_stats, "token_id", "left").selectExpr(
        "token_id",
        "token",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_occurrences", "n_cells", "n_first")
        ),
        "mean_pos",
    )


def count_distinct_genes(cells: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Count distinct genes per study and overall (``all``).

    Counts are exact. They use a bitmap over the vocabulary, which is smaller than a sufficiently
    accurate cardinality sketch and just as mergeable.
    """
    # Count each cell once, via its first element or the null row emitted when it has no ids.
    bitmap_words = (
        cells.selectExpr("study_id", "posexplode_outer(input_ids) AS (pos, id)")
        .withColumn("gene", when(is_gene("id", vocab), col("id")))
        .groupBy("study_id", expr("shiftright(gene, 6) AS word"))
        .agg(
            *sql_to_columns(
                "bit_or(shiftleft(1L, gene % 64)) AS bits",
                "count_if(nvl(pos, 0) = 0) AS cells",
            )
        )
    )
    # Grouping sets return no rows for empty input, but the overall row must always be present.
    default_total = cells.sparkSession.sql("SELECT 'all' AS scope, 0L AS cells")
    return (
        bitmap_words.groupingSets([["study_id", "word"], ["word"]], "study_id", "word")
        .agg(
            *sql_to_columns(
                _SCOPE_EXPR, "bit_count(bit_or(bits)) AS genes", "sum(cells) AS cells"
            )
        )
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("scope", "study_id")
        .agg(
            *sql_to_columns(
                "sum(cells) AS n_samples", "coalesce(sum(genes), 0) AS n_genes"
            )
        )
    )


def audit_shards(samples: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Count invalid and missing rows per shard. A row is counted under every check it fails."""
    failure_conditions = {
        "n_empty": expr("size(input_ids) = 0"),
        "n_too_long": expr(f"size(input_ids) > {MAX_LENGTH}"),
        "n_unknown": has_unknown_id("input_ids", vocab),
        "n_special": array_contains("input_ids", vocab.pad_id)
        | array_contains("input_ids", vocab.mask_id),
        "n_wrong_length": expr("length != size(input_ids)"),
    }
    # Pack row numbers into 64-bit bitmap words to count distinct values with a small shuffle.
    bitmap_words = samples.groupBy(
        "split", "shard", expr("shiftright(shard_row, 6) AS word")
    ).agg(
        *sql_to_columns("count(*) AS n_samples", "max(shard_row) AS last"),
        expr("bit_or(shiftleft(1L, pmod(shard_row, 64))) AS bits"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    return bitmap_words.groupBy("split", "shard").agg(
        *sql_to_columns(
            *(f"sum({name}) AS {name}" for name in ("n_samples", *failure_conditions))
        ),
        expr(
            "greatest(0, max(last) + 1L) - sum(IF(word >= 0, bit_count(bits), 0)) AS n_lost"
        ),
    )


def compare_split_distributions(samples: DataFrame) -> DataFrame:
    """Compare the length and token id distributions of the train and test splits.

    ``length_distance`` is the Kolmogorov-Smirnov distance and ``token_distance`` the total
    variation distance. Lengths and ids are counted together in a single pass.
    """
    counts = materialize(
        samples.selectExpr(
            "split = 'train' AS in_train",
            "split = 'test' AS in_test",
            "array(size(input_ids)) || input_ids AS counted",
        )
        .selectExpr("in_train", "in_test", "posexplode(counted) AS (pos, value)")
        .groupBy(expr("pos = 0 AS is_size"), "value")
        .agg(
            *sql_to_columns("count_if(in_train) AS train", "count_if(in_test) AS test")
        )
    )
    (totals,) = counts.selectExpr(
        "coalesce(sum(train) FILTER (WHERE is_size), 0) AS train_rows",
        "coalesce(sum(test) FILTER (WHERE is_size), 0) AS test_rows",
        "coalesce(sum(train) FILTER (WHERE NOT is_size), 0) AS train_ids",
        "coalesce(sum(test) FILTER (WHERE NOT is_size), 0) AS test_ids",
        "coalesce(max(value) FILTER (WHERE is_size), 0) AS longest",
    ).collect()
    length_gaps = with_running_aggregates(
        counts.filter("is_size"),
        range_tiers("value", 0, totals.longest),
        RunningAggregate("sum", "train", "train_below"),
        RunningAggregate("sum", "test", "test_below"),
    ).selectExpr(
        f"""abs(try_divide(train_below + train, {totals.train_rows})
            - try_divide(test_below + test, {totals.test_rows})) AS length_gap"""
    )
    token_gaps = counts.filter("NOT is_size").selectExpr(
        f"""abs(try_divide(train, {totals.train_ids})
            - try_divide(test, {totals.test_ids})) AS token_gap""",
        "train = 0 AND test > 0 AS test_only",
    )
    return length_gaps.unionByName(token_gaps, allowMissingColumns=True).selectExpr(
        f"{totals.train_rows}L AS n_train",
        f"{totals.test_rows}L AS n_test",
        "max(length_gap) AS length_distance",
        # When the splits share no ids, floating-point error can push the sum slightly above 2.
        "IF(sum(token_gap) > 2, 1, sum(token_gap) / 2) AS token_distance",
        "count_if(test_only) AS n_test_only_ids",
    )
