"""Column expressions for scalar values and timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000


def finite_or_null(value: str) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def extract_number(
    text: str, pattern: str, data_type: str = "bigint", group: int = 1
) -> Column:
    """Extract a regex capture group as a number, or null if there is no match or it overflows."""
    # A failing try_cast throws and catches an exception, so convert non-matches to null first.
    matched = f"nullif(regexp_extract({text}, r'{pattern}', {group}), '')"
    return F.expr(f"try_cast({matched} AS {data_type})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def quantile_sketch(value: str, percentiles: Sequence[int]) -> Column:
    """Aggregate ``value`` into a ``quantiles`` array with one estimate per percentile."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return F.expr(
        f"percentile_approx({value}, array({fractions}), {_QUANTILE_ACCURACY}) AS quantiles"
    )


def explode_quantiles(percentiles: Sequence[int]) -> Column:
    """Explode the result of ``quantile_sketch`` into rows of ``percent`` and ``quantile``."""
    structs = (
        f"struct({p} AS percent, quantiles[{i}] AS quantile)"
        for i, p in enumerate(percentiles)
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def sql_to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods like ``agg`` that do not accept strings."""
    return [F.expr(expr) for expr in exprs]
