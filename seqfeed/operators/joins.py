"""Joins that handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# For rows with a few fixed-width columns, this is tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# This many bytes of text count as one extra row towards the broadcast limit.
NARROW_ROW_BYTES = 32

_SALTS = 4096
_VALUES_PER_SALT = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Count ``df`` and return whether it is small enough to broadcast, assuming narrow rows."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row limit.

    ``df`` is counted unless ``n_rows`` gives its equivalent size in narrow rows.
    """
    is_small = fits_broadcast(df) if n_rows is None else n_rows <= MAX_BROADCAST_ROWS
    return broadcast(df) if is_small else df


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    small: bool,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, without sending a hot key to a single task.

    If ``small`` is true, the lookup table is broadcast. Otherwise the join key is salted with
    ranges of the counter ``salt_by``, such as a run's step. Lookup rows are replicated only for
    the salts in use, so a short run needs one copy and a long run spans thousands of tasks.
    """
    if small:
        return df.join(broadcast(lookup_df), key, how)
    salted_df = df.selectExpr(
        "*", f"pmod({salt_by} DIV {_VALUES_PER_SALT}, {_SALTS}) AS _salt"
    )
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")


def asof_join_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, tolerance_s: int
) -> DataFrame:
    """As-of join each row to the first event with the same key at or after its timestamp.

    Rows with no event within ``tolerance_s`` seconds are dropped. ``events`` must have at most one
    row per key and timestamp. Both sides are unioned into short time buckets and matched in one
    window pass, which avoids a pairwise join and spreads a long-lived key over many tasks. Events
    near the start of a bucket are also replicated into the previous bucket.
    """
    tolerance_us = tolerance_s * 1_000_000
    bucket_us = max(4 * tolerance_us, 1)
    payload_cols = [name for name in events.columns if name not in (key, time_col)]
    time_us = f"unix_micros({time_col})"
    left_df = df.selectExpr("*", f"{time_us} DIV {bucket_us} AS _bucket")
    right_df = events.selectExpr(
        key,
        time_col,
        f"struct({time_us} AS micros, {', '.join(payload_cols)}) AS _event",
        f"explode(sequence(({time_us} - {tolerance_us}) DIV {bucket_us}, {time_us} DIV {bucket_us})) AS _bucket",
    )
    window = f"PARTITION BY {key}, _bucket ORDER BY {time_col} DESC, _event IS NULL"
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .selectExpr(
            "*", f"last(_event, true) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _next"
        )
        .filter(f"_event IS NULL AND _next.micros - {time_us} <= {tolerance_us}")
        .selectExpr(*df.columns, *(f"_next.{name}" for name in payload_cols))
    )
