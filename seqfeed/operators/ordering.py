"""Sample ordering: seeded shuffling, train/test splitting and read positions.

Ordered rows have ``pos``, a contiguous zero-based index within the split, and ``split_rows``, the
split's row count. Ranks, batches and resume offsets are all computed from these two columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seqfeed.operators.running import (
    FAN_OUT,
    RunningAggregate,
    key_tiers,
    range_tiers,
    with_running_aggregates,
)
from seqfeed.session import task_count

_READING_ORDER = ("shard", "shard_row", "sample_id")
_MAX_TOP_ROWS = 10_000
_BLOCKS_PER_TASK = 16


def shuffle_key(seed: int) -> str:
    """Return the SQL expression for a sample's sort key in the seeded shuffle.

    The hash of a single 64-bit value is a bijection, so distinct samples never collide.
    """
    return f"xxhash64({seed}L, 'shuffle', bigint(sample_id))"


def shuffle_tiers(spark: SparkSession, seed: int) -> list[str]:
    """Split the shuffle key into tiers without scanning the data.

    The key is uniformly distributed, so its high bits form balanced blocks, many per task.
    """
    key = shuffle_key(seed)
    bits = (_BLOCKS_PER_TASK * task_count(spark)).bit_length()
    half_range = 2 ** (bits - 1)
    return [
        *range_tiers(f"shiftright({key}, {64 - bits})", -half_range, half_range - 1),
        key,
    ]


def require_unique(df: DataFrame, *key: str) -> None:
    """Raise ``ValueError`` on a null or duplicate key. Runs a Spark job over only the key."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    if violation := df.groupBy(*key).count().filter(f"count > 1 OR {has_null}").first():
        raise ValueError(f"A key is null or repeated: {violation.asDict()}")


def shuffle_samples(df: DataFrame, seed: int = 42) -> DataFrame:
    """Assign positions in a random order that depends only on the seed and the sample ids.

    A null or duplicate ``sample_id`` raises ``ValueError``: such rows would tie and share masks.
    """
    require_unique(df, "sample_id")
    tiers = shuffle_tiers(df.sparkSession, seed)
    return with_running_aggregates(
        df, tiers, RunningAggregate("sum", "1", "pos", "split_rows")
    )


def train_test_split(
    df: DataFrame, test_size: float = 0.1, seed: int = 42
) -> DataFrame:
    """Shuffle the rows and add ``split``: exactly ``ceil(test_size * n)`` of them are ``test``."""
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    # Use decimal arithmetic, because 0.07 * 100 exceeds 7 in double precision.
    n_test = f"bigint(ceil(CAST('{test_size}' AS decimal(17, 17)) * split_rows))"
    return (
        shuffle_samples(df, seed)
        .selectExpr("*", f"{n_test} AS _n_test")
        .selectExpr(
            *(f"`{name}`" for name in df.columns),
            "IF(pos < _n_test, 'test', 'train') AS split",
            "IF(pos < _n_test, pos, pos - _n_test) AS pos",
            "IF(pos < _n_test, _n_test, split_rows - _n_test) AS split_rows",
        )
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Assign contiguous positions to each split's stored rows, ordered by shard and row number."""
    return with_running_aggregates(
        df.drop("pos", "split_rows"),
        key_tiers(df, "shard", "shard_row"),
        RunningAggregate("sum", "1", "pos", "split_rows"),
        by=["split"],
        tie_break=["sample_id"],
    )


def take_first_rows(df: DataFrame, split: str, limit: int) -> DataFrame:
    """Return the first ``limit`` stored rows of a split with their ``pos``; all rows if negative.

    A stored ``pos`` column lets the scan skip files. Without it, the cutoff for a small limit is
    computed from the key columns alone, which also allows file skipping.
    """
    df = df.filter(df["split"] == split)
    if "pos" not in df.columns:
        if 0 <= limit <= _MAX_TOP_ROWS:
            row_number = f"row_number() OVER (PARTITION BY split ORDER BY {', '.join(_READING_ORDER)})"
            top_df = _take_first_blocks(df, limit).orderBy(*_READING_ORDER).limit(limit)
            return top_df.selectExpr("*", f"{row_number} - 1L AS pos")
        df = with_positions(df)
    return (df if limit < 0 else df.filter(f"pos < {limit}")).drop("split_rows")


def _take_first_blocks(df: DataFrame, limit: int) -> DataFrame:
    """Filter a split to the ``shard_row`` blocks that contain its first ``limit`` rows."""
    block_counts = df.groupBy(
        "shard", expr(f"shard_row | {FAN_OUT - 1} AS last_row")
    ).count()
    total_rows = 0
    for shard, last_row, n_rows in block_counts.orderBy("shard", "last_row").take(
        limit
    ):
        total_rows += n_rows
        if total_rows >= limit:
            return df.filter(
                f"shard < {shard}L OR (shard = {shard}L AND shard_row <= {last_row})"
            )
    return df
