"""Partition an integer key into ranges of similar weight, regardless of its distribution."""

import json
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Boundaries are sent to every executor, so ranges are widened to stay within this count.
MAX_RANGES = 1 << 24

_DRAWS_PER_RANGE = 16
_MAX_LITERAL_POINTS = 1 << 15


def sample_range_boundaries(
    df: DataFrame, key: str, target_weight: int, weight: str = "1"
) -> np.ndarray:
    """Return sorted boundaries that split ``df`` into ranges of about ``target_weight`` each.

    Keys are sampled in proportion to their weight, and every nth one becomes a boundary. The
    boundaries affect only load balance. ``df`` is scanned several times, so it should be narrow.
    """
    total_weight = df.selectExpr(f"sum({weight})").first()[0] or 0
    if total_weight <= target_weight:
        return np.empty(0, np.int64)
    weight_per_draw = max(target_weight, total_weight / MAX_RANGES) / _DRAWS_PER_RANGE
    jitter = pmod(xxhash64(key), lit(1 << 30)) / (1 << 30)
    n_draws = least(
        floor(expr(weight) / weight_per_draw + jitter), lit(_DRAWS_PER_RANGE)
    )
    sampled_df = df.select(
        explode(array_repeat(key, n_draws.cast("int"))).alias("point")
    )
    # If the sample is too large to collect, sort and downsample it on the executors.
    stride = ceil(total_weight / weight_per_draw / MAX_RANGES)
    if stride > 1:
        row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
        sampled_df = sampled_df.sort("point").filter(row_index % stride == 0)
    step = ceil(_DRAWS_PER_RANGE / stride)
    return np.unique(
        np.sort(sampled_df.toArrow()["point"].to_numpy())[step::step]
    ).astype(np.int64)


def collect_range_boundaries(boundaries_df: DataFrame) -> np.ndarray:
    """Collect a column of boundaries in ascending order, after checking the ``MAX_RANGES`` cap."""
    if boundaries_df.count() > MAX_RANGES:
        raise ValueError(
            f"More than {MAX_RANGES} ranges cannot be sent to every executor"
        )
    return np.sort(boundaries_df.toArrow()[0].to_numpy()).astype(np.int64)


def find_range_index(spark: SparkSession, boundaries: np.ndarray, key: str) -> Column:
    """Return the range index of ``key``: the number of sorted ``boundaries`` at or below it.

    Uses binary search and needs no shuffle. Small boundary arrays are inlined in the query plan;
    larger ones are broadcast and searched in an Arrow UDF.
    """
    if len(boundaries) > _MAX_LITERAL_POINTS:
        boundaries_bc = spark.sparkContext.broadcast(boundaries)

        @arrow_udf("int")
        def search(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(boundaries_bc.value, keys.to_numpy(), "right"),
                pa.int32(),
            )

        return search(key)
    boundaries_sql = f"from_json('{boundaries.tolist()}', 'array<bigint>')"
    steps = ", ".join(
        str(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)
    )
    next_index = f"IF(get({boundaries_sql}, _found + _step - 1) <= {key}, _found + _step, _found)"
    return expr(f"aggregate(array({steps}), 0, (_found, _step) -> {next_index})")


def with_range_index(
    df: DataFrame, boundaries: Sequence[Row], key: Sequence[str], name: str
) -> DataFrame:
    """Add the column ``name`` with the number of ``boundaries`` at or below a composite key.

    The boundaries are inlined in the query plan, so there should be only a few per task.
    """
    sorted_boundaries = [boundary.asDict() for boundary in sorted(boundaries)]
    schema = ArrayType(df.select(*key).schema)
    df = df.withColumns({name: lit(0), "_sought": struct(*key)})
    # Unrolled binary search: each pass determines one bit of the index. Using a lambda would break
    # joins on the index, because Spark 4.1 infers a filter from it for the wrong side of the join.
    for bit in reversed(range(len(boundaries).bit_length())):
        half = 1 << bit
        midpoints = from_json(
            lit(json.dumps(sorted_boundaries[half - 1 :: 2 * half])), schema
        )
        in_upper_half = when(get(midpoints, name) <= col("_sought"), 1).otherwise(0)
        df = df.withColumn(name, 2 * col(name) + in_upper_half)
    return df.drop("_sought")
