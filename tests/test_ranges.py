import numpy as np
import pytest

from seqfeed.operators import ranges
from seqfeed.operators.running import (
    RunningAggregate,
    with_blocks,
    with_running_aggregates,
)


@pytest.mark.parametrize(
    "key", ["id", "xxhash64(id)", "IF(id % 3 = 0, id * id * id, -id)"]
)
def test_ranges_are_balanced_regardless_of_key_distribution(spark, key):
    df = spark.range(30_000).selectExpr(f"{key} AS key", "1 + id % 3 AS weight")
    range_index = ranges.find_range_index(
        spark, ranges.sample_range_boundaries(df, "key", 2000, "weight"), "key"
    )
    weights = [total for _, total in df.groupBy(range_index).sum("weight").collect()]
    assert 20 < len(weights) < 40
    assert max(weights) < 3 * 2000


@pytest.mark.parametrize("max_literal", [-1, 100])
@pytest.mark.parametrize("points", [[], [0], [-(2**63), -2, 1, 2, 2**63 - 1]])
def test_range_index_counts_boundaries_at_or_below_key(
    spark, monkeypatch, points, max_literal
):
    monkeypatch.setattr(ranges, "_MAX_LITERAL_POINTS", max_literal)
    range_index = ranges.find_range_index(spark, np.array(points, np.int64), "id")
    actual = dict(spark.range(-4, 5).select("id", range_index).collect())
    assert actual == {
        key: sum(boundary <= key for boundary in points) for key in range(-4, 5)
    }


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 11])
def test_range_index_supports_composite_keys(spark, count):
    keys = [(name, number) for name in ("é", "a", "", "Z") for number in range(-3, 3)]
    df = spark.createDataFrame(keys, "name string, number bigint")
    boundaries = df.collect()[1::2][:count]
    actual = ranges.with_range_index(df, boundaries, df.columns, "found").collect()
    assert actual == [
        (*key, sum(boundary <= key for boundary in boundaries)) for key in keys
    ]


def test_collected_boundary_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_RANGES", 4)
    assert 0 < len(ranges.sample_range_boundaries(spark.range(10_000), "id", 1)) < 8
    with pytest.raises(ValueError, match="More than 4"):
        ranges.collect_range_boundaries(spark.range(5))


def test_hashed_keys_get_contiguous_positions_with_two_tiers(spark):
    blocks_df, tiers = with_blocks(
        spark.range(20_000).selectExpr("xxhash64(id) AS key"), "key"
    )
    indexed_df = with_running_aggregates(
        blocks_df, tiers, RunningAggregate("sum", "1", "pos")
    ).sort("key")
    assert len(tiers) == 2
    assert [row.pos for row in indexed_df.collect()] == list(range(20_000))
