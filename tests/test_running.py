import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seqfeed.operators.running import (
    FAN_OUT,
    RunningAggregate,
    key_tiers,
    range_tiers,
    with_running_aggregates,
)
from tests.support import assert_same_rows, collect_rows

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(LONGS, LONGS)
def test_top_tier_cardinality_is_bounded_by_fan_out(a, b):
    low, high = sorted((a, b))
    block_size = FAN_OUT ** (len(range_tiers("key", low, high)) - 1)
    assert high // block_size - low // block_size < FAN_OUT


@pytest.mark.parametrize(
    ("keys", "n_tiers"),
    [
        (range(50), 1),
        (range(-9000, 9000, 100), 2),
        ([-(2**63), -1, 0, 1, 4095, 4096, 2**24, 2**24 + 1, 2**50, 2**63 - 1], 6),
    ],
)
def test_running_aggregates_match_naive_scan(spark, keys, n_tiers):
    rng = random.Random(3)
    rows = [
        (group, key, rng.choice([None, *range(-5, 20)]))
        for group in "ab"
        for key in keys
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "grp string, key bigint, value bigint"
    )
    tiers = key_tiers(df, "key")
    aggregates = RunningAggregate("sum", "value", "so_far", "total"), RunningAggregate(
        "min", "value", "lowest"
    )

    expected = []
    for group, key, value in rows:
        non_null_pairs = [(k, v) for g, k, v in rows if g == group and v is not None]
        preceding_values = [v for k, v in non_null_pairs if k < key]
        expected.append(
            {
                "grp": group,
                "key": key,
                "value": value,
                "so_far": sum(preceding_values),
                "total": sum(v for _, v in non_null_pairs),
                "lowest": min(preceding_values, default=None),
            }
        )
    assert len(tiers) == n_tiers
    assert_same_rows(
        collect_rows(with_running_aggregates(df, tiers, *aggregates, by=["grp"])),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    df = spark.range(0)
    assert (
        with_running_aggregates(
            df, key_tiers(df, "id"), RunningAggregate("sum", "1", "pos")
        ).collect()
        == []
    )
