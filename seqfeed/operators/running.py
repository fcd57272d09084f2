"""Row numbers and running totals that never put a large group into one task.

A plain window sorts each group on one core, and here a group is often a whole split or a very
long run. So the sort key is cut into tiers, like the digits of a number. Rows that agree in all
tiers but the last form a small block and are accumulated there. The blocks' totals are then
accumulated in the same way, one tier up, and joined back as offsets. The rows are shuffled
once, and no window holds more than ``FAN_OUT`` different keys.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from seqfeed.functions.scalars import sql_to_columns
from seqfeed.operators.ranges import sample_range_boundaries, find_range_index

_TIER_BITS = 12
FAN_OUT = 1 << _TIER_BITS

_COMBINE_TEMPLATES = {
    "sum": "{} + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class RunningAggregate(NamedTuple):
    """An aggregate ``fold(value)`` to carry along an order.

    Column ``before`` gets its result over the strictly earlier rows of the group: 0 for a sum
    over no rows, else null. Column ``overall``, if named, gets its result over the whole group.
    """

    fold: Literal["sum", "min", "max"]
    value: str
    before: str
    overall: str | None = None


def key_tiers(df: DataFrame, *keys: str) -> list[str]:
    """Cut integer sort keys into as many tiers as their ranges in ``df`` need, coarsest first.

    This runs a small job. ``df`` may be any table that covers the keys' ranges, so pass the
    cheapest one. Too narrow a range costs balance, never correctness.
    """
    (ranges,) = df.selectExpr(
        *(f"array(min({key}), max({key}))" for key in keys)
    ).collect()
    return [
        tier
        for key, (low, high) in zip(keys, ranges)
        for tier in range_tiers(key, low or 0, high or 0)
    ]


def range_tiers(key: str, low: int, high: int) -> list[str]:
    """Cut an integer sort key whose range is already known into tiers, coarsest first."""
    tiers, shift = [key], 0
    while (high >> shift) - (low >> shift) >= FAN_OUT:
        shift += _TIER_BITS
        tiers.insert(0, f"shiftright(bigint({key}), {shift})")
    return tiers


def with_blocks(
    df: DataFrame, key: str, size: int = FAN_OUT
) -> tuple[DataFrame, list[str]]:
    """Add a column ``block`` of key ranges with about ``size`` rows; return tiers based on it.

    Use this instead of ``key_tiers`` for a key that may be sparse or clustered, such as a hashed
    id. The key column is read a few times, so ``df`` should be stored.
    """
    points = sample_range_boundaries(df, key, size)
    blocked = df.withColumn("block", find_range_index(df.sparkSession, points, key))
    return blocked, [*range_tiers("block", 0, len(points)), key]


def with_running_aggregates(
    df: DataFrame,
    tiers: Sequence[str],
    *measures: RunningAggregate,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates in the order of ``tiers``, separately for each group of ``by``.

    Neither tiers nor groups may be null. ``df`` is read twice, the second time only for its keys
    and values, so it must give the same rows each time.
    """
    *coarse, finest = tiers
    names = [f"_tier{level}" for level in range(len(coarse))]
    tiered = df.selectExpr(
        "*", *(f"{tier} AS {name}" for tier, name in zip(coarse, names))
    )
    return _accumulate(tiered, list(by), names, [finest, *tie_break], measures).drop(
        *names
    )


def _accumulate(
    df: DataFrame,
    by: list[str],
    tiers: list[str],
    order: list[str],
    measures: Sequence[RunningAggregate],
) -> DataFrame:
    block = [*by, *tiers]
    partition = f"PARTITION BY {', '.join(block)}" if block else ""
    frame = (
        f"{partition} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )

    def earlier_in_block(measure: RunningAggregate) -> str:
        folded = f"{measure.fold}({measure.value}) OVER ({frame} 1 PRECEDING)"
        return f"coalesce({folded}, 0)" if measure.fold == "sum" else folded

    if not tiers:
        return df.selectExpr(
            "*",
            *(f"{earlier_in_block(m)} AS {m.before}" for m in measures),
            *(
                f"{m.fold}({m.value}) OVER ({frame} UNBOUNDED FOLLOWING) AS {m.overall}"
                for m in measures
                if m.overall
            ),
        )

    lifted = [
        m._replace(value=f"_{m.before}_total", before=f"_{m.before}") for m in measures
    ]
    totals = df.groupBy(*block).agg(
        *sql_to_columns(
            *(f"{m.fold}({m.value}) AS {up.value}" for m, up in zip(measures, lifted))
        )
    )
    offsets = _accumulate(totals, by, tiers[:-1], tiers[-1:], lifted)
    local = df.selectExpr(
        "*", *(f"{earlier_in_block(m)} AS {m.before}" for m in measures)
    )
    return local.join(offsets, block, "left").selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            f"{_COMBINE_TEMPLATES[m.fold].format(up.before, m.before)} AS {m.before}"
            for m, up in zip(measures, lifted)
        ),
        *(m.overall for m in measures if m.overall),
    )
