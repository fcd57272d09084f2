"""Hamming-distance similarity join on 64-bit fingerprints using the anchor-points algorithm.

Anchors are the codewords of a covering code (Afrati et al., "Fuzzy joins using MapReduce", 2012).
Each fingerprint has a *home* anchor within the covering radius and is replicated to every anchor
within that radius plus the threshold. By the triangle inequality, similar fingerprints are
replicated to each other's home anchor, so comparing within each anchor finds every matching pair.

A single code over all 64 bits would have a replication factor of about 130,000 at distance 4, so
the bits are split into a few blocks, each with its own code. By the pigeonhole principle, similar
fingerprints differ by at most ``max_distance // n_blocks`` bits in at least one block, which gives
the per-block threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise
from math import comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, count_if

from seqfeed.llm import arrays
from seqfeed.llm.arrays import Batches
from seqfeed.operators.joins import broadcast_if_small
from seqfeed.session import materialize, ship_package, task_count

# Approximate cost of shuffling one copy of a fingerprint, measured in pairwise comparisons.
_COPY_COST = 400
_MAX_PAIRS_PER_CHUNK = 1 << 20

# An unskewed anchor uses a single cell. A skewed anchor uses a grid: each fingerprint is replicated
# across one column (`visits`) and, at its home anchor, also across one row (`resides`).
_CELL_ASSIGNMENTS_EXPR = """
    IF(n_rows IS NULL, array(struct(0L AS cell, home AS resides, true AS visits)), concat(
        transform(sequence(0, n_rows - 1), row -> struct(
            row * n_columns + pmod(xxhash64(fingerprint), n_columns) AS cell,
            false AS resides, true AS visits)),
        IF(NOT home, array(), transform(sequence(0, n_columns - 1), column -> struct(
            pmod(xxhash64(fingerprint), n_rows) * n_columns + column AS cell,
            true AS resides, false AS visits)))))"""


@dataclass(frozen=True)
class CoveringCode:
    """A radius-1 covering code over ``width`` bits of a fingerprint, starting at bit ``shift``.

    Uses the longest Hamming code that fits and leaves any remaining bits unconstrained. A word's
    syndrome is the XOR of the 1-based positions of its set bits within the Hamming code. Anchors
    have syndrome 0; any other word maps to its home anchor by flipping the bit at the position
    given by its syndrome.
    """

    shift: int
    width: int
    threshold: int

    @property
    def n_checks(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def n_anchors(self) -> int:
        return 1 << (self.width - self.n_checks)

    @property
    def replication(self) -> float:
        """The mean number of anchors that a word is replicated to."""
        return sum(comb(self.width, n) for n in range(self.threshold + 2)) / (
            1 << self.n_checks
        )

    def flips_by_syndrome(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that yield an anchor within 1 + ``threshold``."""
        masks = [[] for _ in range(1 << self.n_checks)]
        for n_flips in range(self.threshold + 2):
            for positions in combinations(range(1, self.width + 1), n_flips):
                syndrome = reduce(
                    xor, (pos for pos in positions if pos < len(masks)), 0
                )
                masks[syndrome].append(sum(1 << (pos - 1) for pos in positions))
        return masks

    def visits(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each ``fingerprint`` to every ``anchor`` in range and flag its ``home``."""
        positions = range(1, 1 << self.n_checks)
        masks = [
            sum(1 << (p - 1) for p in positions if p >> i & 1)
            for i in range(self.n_checks)
        ]
        syndrome = " + ".join(
            f"bit_count(word & {m}L) % 2 * {2**i}" for i, m in enumerate(masks)
        )
        flips = f"from_json('{self.flips_by_syndrome()}', 'array<array<bigint>>')"
        return (
            fingerprints.selectExpr(
                "fingerprint",
                f"shiftrightunsigned(fingerprint, {self.shift}) & {(1 << self.width) - 1}L AS word",
            )
            .selectExpr("*", f"{syndrome} AS syndrome")
            .selectExpr("*", f"explode({flips}[syndrome]) AS flip")
            .selectExpr(
                f"(word ^ flip) * 64 + {self.shift} AS anchor",
                "flip = shiftright(shiftleft(1L, syndrome), 1) AS home",
                "fingerprint",
            )
        )


def build_block_codes(n_blocks: int, max_distance: int) -> list[CoveringCode]:
    """Split 64 bits into ``n_blocks`` (at least 2) near-equal blocks and build a code for each."""
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    return [
        CoveringCode(a, b - a, max_distance // n_blocks) for a, b in pairwise(bounds)
    ]


def select_lowest_cost_codes(
    n_fingerprints: int, max_distance: int
) -> list[CoveringCode]:
    """Return the block codes with the lowest estimated shuffle and comparison cost.

    Wider blocks need more replication but have more anchors, so fewer false-positive candidates.
    """

    def estimate_cost(codes: list[CoveringCode]) -> float:
        return sum(
            c.replication * (_COPY_COST + n_fingerprints / c.n_anchors) for c in codes
        )

    block_counts = range(2, max(max_distance, 2) + 1)
    return min(
        (build_block_codes(n, max_distance) for n in block_counts), key=estimate_cost
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    codes: list[CoveringCode],
    cell_size: int = 2048,
) -> DataFrame:
    """Return edges ``a, b`` spanning the connected components of pairs within ``max_distance``.

    ``fingerprints`` must be distinct. A skewed anchor is split into a grid of cells with about
    ``cell_size`` candidates each, such that every pair still shares a cell. Tasks emit a spanning
    forest of their matches, which avoids emitting every pair in a dense cluster.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    partitioned = fingerprints.repartition(task_count(spark), "fingerprint")
    replicated = reduce(DataFrame.union, (code.visits(partitioned) for code in codes))
    skewed_anchors = materialize(
        replicated.groupBy("anchor")
        .agg(
            ceil(count_if("home") / cell_size).alias("n_rows"),
            ceil(count("*") / cell_size).alias("n_columns"),
        )
        .filter("n_rows * n_columns > 1")
    )
    return (
        replicated.join(broadcast_if_small(skewed_anchors), "anchor", "left")
        .selectExpr("anchor", "fingerprint", f"inline({_CELL_ASSIGNMENTS_EXPR})")
        .repartition(task_count(spark), "anchor", "cell")
        .sortWithinPartitions("anchor", "cell")
        .mapInArrow(
            partial(_compare_candidate_pairs, max_distance=max_distance),
            "a bigint, b bigint",
        )
    )


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the minimum node of its connected component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parents[is_leaf]]


def _compare_candidate_pairs(
    batches: Batches, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each cell's home fingerprints with its candidates, in bounded chunks of pairs."""
    for batch in arrays.align_batches_to_groups(batches, "anchor", "cell"):
        values, is_home, is_candidate = arrays.numbers(
            batch, "fingerprint", "resides", "visits"
        )
        cells = arrays.bounds_to_row_indices(
            arrays.run_bounds(*arrays.numbers(batch, "anchor", "cell"))
        )
        home_values = values[is_home]
        candidate_values = values[is_candidate]
        starts = np.searchsorted(cells[is_candidate], cells[is_home], "left")
        counts = np.searchsorted(cells[is_candidate], cells[is_home], "right") - starts
        src = dst = values[:0]
        for low, high in pairwise(
            arrays.run_bounds(np.cumsum(counts) // _MAX_PAIRS_PER_CHUNK)
        ):
            left = np.repeat(home_values[low:high], counts[low:high])
            right = candidate_values[arrays.ranges(starts[low:high], counts[low:high])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            is_match &= left < right
            src, dst = reduce_to_star_edges(
                np.append(src, left[is_match]), np.append(dst, right[is_match])
            )
        yield pa.record_batch({"a": src, "b": dst})
