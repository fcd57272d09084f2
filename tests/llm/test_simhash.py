import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from seqfeed.llm import queries
from seqfeed.llm.components import connected_components
from seqfeed.llm.covering import (
    CoveringCode,
    build_block_codes,
    select_lowest_cost_codes,
    find_spanning_edges,
    reduce_to_star_edges,
)
from seqfeed.llm.simhash import find_near_duplicates
from seqfeed.operators import joins
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    ascii_lower,
    generate_text,
    read_column,
    add_dirty_data,
    words,
)


def simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    shingles = [" ".join(tokens[i : i + 4]).encode() for i in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def close(a: int, b: int, max_distance: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_query_matches_brute_force(spark, text_dir):
    fingerprints = {
        i: simhash(text)
        for i, text in read_column(text_dir, "documents", "text").items()
    }
    roots = find_component_roots(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if close(fingerprints[a], fingerprints[b], 4)
    )
    assert collect_by_id(queries.simhash_near_dedup(spark, text_dir)) == {
        i: {"fingerprint": f"{value:016x}", "component_id": roots.get(i, i)}
        for i, value in fingerprints.items()
    }


def test_fingerprints_have_one_primary_anchor_and_probe_all_within_radius(spark):
    code = CoveringCode(shift=0, width=9, threshold=1)
    probes = code.visits(spark.range(512).toDF("fingerprint")).collect()
    anchors = {row.anchor // 64 for row in probes}
    assert len(anchors) == code.n_anchors
    assert len(probes) == 512 * code.replication
    assert {(row.fingerprint, row.anchor // 64) for row in probes} == {
        (value, anchor)
        for value in range(512)
        for anchor in anchors
        if close(value, anchor, 2)
    }
    primary_rows = [row for row in probes if row.home]
    assert sorted(row.fingerprint for row in primary_rows) == list(range(512))
    assert all(close(row.fingerprint, row.anchor // 64, 1) for row in primary_rows)


def test_larger_corpora_use_wider_codes():
    assert [
        len(select_lowest_cost_codes(n, 4)) for n in (10**3, 10**7, 10**10)
    ] == [4, 3, 2]


@pytest.mark.parametrize(
    ("n_blocks", "distance", "max_cell"),
    [(2, 4, 2048), (3, 4, 7), (4, 4, 2048), (2, 1, 3)],
)
def test_spanning_edge_components_match_brute_force(
    spark, n_blocks, distance, max_cell
):
    rng = random.Random(n_blocks)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    values = {
        *centres,
        *(flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)),
    }
    # Add a dense cluster of fingerprints near the distance threshold that share most anchors.
    values |= {flip_bits(centres[0], 3) for _ in range(150)}
    values = [value - 2**63 for value in values - {centres[0]}]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_spanning_edges(
        fingerprints_df, distance, build_block_codes(n_blocks, distance), max_cell
    ).collect()
    assert find_component_roots(edges) == find_component_roots(
        pair for pair in combinations(values, 2) if close(*pair, distance)
    )


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_star_edges_preserve_components(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        zip(*(nodes.tolist() for nodes in reduce_to_star_edges(src, dst)))
    ) == find_component_roots(edges)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_connected_components_handles_chains_hubs_and_self_loops(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(999, 200 + i) for i in range(100)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "x bigint, y bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(find_component_roots(edges).items())


def test_long_chain_forms_single_component(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    components_df = connected_components(spark.range(20_000).selectExpr("id", "id + 1"))
    assert components_df.groupBy("root").count().collect() == [(0, 20_000)]


def test_handles_dirty_and_empty_input(spark):
    docs = create_documents_df(
        spark,
        {1: generate_text(900, 1), 2: generate_text(901, 1), 3: "x", 4: None, 5: " "},
    )
    actual = collect_by_id(find_near_duplicates(add_dirty_data(docs)))
    assert {i: row["component_id"] for i, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 4,
    }
    assert find_near_duplicates(docs.limit(0)).collect() == []
