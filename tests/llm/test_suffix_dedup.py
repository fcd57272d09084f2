import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seqfeed.llm import queries
from seqfeed.llm.suffix_dedup import remove_repeated_substrings, find_tied_suffixes
from seqfeed.operators import joins
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_column,
    add_dirty_data,
)


def brute_force_dedup(texts: dict, window: int) -> dict[int, dict]:
    encoded = {i: (text or "").encode() for i, text in texts.items()}

    def hash_windows(data):
        return (hash(data[i : i + window]) for i in range(len(data) - window + 1))

    counts = Counter(h for data in encoded.values() for h in hash_windows(data))
    result = {}
    for doc_id, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed[start : start + window] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        result[doc_id] = {
            "n_bytes": len(data),
            "spans": [{"start": start, "stop": stop} for start, stop in spans.tolist()],
            "kept": np.frombuffer(data, np.uint8)[~removed].tobytes(),
        }
    return result


@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
)
def test_tied_suffix_groups_match_sorted_repeated_windows(content, depth):
    starts = np.arange(len(content) - depth + 1)
    offsets = defaultdict(list)
    for start in starts.tolist():
        offsets[bytes(content[start : start + depth])].append(start)
    tied, is_group_start = find_tied_suffixes(
        np.array(content, np.uint8), starts, starts * 0, depth
    )
    groups = [
        group.tolist() for group in np.split(tied, np.flatnonzero(is_group_start))[1:]
    ]
    assert groups == [offsets[key] for key in sorted(offsets) if len(offsets[key]) > 1]


def test_query_matches_brute_force(spark, text_dir):
    expected = {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force_dedup(
            read_column(text_dir, "documents", "text"), 200
        ).items()
    }
    assert collect_by_id(queries.suffix_array_dedup(spark, text_dir)) == expected


def test_windows_do_not_cross_documents_and_adjacent_spans_merge(spark):
    texts = {
        1: "xxabc",
        2: "defyy",
        3: "abcdef",
        4: "012345uvwxyz.",
        5: "uvwxyz-012345",
    }
    result = collect_by_id(
        remove_repeated_substrings(
            create_documents_df(spark, texts).coalesce(1), window=6
        )
    )
    assert [result[i]["kept"] for i in texts] == [
        b"xxabc",
        b"defyy",
        b"abcdef",
        b".",
        b"-",
    ]
    assert result[4]["spans"] == [{"start": 0, "stop": 12}]


@pytest.mark.parametrize("window", [13, 40])
def test_skewed_anchor_buckets_are_split_without_missing_duplicates(
    spark, monkeypatch, window
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(window)
    shared_text = generate_text(20, 0)[: window - 3]
    texts = {
        i: f"{generate_text(8, i)} {shared_text} {generate_text(8, i % 57 + 100)}"
        for i in range(60)
    }
    texts |= {100 + i: generate_text(30, 999) for i in range(40)}
    texts |= {200 + i: "".join(rng.choices("ab", k=150)) for i in range(20)}
    result_df = remove_repeated_substrings(
        create_documents_df(spark, texts), window, max_bucket=6
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts, window)


def test_handles_dirty_and_empty_input(spark):
    texts = {
        1: generate_text(60, 1),
        2: generate_text(70, 1),
        3: generate_text(60, 2),
        4: None,
    }
    docs = create_documents_df(spark, texts)
    assert collect_by_id(
        remove_repeated_substrings(add_dirty_data(docs))
    ) == brute_force_dedup(texts, 200)
    assert remove_repeated_substrings(docs.limit(0)).collect() == []
