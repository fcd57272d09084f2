import random
from collections import Counter

import pytest

from seqfeed.llm import queries
from seqfeed.llm.corpus import SCHEMAS
from seqfeed.llm.decontamination import measure_contamination
from seqfeed.llm.inverted_index import find_phrases, read_index, write_index
from seqfeed.operators import joins
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    create_documents_df,
    generate_text,
    add_dirty_data,
)


def distance(terms: list[str], term: str, position: int) -> int:
    return min(
        (abs(i - position) for i, other in enumerate(terms) if other == term),
        default=99,
    )


def test_query_matches_reference_sql(spark, text_dir):
    result_df = queries.benchmark_decontamination(spark, text_dir)
    assert_matches_sql(result_df, queries.CONTAMINATION_SQL, text_dir)


def test_index_stores_every_term_with_its_position(spark, tmp_path):
    write_index(
        create_documents_df(spark, {1: "The END_the Été2", 2: None}),
        str(tmp_path / "index"),
    )
    postings = sorted(map(tuple, read_index(spark, str(tmp_path / "index")).collect()))
    assert postings == [("end", 1, 1), ("the", 1, 0), ("the", 1, 2), ("Été2", 1, 3)]


@pytest.mark.parametrize(("slop", "broadcast_rows"), [(0, 10_000), (1, 0), (2, 10_000)])
def test_phrase_and_proximity_matches_equal_brute_force(
    spark, tmp_path, monkeypatch, slop, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(slop)
    docs = {
        i: rng.choices("abcdef", [9, 6, 4, 2, 1, 1], k=rng.randint(0, 60))
        for i in range(25)
    }
    phrases = {
        i: rng.choices("abcdefz", [5, 5, 5, 3, 3, 3, 1], k=i % 6) for i in range(30)
    }
    term_counts = Counter(term for terms in docs.values() for term in terms)
    expected = []
    for phrase_id, phrase in phrases.items():
        rarest_idx = min(
            range(len(phrase)), key=lambda i: term_counts[phrase[i]], default=None
        )
        for doc_id, terms in docs.items() if phrase else ():
            for start in (
                i - rarest_idx
                for i, term in enumerate(terms)
                if term == phrase[rarest_idx]
            ):
                max_distance = max(
                    distance(terms, term, start + i) for i, term in enumerate(phrase)
                )
                if max_distance <= slop:
                    expected.append(
                        (phrase_id, len(phrase), doc_id, start, max_distance == 0)
                    )

    texts = {i: " ".join(terms) for i, terms in docs.items()}
    index = write_index(create_documents_df(spark, texts), str(tmp_path / "index"))
    phrases_df = spark.createDataFrame(
        list(phrases.items()), "phrase_id int, terms array<string>"
    )
    assert sorted(
        map(tuple, find_phrases(index, phrases_df, slop).collect())
    ) == sorted(expected)


def test_contamination_threshold_with_dirty_benchmark_and_documents(spark):
    items = [
        (10, "Red fox"),
        (10, "Red fox"),
        (9, "red, FOX!"),
        (None, "blue jay"),
        (3, None),
    ]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    texts = {
        1: f"red fox {generate_text(38, 1)}",
        2: f"red fox {generate_text(39, 2)}",
        3: "blue jay",
        4: "red old fox",
        5: None,
    }
    actual = collect_by_id(
        measure_contamination(
            add_dirty_data(create_documents_df(spark, texts)), benchmark
        )
    )
    assert [tuple(actual[i].values()) for i in texts] == [
        (40, 2, ["10", "9"], 0, True),
        (41, 2, ["10", "9"], 0, False),
        (2, 2, [], 0, True),
        (3, 0, [], 1, False),
        (0, 0, [], 0, False),
    ]


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, {1: "red fox"})
    benchmark = docs.toDF("item_id", "text")
    assert measure_contamination(docs.limit(0), benchmark).collect() == []
    assert not measure_contamination(docs, benchmark.limit(0)).first().contaminated
