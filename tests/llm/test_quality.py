import numpy as np
import pytest
from pyspark.sql.functions import expr

from seqfeed.llm import queries
from seqfeed.llm.quality import MAX_PRIOR_STRENGTH, fit_prior, evaluate_document_quality
from seqfeed.operators import joins
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    generate_text,
    add_dirty_data,
)

SCHEMA = "doc_id bigint, text string, source string"


def create_host_documents(spark, host_counts: dict[str | None, tuple[int, int]]):
    """Create a documents DataFrame from per-host counts of (valid, too short) documents."""
    rows = [
        (generate_text(60 if n < n_valid else 5, n), host)
        for host, (n_valid, n_short) in host_counts.items()
        for n in range(n_valid + n_short)
    ]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)


def test_signals_match_reference_sql(spark, text_dir):
    result_df = queries.quality_rules(spark, text_dir)
    assert_matches_sql(result_df, queries.QUALITY_SIGNALS_SQL, text_dir)


def test_signals_match_hand_computed_values(spark):
    boundary_text = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    texts = [
        "a b c d a b c\né <#>\n \né <#>\n ",
        None,
        boundary_text,
        "x " + boundary_text,
    ]
    docs = spark.createDataFrame(
        [(i, text, None) for i, text in enumerate(texts)], SCHEMA
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    ]
    assert [
        tuple(row)
        for row in evaluate_document_quality(docs)
        .sort("doc_id")
        .select(columns)
        .collect()
    ] == [
        (11, 15, 6, 1, 6, False),
        (0, 0, 0, 0, 0, False),
        (50, 90, 0, 0, 25, True),
        (51, 91, 0, 0, 26, False),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_only_hosts_with_enough_failures_are_rejected(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    host_counts = {f"good{i}": (18, i % 3) for i in range(20)}
    host_counts |= {"junk": (20, 40), "unlucky": (1, 2), None: (2, 30)}
    rows = (
        evaluate_document_quality(create_host_documents(spark, host_counts))
        .filter("NOT base_failed")
        .collect()
    )
    assert {row.host for row in rows if not row.kept} == {"junk"}
    rates = {row.host: row.host_failure_rate for row in rows}
    assert rates[None] is None
    assert 0 < rates["good0"] < rates["unlucky"] < 0.5 < rates["junk"] < 2 / 3


def test_fit_prior_recovers_parameters_of_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    failures = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    hosts = spark.createDataFrame(
        np.column_stack([doc_counts, failures]), ["n_docs", "n_failed"]
    )
    assert fit_prior(hosts) == pytest.approx((0.2, 20), rel=0.1)
    assert fit_prior(hosts.limit(1)).strength == MAX_PRIOR_STRENGTH


def test_hosts_can_be_parsed_from_urls(spark):
    urls = ["https://a.example/1", "http://a.example/2?x", "no url"]
    docs = spark.createDataFrame([(i, "", url) for i, url in enumerate(urls)], SCHEMA)
    actual = collect_by_id(
        evaluate_document_quality(docs, expr("try_parse_url(source, 'HOST')"))
    )
    assert [actual[i]["host"] for i in range(3)] == ["a.example", "a.example", None]


def test_handles_dirty_and_empty_input(spark):
    docs = create_host_documents(spark, {"a": (3, 1), None: (1, 1)})
    assert collect_by_id(
        evaluate_document_quality(add_dirty_data(docs))
    ) == collect_by_id(evaluate_document_quality(docs))
    assert evaluate_document_quality(docs.limit(0)).collect() == []
