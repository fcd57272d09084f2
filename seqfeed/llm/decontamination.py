"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, sort_array, transform

from seqfeed.llm.corpus import select_document_texts
from seqfeed.llm.inverted_index import (
    find_phrases,
    fold_case,
    extract_raw_terms,
    write_index,
)
from seqfeed.session import materialize, work_folder


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Measure each document's n-gram overlap with ``benchmark`` (``item_id, text``).

    Returns ``doc_id`` and ``n_words``; ``n_hit``, the number of words covered by exact matches of
    benchmark n-grams (n = ``window``); ``item_ids``, the source items of those n-grams, as sorted
    strings; ``n_near_matches``, the number of inexact matches within ``slop`` positions, which may
    indicate edited copies; and ``contaminated``, true if ``n_hit`` is nonzero and at least
    ``min_hit_percent`` percent of ``n_words``. Pass the documents' stored ``index`` to reuse it
    across benchmarks.

    Null or empty text has no words: such documents are never flagged, and such items match nothing.
    Items with a null ``item_id`` count toward ``n_hit`` but are omitted from ``item_ids``. Rows
    with a null ``doc_id`` are dropped, duplicate documents and items count once, and other columns
    are ignored.
    """
    if index is None:
        index = write_index(docs, work_folder(docs.sparkSession, "inverted-index"))
    ngrams = materialize(extract_benchmark_windows(benchmark, window))
    matches = find_phrases(index, ngrams.select("phrase_id", "terms").distinct(), slop)
    exact_matches = matches.filter("exact")

    doc_lengths = index.groupBy("doc_id").agg(count("*").alias("n_words"))
    near_counts = (
        matches.filter("NOT exact")
        .groupBy("doc_id")
        .agg(count("*").alias("n_near_matches"))
    )
    matched_items = (
        exact_matches.select("doc_id", "phrase_id")
        .distinct()
        .join(ngrams, "phrase_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    result = select_document_texts(docs).select("doc_id")
    for metric in (
        doc_lengths,
        _count_covered_words(exact_matches),
        near_counts,
        matched_items,
    ):
        result = result.join(metric, "doc_id", "left")
    return result.fillna(0).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_near_matches",
        f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words AS contaminated",
    )


def extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id, phrase_id, terms`` for each n-gram of ``window`` terms.

    A non-empty item shorter than ``window`` yields a single row with all its terms.
    """
    if window < 1:
        raise ValueError("window must be positive")
    terms = transform(extract_raw_terms("text"), fold_case).alias("terms")
    return (
        benchmark.select(col("item_id").cast("string"), terms)
        .filter("size(terms) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(terms) - {window - 1}, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(terms, first, {window}) AS terms")
        .selectExpr(
            "item_id", "unhex(md5(array_join(terms, ' '))) AS phrase_id", "terms"
        )
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by any match in each document, without double-counting overlaps."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "reached", F.max(expr("start + length")).over(preceding_rows)
        )
        .groupBy("doc_id")
        .agg(
            expr("sum(greatest(start + length - greatest(start, reached), 0)) AS n_hit")
        )
    )
