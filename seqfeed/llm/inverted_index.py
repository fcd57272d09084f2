"""A positional inverted index with phrase and proximity search, using only Spark built-ins.

Each task indexes its own documents into a segment with postings clustered by term. Building the
index therefore needs no shuffle, and the posting list of a very common term is spread across all
segments. A search starts from each phrase's rarest term and intersects the posting lists of the
other terms, shifted by their offsets in the phrase, so long posting lists are only processed for
candidate documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    translate,
    when,
)

from seqfeed.llm.corpus import repartition_if_small, select_document_texts
from seqfeed.operators.joins import NARROW_ROW_BYTES, broadcast_if_small
from seqfeed.session import materialize

_POSTINGS_SCHEMA = "term string, doc_id bigint, position int"
_MATCH_COLUMNS = ("phrase_id", "length", "doc_id", "start")

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_raw_terms(text_col: str) -> Column:
    """Tokenize a text column into terms, without applying ``fold_case``."""
    return regexp_extract_all(text_col, lit(_TERM_PATTERN), 0)


def fold_case(term: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = length(term) == octet_length(term)
    return when(is_ascii, lower(term)).otherwise(
        translate(term, _UPPER, _UPPER.lower())
    )


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the documents' postings (``term, doc_id, position``) to a new path and return them.

    Null or empty text produces no postings. Rows with a null ``doc_id`` are dropped, and duplicate
    rows are indexed once.
    """
    (
        repartition_if_small(select_document_texts(docs))
        .select(
            "doc_id", posexplode(extract_raw_terms("text")).alias("position", "term")
        )
        .select(fold_case(col("term")).alias("term"), "doc_id", "position")
        # Terms only need to be clustered, and Spark sorts integers much faster than strings.
        .sortWithinPartitions(F.hash("term"))
        .write.parquet(path, compression="zstd")
    )
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``write_index``."""
    return spark.read.schema(_POSTINGS_SCHEMA).parquet(path)


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find every occurrence of ``phrases``, a table of unique ``phrase_id`` and their ``terms``.

    Returns ``phrase_id, length, doc_id, start, exact``. Each occurrence of a phrase's rarest term
    (the earliest one on ties) gives a candidate start position. The candidate matches if every
    other term is within ``slop`` of its expected position, and is ``exact`` if every term is at
    its expected position. An empty phrase matches nothing.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    phrase_terms = materialize(
        phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (shift, term)"
        )
    )
    size_hint = (
        phrase_terms.selectExpr(
            f"sum(1 + octet_length(term) DIV {NARROW_ROW_BYTES})"
        ).first()[0]
        or 0
    )

    def get_postings(terms: DataFrame) -> DataFrame:
        distinct_terms = broadcast_if_small(terms.select("term").distinct(), size_hint)
        return index.join(distinct_terms, "term", "left_semi")

    frequencies = materialize(get_postings(phrase_terms).groupBy("term").count())
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "shift"
    )
    ranked_terms = materialize(
        phrase_terms.join(broadcast_if_small(frequencies, size_hint), "term", "left")
        .withColumn("rarity", row_number().over(rarity_window))
        .drop("count")
    )

    matches = (
        index.join(
            broadcast_if_small(ranked_terms.filter("rarity = 1"), size_hint), "term"
        )
        .selectExpr(*_MATCH_COLUMNS[:-1], "position - shift AS start", "true AS exact")
        .transform(materialize)
    )
    # The second-rarest term prunes nearly all false positives before common terms are joined.
    for stage_terms in (
        ranked_terms.filter("rarity = 2"),
        ranked_terms.filter("rarity > 2"),
    ):
        candidate_docs = broadcast_if_small(
            materialize(matches.select("doc_id").distinct())
        )
        postings = get_postings(stage_terms).join(candidate_docs, "doc_id", "left_semi")
        required_terms = broadcast_if_small(
            stage_terms.select("phrase_id", "shift", "term"), size_hint
        )
        matches = materialize(
            _intersect_postings(matches, required_terms, postings, slop)
        )
    return matches


def _intersect_postings(
    matches: DataFrame, required_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep matches where every required term occurs within ``slop`` of its expected position.

    The join key includes a narrow position bucket (``cell``), so a term repeated throughout a long
    document joins each expected position to a few postings rather than all of them.
    """
    bucket_size = 8 * slop + 1
    buckets_expr = f"sequence((place - {slop}) DIV {bucket_size}, (place + {slop}) DIV {bucket_size})"
    # The left join and explode_outer preserve phrases that have no remaining terms.
    probes = (
        matches.join(required_terms, "phrase_id", "left")
        .selectExpr("*", "start + shift AS place")
        .selectExpr("*", f"explode_outer({buckets_expr}) AS cell")
    )
    posting_lists = postings.groupBy(
        "doc_id", "term", expr(f"position DIV {bucket_size} AS cell")
    ).agg(collect_list("position").alias("positions"))
    distance = expr(
        "array_min(transform(positions, position -> abs(position - place)))"
    )
    return (
        probes.join(posting_lists, ["doc_id", "term", "cell"], "left")
        .groupBy(*_MATCH_COLUMNS, "exact", "shift")
        .agg(F.min(distance).alias("distance"))
        .groupBy(*_MATCH_COLUMNS, "exact")
        .agg(
            expr(
                f"max(IF(shift IS NULL, 0, coalesce(distance, {slop + 1}))) AS farthest"
            )
        )
        .filter(col("farthest") <= slop)
        .selectExpr(*_MATCH_COLUMNS, "exact AND farthest = 0 AS exact")
    )
