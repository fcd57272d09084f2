"""Queries that run each text operator with its production settings on a directory of tables.

The queries return per-row counts and digests instead of texts and token ids, so that two runs can
be compared cheaply. Where a result can be expressed in SQL, a constant next to the query holds a
DuckDB reference implementation, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2

from seqfeed.llm.corpus import held_out, read_table, words
from seqfeed.llm.decontamination import measure_contamination
from seqfeed.llm.lm_scoring import score_documents
from seqfeed.llm.packing import pack_by_powers_of_two
from seqfeed.llm.phrase_dedup import remove_repeated_passages
from seqfeed.llm.quality import evaluate_document_quality
from seqfeed.llm.simhash import find_near_duplicates
from seqfeed.llm.suffix_dedup import remove_repeated_substrings
from seqfeed.llm.token_store import read_token_store, write_token_store
from seqfeed.llm.tokenizing import tokenizer_path
from seqfeed.llm.toxicity import fit_toxicity, score_toxicity
from seqfeed.llm.warc import read_warc, write_warc
from seqfeed.session import work_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for every document and its source host."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


QUALITY_SIGNALS_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split
    ), windows AS (
        SELECT doc_id, i, count(phrase) OVER (PARTITION BY doc_id, phrase) AS n
        FROM (SELECT *, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
              FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i))
    ), repeats AS (
        SELECT doc_id, count(DISTINCT i + j) AS covered
        FROM windows, range(3) AS offsets(j) WHERE n > 1 GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring repeated in the corpus, and summarize the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, linking pairs within Hamming distance 4."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=4, max_distance=4).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on two of three folds, and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter(~held_out(folds=3)))
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", held_out(folds=3), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent language model on four of five folds, and score every document."""
    return score_documents(read_table(spark, data_dir, "documents"), held_out(folds=5))


# DuckDB has no built-in crc32, so it must be registered on the connection.
UNIGRAM_SCORES_SQL = r"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out, unnest(regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') || [' end']) AS token
        FROM documents
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word window seen in an earlier document, and summarize the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(array_join(words("text"), " "), 256)
    return remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


KEPT_WORDS_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), ahead AS (
        SELECT *, count(*) OVER w AS n, string_agg(word, ' ') OVER w AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split)
        WINDOW w AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), judged AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY i ROWS 12 PRECEDING) AS removed
        FROM (SELECT *, n = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen
              FROM ahead)
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every document into unpadded, single-segment sequences of up to 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    return pack_by_powers_of_two(
        docs, tokenizer_file, end_id=2, max_length=4096
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicates as revisit records, then read and summarize them."""
    archive_dir = work_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids with grammar compression, then read and summarize them."""
    docs = read_table(spark, data_dir, "documents")
    path = work_folder(spark, "tokens")
    write_token_store(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents in which 13-word windows from the benchmark cover at least 5% of the words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(
        docs, benchmark, window=13, min_hit_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "n_near_matches",
    )


CONTAMINATION_SQL = r"""
    WITH split AS (
        SELECT is_item, id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    ), ahead AS (
        SELECT *, count(*) OVER w AS n, string_agg(word || ' ', '') OVER w AS phrase
        FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS i
              FROM split)
        WINDOW w AS (PARTITION BY is_item, id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), hits AS (
        SELECT doc.id, test.id::VARCHAR AS item, unnest(range(doc.i, doc.i + test.n)) AS position
        FROM ahead AS doc JOIN ahead AS test
          ON doc.word = test.word AND starts_with(doc.phrase, test.phrase)
        WHERE NOT doc.is_item AND test.is_item AND (test.n = 13 OR test.i = 1)
    ), totals AS (
        SELECT id, count(DISTINCT position) AS hit, count(DISTINCT item) AS items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS names
        FROM hits GROUP BY id
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
           coalesce(items, 0) AS n_items, sha256(coalesce(names, '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""
