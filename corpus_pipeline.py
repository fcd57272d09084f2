"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.

All stages drop rows with a null ``doc_id``, deduplicate on ``doc_id`` and treat null text as empty.
Additional columns may have any name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from seqfeed.llm.corpus import read_table, exclude_documents
from seqfeed.llm.decontamination import measure_contamination
from seqfeed.llm.packing import pack_by_powers_of_two
from seqfeed.llm.phrase_dedup import remove_repeated_passages
from seqfeed.llm.quality import evaluate_document_quality
from seqfeed.llm.simhash import find_near_duplicates
from seqfeed.llm.tokenizing import tokenizer_path
from seqfeed.session import materialize_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, short and repetitive documents, and all documents from low-quality sources."""
    return exclude_documents(docs, evaluate_document_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each SimHash cluster. Empty texts form a single cluster."""
    clusters = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed for shortened texts. Documents that already had no words are kept.
    """
    cleaned = remove_repeated_passages(docs, window=13).filter(
        "n_removed < greatest(n_words, 1)"
    )
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        updated_length = when(col("n_removed") > 0, length("text"))
        columns["n_chars"] = updated_length.otherwise(columns["n_chars"])
    return cleaned.select(*(value.alias(name) for name, value in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination = measure_contamination(
        docs, benchmark, window=13, min_hit_percent=5, slop=0
    )
    return exclude_documents(docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed training sequences with token ids. Each is a single chunk with ``offset`` 0."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    sequences = pack_by_powers_of_two(docs, tokenizer, end_id=2, max_length=4096)
    return sequences.selectExpr("*", "0L AS offset")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
