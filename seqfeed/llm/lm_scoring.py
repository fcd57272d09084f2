"""Score whole documents with a recurrent language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per document. Word counts cover all training
documents and are stored in a table. The network's vocabulary holds the most frequent words and one
out-of-vocabulary token, whose probability is split among the remaining words in proportion to
their smoothed counts.

The network is also trained on every training document. In each of a fixed number of stages,
replicas train on disjoint sets of documents and their weights are then averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from seqfeed.llm import arrays
from seqfeed.llm.adam import Adam
from seqfeed.llm.arrays import Batches
from seqfeed.llm.corpus import repartition_if_small, select_document_texts
from seqfeed.llm.gru import END, Gru
from seqfeed.session import ship_package, materialize_to_parquet, task_count

SMOOTHING = 0.5
RARE = END + 1

_MAX_LEXICON_WORD_BYTES = 64
_CHUNK_BYTES = 1 << 23
_MAX_LANES = 512
_MIN_UPDATES_PER_CHUNK = 128
_MAX_REPLICAS = 4096
_WEIGHTS_PER_ROW = 4096

_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, ids binary, n_rare bigint, n_listed bigint, "
    "listed_evidence double, rare_evidence double, unlisted array<string>"
)
_WEIGHTS_SCHEMA = "piece bigint, n_tokens bigint, values binary"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training hyperparameters. ``listed_words`` caps the broadcast lexicon's size."""

    vocabulary: int = 8192
    width: int = 16
    listed_words: int = 1 << 18
    truncation_steps: int = 16
    rate: float = 0.02
    stages: int = 4
    tokens_per_replica: int = 1 << 21
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 2 <= self.vocabulary <= 1 << 16
            or self.listed_words > 1 << 20
            or self.width > 512
        ):
            raise ValueError("The model or the word list is too large to broadcast")


class _Lexicon(NamedTuple):
    """The top training words by descending frequency, their counts, and training set totals."""

    words: pa.Array
    counts: np.ndarray
    n_docs: int
    n_tokens: int
    n_types: int

    @property
    def smoothed_total(self) -> float:
        return self.n_tokens + SMOOTHING * (self.n_types + 1)

    def network_counts(self, vocabulary: int) -> np.ndarray:
        """Return the smoothed count of each token in the network's vocabulary."""
        in_vocab = np.append(self.n_docs, self.counts[: vocabulary - 2]) + SMOOTHING
        return np.insert(
            in_vocab, RARE, max(self.smoothed_total - in_vocab.sum(), SMOOTHING)
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Returns ``doc_id, held_out``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
    ``train_tokens``; ``base_score``, the log10 probability under a smoothed unigram model; and
    ``score``, the log10 probability under the network, with its hidden state carried through the
    whole document.

    Null or empty text yields only the end token. With no training documents, all word counts are
    zero and the network is untrained. Rows with a null ``doc_id`` are dropped, duplicate rows count
    once, and other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    ship_package(docs.sparkSession)
    corpus = repartition_if_small(
        select_document_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    )
    counts, lexicon = _count_words(corpus.filter("NOT held_out"), settings.listed_words)
    encode = partial(
        _encode, lexicon=sc.broadcast(lexicon), vocabulary=settings.vocabulary
    )
    encoded = materialize_to_parquet(
        corpus.mapInArrow(encode, _ENCODED_SCHEMA), "encoded-documents"
    )
    model = _train(
        encoded.filter("NOT held_out").select("doc_id", "ids"), lexicon, settings
    )

    scored = encoded.select("doc_id", "ids").mapInArrow(
        partial(_score, model=sc.broadcast(model)),
        "doc_id bigint, n_tokens bigint, network double",
    )
    # The evidence columns sum log10(token's smoothed count / smoothed count of an unseen token).
    unlisted_stats = (
        encoded.selectExpr("doc_id", "explode(unlisted) AS word")
        .join(counts, "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_found"),
            F.sum(F.log10(col("n") / SMOOTHING + 1)).alias("found_evidence"),
        )
    )
    log_p_unseen = log10(SMOOTHING / lexicon.smoothed_total)
    log_p_unseen_if_rare = log10(
        SMOOTHING / lexicon.network_counts(settings.vocabulary)[RARE]
    )
    return (
        encoded.join(scored, "doc_id")
        .join(unlisted_stats, "doc_id", "left")
        .fillna(0, ["n_found", "found_evidence"])
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            f"n_listed + n_found + {min(lexicon.n_docs, 1)} AS n_known",
            f"{lexicon.n_tokens}L AS train_tokens",
            f"n_tokens * {log_p_unseen}D + listed_evidence + found_evidence AS base_score",
            f"network + n_rare * {log_p_unseen_if_rare}D + rare_evidence + found_evidence AS score",
        )
    )


def _count_words(
    train_docs: DataFrame, max_lexicon_size: int
) -> tuple[DataFrame, _Lexicon]:
    partial_counts = train_docs.select("text").mapInArrow(
        _count_words_per_chunk, "word string, n bigint"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_docs, (n_words, n_types) = (
        train_docs.count(),
        counts.selectExpr("sum(n)", "count(*)").first(),
    )
    short_words = counts.filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
    top_words = _collect_top_words(short_words, max_lexicon_size)
    return counts, _Lexicon(
        words=top_words["word"].combine_chunks(),
        counts=top_words["n"].to_numpy(),
        n_docs=n_docs,
        n_tokens=(n_words or 0) + n_docs,
        n_types=n_types + min(n_docs, 1),
    )


def _collect_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` words, ordered by descending frequency.

    Words with the same count are either all included or all excluded.
    """
    histogram = counts.groupBy("n").count().sort(desc("n")).limit(limit + 1).toArrow()
    frequencies, n_words = arrays.numbers(histogram, "n", "count")
    cutoff = frequencies[np.cumsum(n_words) > limit].max(initial=0)
    top_words = counts.filter(col("n") > int(cutoff)).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def _count_words_per_chunk(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunk_batches(batches, "text", _CHUNK_BYTES):
        words, _ = arrays.split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _encode(
    batches: Batches, lexicon: Broadcast, vocabulary: int
) -> Iterator[pa.RecordBatch]:
    """Encode texts as token ids and compute per-document unigram statistics for lexicon words."""
    local_lexicon: _Lexicon = lexicon.value
    lexicon_size = len(local_lexicon.words)
    # Lookup tables indexed by word rank; the extra last entry is for words outside the lexicon.
    evidence = np.log10(np.append(local_lexicon.counts, 0) / SMOOTHING + 1)
    ranks = np.arange(lexicon_size + 1)
    rank_to_id = np.where(
        ranks < min(lexicon_size, vocabulary - 2), ranks + 2, RARE
    ).astype(np.uint16)
    for batch in arrays.chunk_batches(batches, "text", _CHUNK_BYTES):
        words, bounds = arrays.split_words(pc.ascii_lower(batch["text"]))
        rank = (
            pc.index_in(words, local_lexicon.words).fill_null(lexicon_size).to_numpy()
        )
        ids = rank_to_id[rank]
        unlisted_idx = np.flatnonzero(rank == lexicon_size)
        with_end_tokens = np.insert(ids, bounds[1:], END), bounds + np.arange(
            len(bounds)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "ids": arrays.to_binary_array(*with_end_tokens),
                "n_rare": arrays.row_sums(ids == RARE, bounds),
                "n_listed": arrays.row_sums(rank < lexicon_size, bounds),
                "listed_evidence": arrays.row_sums(evidence[rank], bounds)
                + log10(local_lexicon.n_docs / SMOOTHING + 1),
                "rare_evidence": arrays.row_sums(
                    (evidence * (rank_to_id == RARE))[rank], bounds
                ),
                "unlisted": arrays.to_list_array(
                    words.take(unlisted_idx), np.searchsorted(unlisted_idx, bounds)
                ),
            }
        )


def _train(
    train_docs: DataFrame, lexicon: _Lexicon, settings: LanguageModelSettings
) -> Gru:
    """Train for one epoch over all training documents, running one job per training stage."""
    spark = train_docs.sparkSession
    n_stages = settings.stages
    model = Gru.initial(
        lexicon.network_counts(settings.vocabulary), settings.width, settings.seed
    )
    target_replicas = ceil(
        (lexicon.n_tokens + 1) / n_stages / settings.tokens_per_replica
    )
    n_replicas = min(target_replicas, task_count(spark), _MAX_REPLICAS)
    doc_hash = xxhash64("doc_id", lit(settings.seed))
    for stage in range(n_stages):
        model_bc = spark.sparkContext.broadcast(model)
        rate = settings.rate * (1 - stage / n_stages)
        train = partial(
            _train_replica, start=model_bc, rate=rate, steps=settings.truncation_steps
        )
        averaged = (
            train_docs.filter(pmod(doc_hash, lit(n_stages)) == stage)
            .repartition(n_replicas)
            .sortWithinPartitions(doc_hash)
            .mapInArrow(train, _WEIGHTS_SCHEMA)
            .groupBy("piece")
            .applyInArrow(_average_replica_weights, _WEIGHTS_SCHEMA)
            .toArrow()
        )
        model_bc.destroy()
        if averaged.num_rows:
            weight_bytes = b"".join(averaged.sort_by("piece")["values"].to_pylist())
            model = model.with_flat(np.frombuffer(weight_bytes, np.float32))
    return model


def _train_replica(
    batches: Batches, start: Broadcast, rate: float, steps: int
) -> Iterator[pa.RecordBatch]:
    weights = start.value.flat()
    model = start.value.with_flat(weights)
    n_tokens = 0
    optimizer = Adam(model)
    for batch in arrays.chunk_batches(batches, "ids", _CHUNK_BYTES):
        ids = arrays.get_bytes_and_bounds(batch["ids"])[0].view(np.uint16)
        n_tokens += len(ids)
        batch_size = min(n_tokens // (steps * _MIN_UPDATES_PER_CHUNK) + 1, _MAX_LANES)
        # Smaller batches give noisier gradients, so scale down the learning rate.
        model.learn(
            ids, optimizer, rate * (batch_size / _MAX_LANES) ** 0.25, batch_size, steps
        )
    if n_tokens:
        bounds = arrays.run_bounds(np.arange(len(weights)) // _WEIGHTS_PER_ROW)
        shard_ids = np.arange(len(bounds) - 1)
        columns = [
            shard_ids,
            np.full_like(shard_ids, n_tokens),
            arrays.to_binary_array(weights, bounds),
        ]
        yield pa.record_batch(columns, ["piece", "n_tokens", "values"])


def _average_replica_weights(replicas: pa.Table) -> pa.Table:
    """Average one parameter shard across replicas, weighted by their training token counts."""
    n_tokens = replicas["n_tokens"].to_numpy()
    weights = arrays.get_bytes_and_bounds(replicas["values"].combine_chunks())[0].view(
        np.float32
    )
    mean = (n_tokens / n_tokens.sum()).astype(np.float32) @ weights.reshape(
        len(n_tokens), -1
    )
    return pa.table(
        {
            "piece": replicas["piece"][:1],
            "n_tokens": [n_tokens.sum()],
            "values": [mean.tobytes()],
        }
    )


def _score(batches: Batches, model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunk_batches(batches, "ids", _CHUNK_BYTES):
        data, byte_bounds = arrays.get_bytes_and_bounds(batch["ids"])
        bounds = byte_bounds // 2
        log_probs = model.value.log_probabilities(data.view(np.uint16), bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "network": arrays.row_sums(log_probs, bounds) / log(10),
            }
        )
