"""Deduplicate passages across documents, using Aho-Corasick automata to locate them.

The corpus is range-partitioned by ``doc_id`` into small shards, and its text is shuffled once.

1. Each shard emits the fingerprints of its distinct word windows. A fingerprint that occurs in two
   documents marks a duplicate phrase. The first shard containing it is its *owner*, and the shards
   in which it recurs are its *audience*.
2. The owner extracts the phrase from the first document containing it. Adjacent phrases with the
   same audience are merged into one passage, which is joined to the audience shards.
3. Each shard compiles the phrases it received into automata and scans all its documents to locate
   every occurrence.

A phrase counts once per shard regardless of frequency, and is extracted once regardless of audience
size, so boilerplate does not cause task skew. The automata match the actual words, so there are no
false positives. A duplicate is missed only on a 64-bit fingerprint collision.
"""

from collections.abc import Iterator
from itertools import accumulate, chain, pairwise, repeat
from math import isqrt
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from seqfeed.llm import arrays
from seqfeed.llm.corpus import column, select_document_texts
from seqfeed.operators.ranges import sample_range_boundaries, find_range_index
from seqfeed.session import materialize, ship_package, task_count

_MIN_BUCKET_BITS = 8
_TEXT_BYTES_PER_BUCKET = 8 << 20
_DOCUMENT_OVERHEAD_BYTES = 64
_PHRASES_PER_PASSAGE = 1 << 10
_PHRASES_PER_AUTOMATON = 1 << 16

_FINGERPRINTS_SCHEMA = "bucket int, shard int, fingerprints binary"
_PASSAGE_REQUESTS_SCHEMA = "shard int, fingerprints binary, audiences binary"
_RECIPIENTS_SCHEMA = "owner int, audience int, shard int"
_PASSAGES_SCHEMA = "owner int, audience int, first_doc_id bigint, passage string"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "spans array<struct<start: bigint, stop: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``; the remaining ``text``, with its original whitespace; ``n_words`` before
    removal; ``n_removed``; the removed ``spans`` of word positions, with exclusive ``stop``; and
    ``rest``, a struct of all input columns except the text. Windows are matched against the
    original input, so the first document keeps a passage even if it contains it more than once.

    A null text is returned as an empty string, and a text shorter than the window is unchanged.
    Rows with a null ``doc_id`` are dropped, duplicate rows count once, and other columns may have
    any name.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    ship_package(spark)
    passthrough = struct(*(column(name) for name in docs.columns if name != "text"))
    corpus = select_document_texts(docs, passthrough.alias("rest"))
    size_expr = f"octet_length(text) + {_DOCUMENT_OVERHEAD_BYTES}L AS size"
    doc_sizes = materialize(corpus.selectExpr("doc_id", size_expr))
    shard_id = find_range_index(
        spark,
        sample_range_boundaries(doc_sizes, "doc_id", shard_bytes, "size"),
        "doc_id",
    )
    shards = _group_round_robin(corpus.withColumn("shard", shard_id), "shard")

    total_bytes = doc_sizes.selectExpr("sum(size)").first()[0] or 0
    bucket_bits = max(
        (total_bytes // _TEXT_BYTES_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS
    )
    passages = _find_repeated_passages(shards, window, bucket_bits)
    schema = StructType.fromDDL(_RESULT_SCHEMA).add(corpus.schema["rest"])
    return shards.cogroup(_group_round_robin(passages, "shard")).applyInArrow(
        lambda shard, shard_passages: _deduplicate_shard(shard, shard_passages, window),
        schema,
    )


def _group_round_robin(df: DataFrame, key_col: str) -> GroupedData:
    """Group by an integer key, assigning groups to partitions round-robin instead of by hash."""
    return df.repartitionById(task_count(df.sparkSession), key_col).groupBy(key_col)


def _find_repeated_passages(
    shards: GroupedData, window: int, bucket_bits: int
) -> DataFrame:
    """Return ``shard, first_doc_id, passage`` for the passages each shard must search for."""
    fingerprints = shards.applyInArrow(
        lambda shard: _bucket_fingerprints(shard, window, bucket_bits),
        _FINGERPRINTS_SCHEMA,
    )
    buckets = _group_round_robin(fingerprints, "bucket")
    requests = _group_round_robin(
        buckets.applyInArrow(_build_passage_requests, _PASSAGE_REQUESTS_SCHEMA), "shard"
    )
    passages = shards.cogroup(requests).applyInArrow(
        lambda shard, shard_requests: _extract_passages(shard, shard_requests, window),
        _PASSAGES_SCHEMA,
    )
    recipients = buckets.applyInArrow(
        _list_recipient_shards, _RECIPIENTS_SCHEMA
    ).distinct()
    return recipients.join(passages, ["owner", "audience"]).drop("owner", "audience")


class _Shard:
    """A shard's documents, sorted by ``doc_id`` and split into words."""

    def __init__(self, rows: pa.Table):
        (self.rows,) = rows.sort_by("doc_id").combine_chunks().to_batches()
        self.number = self.rows["shard"][0].as_py()
        self.words, self.bounds = arrays.split_words(self.rows["text"])
        self.row_of_word = arrays.bounds_to_row_indices(self.bounds)
        self.doc_of_word = self.rows["doc_id"].to_numpy()[self.row_of_word]

    def different_windows(
        self, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints, each with its first and last word offset."""
        vocabulary, word_ids = arrays.distinct(self.words.cast(pa.binary()))
        word_bytes = vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[word_ids]
        fingerprints = arrays.RollingHash(window, len(hashes))(hashes)
        n_starts = len(fingerprints)
        starts = np.flatnonzero(
            self.row_of_word[:n_starts] == self.row_of_word[window - 1 :]
        )
        starts = starts[np.argsort(fingerprints[starts])]
        run_starts = arrays.run_bounds(fingerprints[starts])[:-1]
        first_starts, last_starts = (
            ufunc.reduceat(starts, run_starts) for ufunc in (np.minimum, np.maximum)
        )
        return fingerprints[first_starts], first_starts, last_starts


def _delta_encode(sorted_values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each run of fingerprints and split it into byte planes to aid compression."""
    deltas = np.diff(sorted_values, prepend=np.uint64(0))
    deltas[bounds[:-1]] = sorted_values[bounds[:-1]]
    packed = np.empty(8 * len(deltas), np.uint8)
    for plane, indices in zip(
        deltas.view(np.uint8).reshape(-1, 8).T, _iter_byte_plane_indices(bounds)
    ):
        packed[indices] = plane
    return arrays.to_binary_array(packed, 8 * bounds)


def _delta_decode(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed, byte_bounds = arrays.get_bytes_and_bounds(runs)
    bounds = byte_bounds // 8
    deltas = np.empty(len(packed) // 8, np.uint64)
    for plane, indices in zip(
        deltas.view(np.uint8).reshape(-1, 8).T, _iter_byte_plane_indices(bounds)
    ):
        plane[:] = packed[indices]
    prefix_sums = deltas.cumsum()
    return (
        prefix_sums - np.repeat((prefix_sums - deltas)[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def _iter_byte_plane_indices(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield every value's offset in the packed buffer for each of the eight byte planes."""
    sizes = np.diff(bounds)
    base_indices = arrays.ranges(8 * bounds[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    return accumulate(repeat(strides, 7), initial=base_indices)


def _bucket_fingerprints(rows: pa.Table, window: int, bucket_bits: int) -> pa.Table:
    """Bucket a shard's fingerprints, emitting each once, or twice if several documents share it."""
    shard = _Shard(rows)
    fingerprints, first_starts, last_starts = shard.different_windows(window)
    emitted = np.repeat(
        fingerprints,
        1 + (shard.row_of_word[first_starts] != shard.row_of_word[last_starts]),
    )
    buckets = (emitted >> np.uint64(64 - bucket_bits)).astype(np.int32)
    bounds = arrays.run_bounds(buckets)
    return pa.table(
        {
            "bucket": buckets[bounds[:-1]],
            "shard": np.full(len(bounds) - 1, shard.number, np.int32),
            "fingerprints": _delta_encode(emitted, bounds),
        }
    )


class _Recurring(NamedTuple):
    """A bucket's entries with duplicate fingerprints, each with its owner and audience."""

    fingerprint: np.ndarray
    shard: np.ndarray
    owner: np.ndarray
    audience: np.ndarray
    is_first: np.ndarray

    @classmethod
    def among(cls, bucket: pa.Table) -> "_Recurring":
        fingerprints, run_bounds = _delta_decode(
            bucket["fingerprints"].combine_chunks()
        )
        shards = np.repeat(bucket["shard"].to_numpy(), np.diff(run_bounds))
        order = np.argsort(fingerprints)
        counts = np.diff(arrays.run_bounds(fingerprints[order]))
        order = order[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        bounds = arrays.sizes_to_bounds(counts)
        phrase_ids = arrays.bounds_to_row_indices(bounds)
        shards = np.sort(phrase_ids << 32 | shards[order]).astype(np.int32)
        # The audience id is a hash of its shards. A collision only sends a passage to extra shards.
        audiences = arrays.row_sums(arrays.splitmix64(shards), bounds).astype(np.int32)
        owners = shards[bounds[phrase_ids]]
        is_first = bounds[phrase_ids] == np.arange(len(order))
        return cls(fingerprints[order], shards, owners, audiences[phrase_ids], is_first)


def _build_passage_requests(bucket: pa.Table) -> pa.Table:
    duplicates = _Recurring.among(bucket)
    first_indices = np.flatnonzero(duplicates.is_first)
    first_indices = first_indices[
        np.argsort(duplicates.owner[first_indices], kind="stable")
    ]
    bounds = arrays.run_bounds(duplicates.owner[first_indices])
    return pa.table(
        {
            "shard": duplicates.owner[first_indices[bounds[:-1]]],
            "fingerprints": arrays.to_binary_array(
                duplicates.fingerprint[first_indices], bounds
            ),
            "audiences": arrays.to_binary_array(
                duplicates.audience[first_indices], bounds
            ),
        }
    )


def _list_recipient_shards(bucket: pa.Table) -> pa.Table:
    duplicates = _Recurring.among(bucket)
    occurrences = pa.table(
        {
            "owner": duplicates.owner,
            "audience": duplicates.audience,
            "shard": duplicates.shard,
        }
    )
    recipients = occurrences.filter(~duplicates.is_first)
    return recipients.group_by(recipients.column_names, use_threads=False).aggregate([])


def _extract_passages(rows: pa.Table, requests: pa.Table, window: int) -> pa.Table:
    shard = _Shard(rows)
    fingerprints, first_starts, _ = shard.different_windows(window)
    requested = arrays.get_bytes_and_bounds(requests["fingerprints"].combine_chunks())[
        0
    ].view(np.uint64)
    audiences = arrays.get_bytes_and_bounds(requests["audiences"].combine_chunks())[
        0
    ].view(np.int32)
    starts = first_starts[np.searchsorted(fingerprints, requested)]
    text_order = np.argsort(starts)
    starts = starts[text_order]
    audiences = audiences[text_order]
    run_starts, n_phrases = arrays.find_consecutive_runs(
        starts, audiences, shard.row_of_word[starts], starts // _PHRASES_PER_PASSAGE
    )
    joined, byte_offsets = arrays.join_words(shard.words)
    byte_ranges = zip(
        byte_offsets[starts[run_starts]],
        byte_offsets[starts[run_starts] + n_phrases + window - 1],
    )
    return pa.table(
        {
            "owner": np.full(len(run_starts), shard.number, np.int32),
            "audience": audiences[run_starts],
            "first_doc_id": shard.doc_of_word[starts[run_starts]],
            "passage": pa.array(
                [joined[start:stop] for start, stop in byte_ranges], pa.binary()
            ).view(pa.string()),
        }
    )


def _deduplicate_shard(rows: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    shard = _Shard(rows)
    coverage_deltas = np.zeros(len(shard.words) + 1, np.int32)
    for starts in _find_later_occurrences(shard, passages, window):
        coverage_deltas[starts] += 1
        coverage_deltas[starts + window] -= 1
    remove_mask = np.cumsum(coverage_deltas[:-1]) > 0
    arrays.release_memory()

    removed_indices = np.flatnonzero(remove_mask)
    run_starts, run_lengths = arrays.find_consecutive_runs(
        removed_indices, shard.row_of_word[removed_indices]
    )
    starts = (
        removed_indices[run_starts]
        - shard.bounds[shard.row_of_word[removed_indices[run_starts]]]
    )
    spans = pa.StructArray.from_arrays(
        [starts, starts + run_lengths], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "text": _remove_words(shard.rows["text"], remove_mask),
            "n_words": np.diff(shard.bounds),
            "n_removed": arrays.row_sums(remove_mask, shard.bounds),
            "spans": arrays.to_list_array(
                spans, np.searchsorted(removed_indices[run_starts], shard.bounds)
            ),
            "rest": shard.rows["rest"],
        }
    )


def _find_later_occurrences(
    shard: _Shard, passages: pa.Table, window: int
) -> Iterator[np.ndarray]:
    """Yield, per automaton, the word offsets of phrases that also occur in an earlier document."""
    phrase_words, bounds = arrays.split_words(passages["passage"].combine_chunks())
    encoded_phrases, encoded_text = _encode_words_as_char_pairs(
        phrase_words, shard.words
    )
    first_doc_ids = passages["first_doc_id"].to_numpy()
    n_phrases = np.diff(bounds) - window + 1
    for batch_start, batch_stop in pairwise(
        arrays.run_bounds(np.cumsum(n_phrases) // _PHRASES_PER_AUTOMATON)
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in range(batch_start, batch_stop):
            for offset in range(
                2 * bounds[passage_id],
                2 * (bounds[passage_id] + n_phrases[passage_id]),
                2,
            ):
                automaton.add_word(
                    encoded_phrases[offset : offset + 2 * window], passage_id
                )
        automaton.make_automaton()
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(encoded_text)), np.int64
        )
        match_ends = matches[0::2] // 2
        source_doc_ids = first_doc_ids[matches[1::2]]
        starts = match_ends - window + 1
        doc_ids = shard.doc_of_word[match_ends]
        yield starts[
            (shard.doc_of_word[starts] == doc_ids) & (source_doc_ids < doc_ids)
        ]


def _encode_words_as_char_pairs(
    phrase_words: pa.Array, text_words: pa.Array
) -> tuple[str, str]:
    """Encode each word as two characters to keep automaton size and node fan-out small.

    The two characters come from disjoint alphabets, so matches align with word boundaries. All
    words that appear in no phrase share one code.
    """
    _, word_ids = arrays.distinct(pa.concat_arrays([phrase_words, text_words]))
    vocab_size = word_ids[: len(phrase_words)].max(initial=-1) + 1
    base = isqrt(vocab_size) + 1
    high, low = np.divmod(np.minimum(word_ids, vocab_size), base)
    encoded = (
        np.column_stack([1 + high, 1 + base + low])
        .astype("<u4")
        .tobytes()
        .decode("utf-32le")
    )
    return encoded[: 2 * len(phrase_words)], encoded[2 * len(phrase_words) :]


def _remove_words(texts: pa.Array, remove_mask: np.ndarray) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from each text."""
    data, bounds = arrays.get_bytes_and_bounds(texts)
    in_word = ~arrays.is_space(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[bounds] = True
    is_word_start = in_word & (is_text_boundary[:-1] | ~np.roll(in_word, 1))
    segment_bounds = np.flatnonzero(np.append(is_word_start, False) | is_text_boundary)
    keep_mask = np.ones(len(segment_bounds) - 1, bool)
    keep_mask[is_word_start[segment_bounds[:-1]]] = ~remove_mask
    output_bounds = arrays.sizes_to_bounds(np.diff(segment_bounds) * keep_mask)[
        np.searchsorted(segment_bounds, bounds)
    ]
    return arrays.to_binary_array(
        data[np.repeat(keep_mask, np.diff(segment_bounds))], output_bounds
    ).view(pa.string())
