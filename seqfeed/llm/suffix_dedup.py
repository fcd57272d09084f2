"""Remove duplicate substrings, found by a depth-limited radix sort of the corpus's suffixes.

Suffixes are MSD radix-sorted on their first ``window`` bytes only. Those still tied at that depth
are exactly the windows that occur more than once.

To distribute the sort, suffixes are partitioned by *anchor* (a minimizer): the minimum hash of the
short substrings in their window. Equal windows have equal anchors, so they are co-located. Adjacent
suffixes usually share an anchor and are shuffled together as one text segment. A segment whose
anchor occurs only once is dropped without shuffling its text. Hashes are used only for
partitioning; the sort compares the actual bytes.

A skewed anchor is salted into several parts. Each part forwards one copy of each of its windows to
the next round, where longer anchors separate them. This keeps every task's groups small.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, sort_array, struct

from seqfeed.llm import arrays
from seqfeed.llm.arrays import Batches
from seqfeed.llm.corpus import repartition_if_small, select_document_texts
from seqfeed.operators.joins import broadcast_if_small
from seqfeed.session import (
    materialize,
    ship_package,
    materialize_to_parquet,
    task_count,
)

_DIGIT_BYTES = 8
_CHUNK_BYTES = 1 << 19
_HASH_BLOCK = 1 << 16

_SEGMENTS_SCHEMA = "doc_id bigint, base bigint, start bigint, size bigint, anchor bigint, weight bigint"
_PARTITIONED_SCHEMA = "anchor bigint, part bigint, n_parts bigint, doc_id bigint, start bigint, bytes binary"
_SORTED_SCHEMA = "doc_id bigint, start bigint, stop bigint, bytes binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, max_bucket: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Returns ``doc_id``; ``n_bytes`` of its UTF-8 text; the removed ``spans``, in order, as ``start``
    and exclusive ``stop``; and the ``kept`` bytes, which may begin or end mid-character. All
    occurrences are removed, including the first and those within a single document. Matches never
    cross document boundaries. ``max_bucket``, the target number of segments per anchor that are
    sorted together, affects only the execution plan.

    Texts that are null, empty or shorter than the window have nothing removed. Rows with a null
    ``doc_id`` are dropped, duplicate rows count once, and other columns are ignored.
    """
    corpus = _texts_to_bytes(docs)
    spans = materialize(_find_repeated_spans(corpus, window, max_bucket))
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    return (
        corpus.join(broadcast_if_small(spans_by_doc, spans.count()), "doc_id", "left")
        .selectExpr("doc_id", "bytes", "coalesce(spans, array()) AS spans")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort suffixes within runs of equal ``buckets``, and return those tied at ``depth``.

    Returns their start offsets, ordered by group, and a mask marking the first of each group. Each
    pass reorders only the groups that its digit splits, and drops singleton groups.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    starts, is_group_start = starts.copy(), np.zeros(len(starts), bool)
    is_group_start[arrays.run_bounds(buckets)[:-1]] = True
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = 8 * max(offset + _DIGIT_BYTES - depth, 0)
        digits = digit_at[offset:][starts] >> np.uint64(excess_bits)
        groups = np.cumsum(is_group_start, dtype=np.int32)
        needs_split = np.zeros(len(starts) + 1, bool)
        needs_split[groups[1:][(digits[1:] != digits[:-1]) & ~is_group_start[1:]]] = (
            True
        )
        to_sort = np.flatnonzero(needs_split[groups])
        order = to_sort[np.lexsort((digits[to_sort], groups[to_sort]))]
        starts[to_sort], digits[to_sort] = starts[order], digits[order]
        is_group_start[1:] |= digits[1:] != digits[:-1]
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[is_tied]
        is_group_start = is_group_start[is_tied]
    return starts, is_group_start


def _texts_to_bytes(docs: DataFrame) -> DataFrame:
    return repartition_if_small(select_document_texts(docs)).selectExpr(
        "doc_id", "binary(text) AS bytes"
    )


def _find_repeated_spans(corpus: DataFrame, window: int, max_bucket: int) -> DataFrame:
    """Sort in rounds until no anchor is skewed, then merge the spans from all rounds."""
    if window < 2 or max_bucket < 2:
        raise ValueError("window and max_bucket must be at least 2")
    ship_package(corpus.sparkSession)
    fragments = corpus.selectExpr("doc_id", "0L AS base", "bytes")
    span_dfs = []
    # Once the anchor covers the whole window, each part of a skewed anchor reduces to a single row.
    anchor_sizes = chain((window // 6 + 1, window * 4 // 5), repeat(window))
    for seed, anchor_size in enumerate(anchor_sizes):
        segments = fragments.mapInArrow(
            partial(_find_segments, window=window, anchor_size=anchor_size, seed=seed),
            _SEGMENTS_SCHEMA,
        )
        round_result = materialize_to_parquet(
            _partition_segments(fragments, segments, max_bucket).mapInArrow(
                partial(_sort_suffixes, window=window), _SORTED_SCHEMA
            ),
            "sorted-suffixes",
        )
        span_dfs.append(round_result.filter("bytes IS NULL"))
        fragments = round_result.filter("bytes IS NOT NULL").selectExpr(
            "doc_id", "start AS base", "bytes"
        )
        if fragments.isEmpty():
            return _merge_spans(reduce(DataFrame.union, span_dfs))


def _partition_segments(
    fragments: DataFrame, segments: DataFrame, max_bucket: int
) -> DataFrame:
    """Extract the text of segments with a repeated anchor, and repartition by anchor and part."""
    # Spark splits a skewed join only if no aggregate shares its stage.
    repeated_anchors = materialize(
        segments.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 1")
        .selectExpr("anchor", f"ceil(total / {max_bucket}) AS n_parts")
    )
    segments_by_fragment = (
        segments.join(repeated_anchors, "anchor")
        .selectExpr("*", "pmod(xxhash64(doc_id, start, n_parts), n_parts) AS part")
        .groupBy("doc_id", "base")
        .agg(
            expr(
                "collect_list(struct(anchor, part, n_parts, start, size)) AS stretches"
            )
        )
    )
    return (
        fragments.join(segments_by_fragment, ["doc_id", "base"])
        .mapInArrow(_extract_segments, _PARTITIONED_SCHEMA)
        .repartition(task_count(fragments.sparkSession), "anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )


def _find_segments(
    batches: Batches, window: int, anchor_size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor; ``weight`` counts the anchor's occurrences."""
    hasher = arrays.RollingHash(anchor_size, _HASH_BLOCK + window, seed)
    for batch in batches:
        doc_ids, bases = arrays.numbers(batch, "doc_id", "base")
        data, bounds = arrays.get_bytes_and_bounds(batch["bytes"])
        # A window is valid only if it starts and ends within the same text.
        edges = np.sort(np.concatenate([bounds, bounds - window + 1]))
        for block_start in range(0, len(data) - window + 1, _HASH_BLOCK):
            hashes = hasher(data[block_start : block_start + _HASH_BLOCK + window - 1])
            anchor_positions = _sliding_argmin(hashes, window - anchor_size + 1)
            low, high = np.searchsorted(
                edges, [block_start, block_start + len(anchor_positions)]
            )
            splits = np.union1d(
                arrays.run_bounds(anchor_positions) + block_start, edges[low:high]
            )
            rows = arrays.find_row_indices(bounds, splits[:-1])
            valid = splits[:-1] + window <= bounds[rows + 1]
            starts = splits[:-1][valid]
            stops = splits[1:][valid]
            rows = rows[valid]
            anchors = hashes[anchor_positions[starts - block_start]].view(np.int64)
            runs = arrays.run_bounds(rows, anchors)
            first = runs[:-1]
            last = runs[1:] - 1
            rows = rows[runs[:-1]]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "base": bases[rows],
                    "start": starts[first] - bounds[rows] + bases[rows],
                    "size": stops[last] - starts[first] + window - 1,
                    "anchor": anchors[first],
                    "weight": np.diff(runs),
                }
            )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunk_batches(batches, "bytes", _CHUNK_BYTES):
        doc_ids, bases = arrays.numbers(batch, "doc_id", "base")
        data, bounds = arrays.get_bytes_and_bounds(batch["bytes"])
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["stretches"])
        )
        segments = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
        starts, sizes = arrays.numbers(segments, "start", "size")
        yield pa.record_batch(
            {
                **{name: segments[name] for name in ("anchor", "part", "n_parts")},
                "doc_id": doc_ids[rows],
                "start": starts,
                "bytes": _slice_bytes(data, starts - bases[rows] + bounds[rows], sizes),
            }
        )


def _sort_suffixes(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges (null ``bytes``) and ranges for the next round (with ``bytes``)."""
    chunks = arrays.chunk_batches(batches, "bytes", _CHUNK_BYTES)
    for batch in arrays.align_batches_to_groups(chunks, "anchor", "part"):
        # Deduplicate segments before sorting. Each suffix of a duplicate represents a tied group.
        unique_segments, segment_ids = arrays.distinct(batch["bytes"])
        _, first_rows, n_copies = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        anchors, n_parts = arrays.numbers(batch, "anchor", "n_parts")
        data, bounds = arrays.get_bytes_and_bounds(unique_segments)
        n_suffixes = np.diff(bounds) - window + 1
        suffixes = arrays.ranges(bounds[:-1], n_suffixes)
        buckets = np.repeat(anchors[first_rows], n_suffixes)
        tied, is_group_start = find_tied_suffixes(data, suffixes, buckets, window)

        duplicate_rows = np.flatnonzero(n_copies[segment_ids] > 1)
        yield _to_document_ranges(
            batch, duplicate_rows, 0, np.diff(bounds)[segment_ids[duplicate_rows]]
        )

        unresolved = suffixes[np.repeat(n_parts[first_rows] > 1, n_suffixes)]
        forwarded = unresolved[
            ~np.isin(unresolved, tied[~is_group_start], kind="table")
        ]
        for starts, with_bytes in ((np.sort(tied), False), (forwarded, True)):
            run_starts, counts = arrays.find_consecutive_runs(starts)
            starts = starts[run_starts]
            sizes = counts + window - 1
            rows = arrays.find_row_indices(bounds, starts)
            content = _slice_bytes(data, starts, sizes) if with_bytes else None
            yield _to_document_ranges(
                batch, first_rows[rows], starts - bounds[rows], sizes, content
            )


def _to_document_ranges(
    segments: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    """Convert segment-relative ranges in the given rows to document-relative ranges."""
    doc_ids, starts = arrays.numbers(segments, "doc_id", "start")
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "start": starts[rows] + offsets,
            "stop": starts[rows] + offsets + sizes,
            "bytes": pa.nulls(len(rows), pa.binary()) if content is None else content,
        }
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([buffer[start:stop] for start, stop in bounds], pa.binary())


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.select(
            "doc_id", "start", "stop", (col("start") > prev_max_stop).alias("opens")
        )
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("span")
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunk_batches(batches, "bytes", 8 * _CHUNK_BYTES):
        deduped_texts = []
        for text, spans in zip(batch["bytes"].to_pylist(), batch["spans"].to_pylist()):
            keep_starts = [0, *(span["stop"] for span in spans)]
            keep_stops = [*(span["start"] for span in spans), len(text)]
            deduped_texts.append(
                b"".join(
                    text[start:stop] for start, stop in zip(keep_starts, keep_stops)
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["bytes"]).cast(pa.int64()),
                "spans": batch["spans"],
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
