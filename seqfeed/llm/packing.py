"""Pack documents by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split according to the binary representation of its length, longest segment first,
and each segment becomes a training sequence. Sequences of equal length form a bucket, from which
batches are sampled. Sequences never cross document boundaries and need no padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from seqfeed.llm import arrays
from seqfeed.llm.arrays import Batches
from seqfeed.llm.corpus import repartition_if_small, select_document_texts
from seqfeed.llm.tokenizing import broadcast_tokenizer
from seqfeed.operators.running import (
    RunningAggregate,
    with_blocks,
    with_running_aggregates,
)
from seqfeed.session import materialize_to_parquet

_CHUNK_BYTES = 1 << 22
# Rows include their token ids, so they are numbered in smaller blocks than narrow rows would be.
_PIECES_PER_BLOCK = 512
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_by_powers_of_two(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and return one row per sequence.

    The output columns are ``sequence_id``; ``length``, the bucket key; ``doc_id``; ``start``, the
    token offset within the document; ``doc_tokens``; ``ids``, as little-endian unsigned 32-bit
    integers; and their checksum ``ids_crc32``. Sequence ids are consecutive from 0, ordered by
    descending length and then by ``doc_id`` and ``start``, so each bucket is a contiguous id range.
    To store the buckets, write the result partitioned by ``length``.

    A null or empty text yields one sequence containing only ``end_id``. Rows with a null ``doc_id``
    are dropped, duplicate rows count once, and other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    split_fn = partial(
        _split_into_sequences, tokenizer=tokenizer, end_id=end_id, max_length=max_length
    )
    sequences = repartition_if_small(select_document_texts(docs)).mapInArrow(
        split_fn, _PIECES_SCHEMA
    )
    materialized_df = materialize_to_parquet(
        sequences.withColumn("ids_crc32", crc32("ids")), "pieces"
    )
    blocked_df, block_cols = with_blocks(materialized_df, "doc_id", _PIECES_PER_BLOCK)
    numbered_df = with_running_aggregates(
        blocked_df,
        ["-length", *block_cols],
        RunningAggregate("sum", "1L", "sequence_id"),
        tie_break=["start"],
    )
    return numbered_df.select(
        "sequence_id", "length", "doc_id", "start", "doc_tokens", "ids", "ids_crc32"
    )


def _split_into_sequences(
    batches: Batches, tokenizer: Broadcast, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for batch in arrays.chunk_batches(batches, "text", _CHUNK_BYTES):
        token_ids, doc_bounds = tokenizer.value.encode(batch["text"], end_id)
        doc_tokens = np.diff(doc_bounds)
        n_sequences = doc_tokens[:, None] // bucket_lengths
        n_sequences[:, 1:] %= 2
        row_indices = np.repeat(np.arange(len(batch)), n_sequences.sum(axis=1))
        lengths = np.repeat(np.tile(bucket_lengths, len(batch)), n_sequences.ravel())
        sequence_bounds = arrays.sizes_to_bounds(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": sequence_bounds[:-1] - doc_bounds[row_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": arrays.to_binary_array(token_ids, sequence_bounds),
            }
        )
