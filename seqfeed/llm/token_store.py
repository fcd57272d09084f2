"""Random-access storage for token ids, compressed with one Re-Pair grammar per shard.

Documents are stored in ascending ``doc_id`` order. A file is a sequence of shards, each containing:

- the magic ``RPG1``, a CRC-32 of the body (4 bytes) and the number of documents (8 bytes);
- the document ids, followed by their token counts (8 bytes each);
- the grammar of their concatenated tokens, serialized by ``Grammar.to_bytes``.

Numbers are little-endian. The index has one row per shard.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from seqfeed.llm import arrays
from seqfeed.llm.arrays import Batches
from seqfeed.llm.containers import Container
from seqfeed.llm.corpus import select_document_texts
from seqfeed.llm.grammar import Grammar
from seqfeed.llm.tokenizing import broadcast_tokenizer
from seqfeed.operators.ranges import collect_range_boundaries, find_range_index
from seqfeed.operators.running import (
    RunningAggregate,
    with_blocks,
    with_running_aggregates,
)
from seqfeed.session import materialize, task_count

_MAGIC = b"RPG1"
_HEADER = struct.Struct("<4sIQ")
_SHARD_INDEX_SCHEMA = (
    "first_doc_id bigint, n_docs bigint, n_tokens bigint, "
    "file string, offset bigint, n_bytes bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, write them to ``path``, and return the index.

    Each shard covers about ``shard_bytes`` of text. Its index row has ``first_doc_id``, ``n_docs``
    and ``n_tokens``; ``start``, its global token offset; and ``file``, ``offset`` and ``n_bytes``.
    A committed store is never overwritten.

    A null or empty text is stored as just ``end_id``, and empty input produces a store with no
    shards. Rows with a null ``doc_id`` are dropped, duplicate rows count once, and other columns
    are ignored.
    """
    spark = docs.sparkSession
    container = Container.create(spark, path)
    write_partition = partial(
        _write_file,
        container=container,
        tokenizer=broadcast_tokenizer(spark, tokenizer_file),
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    partitioned = select_document_texts(docs).repartitionByRange(
        task_count(spark), "doc_id"
    )
    shards = materialize(
        partitioned.sortWithinPartitions("doc_id").mapInArrow(
            write_partition, _SHARD_INDEX_SCHEMA
        )
    )
    blocked_shards, tiers = with_blocks(shards, "first_doc_id")
    index = with_running_aggregates(
        blocked_shards, tiers, RunningAggregate("sum", "n_tokens", "start")
    )
    return container.commit(index.drop("block"))


def read_token_store(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Decode all documents in a store, or only those whose ``doc_id`` is in ``requested_ids``.

    Returns ``doc_id``; ``start``, the document's global token offset; ``n_tokens``; and ``ids``,
    as little-endian unsigned 32-bit integers. A corrupt shard raises an error.
    """
    container = Container(spark, path)
    shards = container.index(spark)
    if requested_ids is not None:
        boundaries = collect_range_boundaries(shards.select("first_doc_id"))
        ids_by_shard = (
            requested_ids.filter("doc_id IS NOT NULL")
            .groupBy(find_range_index(spark, boundaries, "doc_id").alias("shard"))
            .agg(collect_set("doc_id").alias("wanted"))
        )
        numbered_shards = shards.withColumn(
            "shard", find_range_index(spark, boundaries, "first_doc_id")
        )
        shards = numbered_shards.join(ids_by_shard, "shard")
    return shards.repartition(task_count(spark)).mapInArrow(
        partial(_decode_shards, container=container), _DOCUMENTS_SCHEMA
    )


def _write_file(
    batches: Batches,
    container: Container,
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    shards = arrays.chunk_batches(batches, "text", shard_bytes)
    first_shard = next(shards, None)
    if first_shard is None:
        return
    name, file = container.new_file(".rpg")
    with file:
        for shard in chain([first_shard], shards):
            ids, bounds = tokenizer.value.encode(shard["text"], end_id)
            doc_metadata = np.stack(
                [shard["doc_id"].to_numpy(), np.diff(bounds)]
            ).astype("<i8")
            body = doc_metadata.tobytes() + Grammar.compress(ids).to_bytes()
            offset = file.tell()
            n_bytes = file.write(
                _HEADER.pack(_MAGIC, zlib.crc32(body), len(shard)) + body
            )
            yield pa.record_batch(
                {
                    "first_doc_id": shard["doc_id"][:1],
                    "n_docs": [len(shard)],
                    "n_tokens": [len(ids)],
                    "file": [name],
                    "offset": [offset],
                    "n_bytes": [n_bytes],
                }
            )


def _decode_shards(batches: Batches, container: Container) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        doc_ids, token_counts, grammar = _read_shard(container, shard)
        bounds = arrays.sizes_to_bounds(token_counts)
        if "wanted" in shard:
            rows = np.flatnonzero(np.isin(doc_ids, shard["wanted"]))
            ids = [
                grammar.expand(bounds[row], bounds[row + 1]).tobytes() for row in rows
            ]
        else:
            rows = np.arange(len(doc_ids))
            ids = arrays.to_binary_array(grammar.expand(0, bounds[-1]), bounds)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": shard["start"] + bounds[rows],
                "n_tokens": token_counts[rows],
                "ids": pa.array(ids, pa.binary()),
            }
        )


def _read_shard(
    container: Container, shard: dict
) -> tuple[np.ndarray, np.ndarray, Grammar]:
    with container.open_file(shard["file"]) as file:
        data = file.read_at(shard["n_bytes"], shard["offset"])
    header = data[: _HEADER.size]
    body = data[_HEADER.size :]
    if header != _HEADER.pack(_MAGIC, zlib.crc32(body), shard["n_docs"]):
        raise ValueError(
            f"The shard at byte {shard['offset']} of {shard['file']} is damaged"
        )
    stream = io.BytesIO(body)
    doc_ids, token_counts = np.frombuffer(
        stream.read(16 * shard["n_docs"]), "<i8"
    ).reshape(2, -1)
    return doc_ids, token_counts, Grammar.read(stream)
