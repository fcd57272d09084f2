"""Archive pages as ``.warc.zst`` files whose records share a Zstandard dictionary.

Each record is a separate frame, which allows random access by offset. Small frames compress poorly
on their own, so a dictionary trained on the archive's records supplies their common markup and
headers. Every file starts with that dictionary in a skippable frame, as specified by the IIPC's
"Zstandard Compression for WARC Files".
"""

import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.pandas.types import from_arrow_schema

from seqfeed.llm import arrays
from seqfeed.llm.arrays import Batches
from seqfeed.llm.containers import Container
from seqfeed.llm.corpus import hash_sample, repartition_if_small, deduplicate_by_key
from seqfeed.llm.warc_records import Crawl, read_pages
from seqfeed.operators.joins import NARROW_ROW_BYTES, broadcast_if_small
from seqfeed.session import materialize, task_count

# Header of the skippable frame that holds the dictionary: magic number and frame size.
_DICTIONARY_FRAME = struct.Struct("<II")
_DICTIONARY_MAGIC = 0x184D2A5D

# Larger pages gain little from a dictionary, so they are excluded from its training sample.
_MAX_SAMPLE_BYTES = 1 << 15
_MIN_SAMPLES = 64
_BATCH_BYTES = 1 << 22
_INDEX_ROWS_PER_BATCH = 10_000

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 << 10,
    dictionary_records: int = 2000,
    level: int = 3,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page (``page_id, url, html``) to ``path``, and return the archive index.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` is written as a response and the others as revisits of it. The dictionary is trained
    on a hash-based sample of at most ``dictionary_records`` records. The index has ``page_id, file,
    offset, n_bytes``. A committed archive is never overwritten.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows with a
    null ``page_id`` are dropped, and the rest are deduplicated by ``page_id``, keeping the greatest
    html. Empty input produces an archive with no files. Other columns are ignored.
    """
    container = Container.create(pages.sparkSession, path)
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    crawl = Crawl(uuid.uuid4().hex, f"{date:%Y-%m-%dT%H:%M:%SZ}")
    encoded = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    captures = deduplicate_by_key(encoded, "page_id", "payload")
    # Compare payloads by SHA-256, because SHA-1 is vulnerable to collision attacks.
    page_metadata = materialize(
        captures.selectExpr(
            "page_id",
            "url",
            "length(payload) AS size",
            "unhex(sha2(payload, 256)) AS content",
        )
    )
    small_page_ids = page_metadata.where(col("size") <= _MAX_SAMPLE_BYTES).select(
        "page_id"
    )
    sampled_ids = hash_sample(small_page_ids, "page_id", dictionary_records)
    sampled_pages = captures.join(broadcast(sampled_ids), "page_id", "left_semi")
    write_partition = partial(
        _write_files,
        container=container,
        crawl=crawl,
        dictionary=_train_dictionary(sampled_pages, crawl, dictionary_bytes),
        level=level,
        max_file_bytes=max_file_bytes,
    )
    revisits = _find_revisits(page_metadata.where(col("size") >= min_revisit_bytes))
    records = repartition_if_small(captures, "page_id").join(
        revisits, "page_id", "left"
    )
    return container.commit(
        records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_warc(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Scan an entire archive, or fetch only the ``page_id`` values in ``requested_ids``.

    Returns ``page_id, url, record_type``; ``payload_bytes`` and the base32 SHA-1 ``payload_digest``
    of the full payload; for a revisit, the page that it ``refers_to``; and for a response, its
    ``payload``. A corrupt or truncated file raises an error.
    """
    container = Container(spark, path)
    n_tasks = task_count(spark)
    index = container.index(spark)
    if requested_ids is None:
        work_items, reader = (
            index.groupBy("file").count().repartition(n_tasks),
            _scan_files,
        )
    else:
        entries = index.join(requested_ids.select("page_id"), "page_id", "left_semi")
        work_items = entries.repartition(n_tasks, "file").sortWithinPartitions(
            "file", "offset"
        )
        reader = _fetch_records
    return work_items.mapInArrow(
        lambda batches: _batch_records(reader(_rows(batches), container)),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Map each duplicate page to the page with the same payload and the largest ``page_id``."""
    responses = (
        page_metadata.groupBy("content")
        .agg(F.max("page_id").alias("refers_to"), count("*").alias("n"))
        .where("n > 1")
        .join(
            page_metadata.selectExpr("page_id AS refers_to", "url AS refers_to_url"),
            "refers_to",
        )
    )
    revisits = materialize(
        page_metadata.join(responses, "content")
        .where("page_id != refers_to")
        .select("page_id", "refers_to", "refers_to_url")
    )
    weighted_count_expr = (
        f"count(*) + coalesce(sum(length(refers_to_url)), 0) DIV {NARROW_ROW_BYTES}"
    )
    return broadcast_if_small(
        revisits, revisits.selectExpr(weighted_count_expr).first()[0]
    )


def _train_dictionary(captures: DataFrame, crawl: Crawl, size: int) -> bytes:
    records = [crawl.page_record(**page) for page in captures.toArrow().to_pylist()]
    records.append(crawl.info_record("sample"))
    # Training fails with too few samples, so repeat the records to reach the minimum.
    records *= -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()


def _write_files(
    batches: Batches,
    container: Container,
    crawl: Crawl,
    dictionary: bytes,
    level: int,
    max_file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )

    def write_pages(pages: Iterator[dict]) -> Iterator[dict]:
        for file_number, first_page in enumerate(pages):
            name, raw = container.new_file(".warc.zst", file_number)
            with pa.BufferedOutputStream(raw, _BATCH_BYTES) as file:
                file.write(
                    _DICTIONARY_FRAME.pack(_DICTIONARY_MAGIC, len(dictionary))
                    + dictionary
                )
                file.write(compressor.compress(crawl.info_record(name)))
                for page in chain([first_page], pages):
                    entry = {
                        "page_id": page["page_id"],
                        "file": name,
                        "offset": file.tell(),
                    }
                    frame = compressor.compress(crawl.page_record(**page))
                    yield entry | {"n_bytes": file.write(frame)}
                    if file.tell() >= max_file_bytes:
                        break

    entries = write_pages(_rows(arrays.chunk_batches(batches, "payload", _BATCH_BYTES)))
    while index_rows := list(islice(entries, _INDEX_ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _scan_files(files: Iterator[dict], container: Container) -> Iterator[dict]:
    for file_info in files:
        n_read = 0
        with container.open_file(file_info["file"]) as file:
            stream = _load_decompressor(file).stream_reader(
                file, read_across_frames=True
            )
            for page in read_pages(io.BufferedReader(stream)):
                n_read += 1
                yield page
        if n_read != file_info["count"]:
            raise ValueError(
                f"{file_info['file']} has {n_read} of its {file_info['count']} records"
            )


def _fetch_records(entries: Iterator[dict], container: Container) -> Iterator[dict]:
    for name, file_entries in groupby(entries, itemgetter("file")):
        with container.open_file(name) as file:
            decompressor = _load_decompressor(file)
            for entry in file_entries:
                frame = file.read_at(entry["n_bytes"], entry["offset"])
                yield from read_pages(io.BytesIO(decompressor.decompress(frame)))


def _load_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the dictionary frame at the start of a file."""
    magic, size = _DICTIONARY_FRAME.unpack(file.read(_DICTIONARY_FRAME.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The file does not start with a dictionary frame")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(size)))


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += (
            len(record["payload"] or b"") + len(record["url"]) + NARROW_ROW_BYTES
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
