"""Read and write Arrow dataset directories, the format in which tokenised corpora are published.

A directory contains Arrow IPC data files, ``dataset_info.json`` with the schema and ``state.json``
with the file order. A published corpus is often a single large file, so files are split for
parallel reads: an indexing job scans the message headers without reading any rows, and each task
then reads its own range of record batches.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from seqfeed.functions.scalars import sql_to_columns
from seqfeed.session import materialize, ship_package, task_count
from seqfeed.sources.storage import Storage, resolve_arrow_path

_INFO_FILE = "dataset_info.json"
_STATE_FILE = "state.json"

# Maximum read tasks per shuffle partition. Above this limit, tasks read multiple ranges.
_TASK_WAVES = 4

# Arrow IPC format constants.
_FILE_MAGIC = b"ARROW1\0\0"
_CONTINUATION = b"\xff\xff\xff\xff"
_RECORD_BATCH = 3

# Spark has no unsigned integers.
_UNSIGNED_TO_SIGNED = {
    "uint8": "int16",
    "uint16": "int32",
    "uint32": "int64",
    "uint64": "int64",
}


class _ByteRange(NamedTuple):
    """Bytes ``start..end`` of a data file, covering ``n_rows`` rows in complete record batches."""

    start: int
    end: int
    n_rows: int


def read_arrow_dataset(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("sample_id", "input_ids", "length"),
    task_bytes: int = 64 << 20,
) -> DataFrame:
    """Read ``columns``, skipping missing ones, and add the global row index ``row_ordinal``."""
    storage = Storage(spark, path)
    features = storage.read_json(_INFO_FILE)["features"]
    if "input_ids" not in features:
        raise ValueError(f"The dataset at {path} has no input_ids column")
    schema = pa.schema(
        {
            name: _feature_to_arrow_type(features[name])
            for name in columns
            if name in features
        }
    )
    filenames = [
        entry["filename"] for entry in storage.read_json(_STATE_FILE)["_data_files"]
    ]
    _require_files(storage.root, filenames)
    ship_package(spark)

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _rows(batches):
            row_offset = split["first_row"]
            for batch in _read_range(split, schema):
                ordinals = np.arange(
                    row_offset, row_offset + batch.num_rows, dtype=np.int64
                )
                yield batch.add_column(0, "row_ordinal", pa.array(ordinals))
                row_offset += batch.num_rows

    output_schema = schema.insert(0, pa.field("row_ordinal", pa.int64()))
    splits_df = _split_files(
        spark, [storage.uri(name) for name in filenames], task_bytes
    )
    return splits_df.mapInArrow(read_splits, from_arrow_schema(output_schema))


def write_arrow_dataset(
    df: DataFrame,
    path: str,
    order_by: str,
    keep_order_column: bool = True,
    batch_rows: int = 1000,
) -> None:
    """Write ``df`` sorted by ``order_by``, with one data file per non-empty partition.

    The file manifest is written last and lists only files from successful task attempts.
    """
    spark = df.sparkSession
    storage = Storage(spark, path)
    if storage.exists(_STATE_FILE):
        raise FileExistsError(f"{path} already holds a dataset")
    sorted_df = df.repartitionByRange(task_count(spark), order_by).sortWithinPartitions(
        order_by
    )
    if not keep_order_column:
        sorted_df = sorted_df.drop(order_by)
    info = {
        "features": {
            f.name: _arrow_type_to_feature(f.type)
            for f in to_arrow_schema(sorted_df.schema)
        }
    }
    if not storage.exists(_INFO_FILE) or storage.read_json(_INFO_FILE) != info:
        storage.write_json(_INFO_FILE, info)
    root = storage.root
    ship_package(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filename = (
            f"data-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.arrow"
        )
        filesystem, file_path = resolve_arrow_path(f"{root}/{filename}")
        with filesystem.open_output_stream(file_path) as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_table(pa.table(batch), max_chunksize=batch_rows)
        yield pa.record_batch({"filename": [filename]})

    data_files = sorted(
        sorted_df.mapInArrow(write_partition, "filename string").collect()
    )
    storage.write_json(
        _STATE_FILE, {"_data_files": [row.asDict() for row in data_files]}
    )


def _split_files(spark: SparkSession, uris: list[str], task_bytes: int) -> DataFrame:
    """Return one row per split (a range of record batches), spread evenly across partitions."""

    def index_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _rows(batches):
            with _open(entry["uri"]) as file:
                ranges = _merge_ranges(_scan_record_batches(file), task_bytes)
            row_offsets = accumulate((split.n_rows for split in ranges), initial=0)
            split_records = [
                {
                    **entry,
                    **split._asdict(),
                    "header_end": ranges[0].start,
                    "part": i,
                    "row": offset,
                }
                for i, (split, offset) in enumerate(zip(ranges, row_offsets))
            ]
            if split_records:
                yield pa.RecordBatch.from_pylist(split_records)

    files = pa.table(
        {"file_no": np.arange(len(uris)), "uri": pa.array(uris, pa.string())}
    )
    splits_df = materialize(
        spark.createDataFrame(files).mapInArrow(
            index_files,
            "file_no bigint, uri string, start bigint, end bigint, n_rows bigint, "
            "header_end bigint, part bigint, row bigint",
        )
    )
    # Safe to collect: one row per entry in the file manifest, which is already in memory.
    agg_exprs = sql_to_columns("count(*) AS parts", "sum(n_rows) AS n_rows")
    file_totals = (
        splits_df.groupBy("file_no").agg(*agg_exprs).toArrow().sort_by("file_no")
    )
    n_splits = file_totals["parts"].to_numpy()
    n_rows = file_totals["n_rows"].to_numpy()
    file_offsets = pa.table(
        {
            "file_no": file_totals["file_no"],
            "parts_before": n_splits.cumsum() - n_splits,
            "rows_before": n_rows.cumsum() - n_rows,
        }
    )
    n_tasks = max(1, min(int(n_splits.sum()), _TASK_WAVES * task_count(spark)))
    return (
        splits_df.join(spark.createDataFrame(file_offsets), "file_no")
        .selectExpr("*", "rows_before + row AS first_row")
        .repartitionById(n_tasks, expr(f"int((parts_before + part) % {n_tasks})"))
    )


def _scan_record_batches(file: pa.NativeFile) -> Iterator[_ByteRange]:
    """Yield the byte range of each record batch without reading message bodies."""
    start = _stream_start(file)
    file_size = file.size()
    while start < file_size:
        file.seek(start)
        prefix = file.read(4)
        header_size = int.from_bytes(
            file.read(4) if prefix == _CONTINUATION else prefix, "little"
        )
        if header_size == 0:
            return
        if file.tell() + header_size > file_size:
            raise ValueError("An Arrow data file ends inside a message")
        body_size, n_rows = _parse_message_header(file.read(header_size))
        end = file.tell() + body_size
        if end > file_size:
            raise ValueError("An Arrow data file ends inside a message")
        if n_rows is not None:
            yield _ByteRange(start, end, n_rows)
        start = end


def _parse_message_header(header: bytes) -> tuple[int, int | None]:
    """Return a message's body size and row count (``None`` unless it is a record batch).

    PyArrow cannot read a header without its body, so these two fields are parsed directly from
    the FlatBuffer.
    """

    def read_int(fmt: str, pos: int | None) -> int:
        return 0 if pos is None else struct.unpack_from(f"<{fmt}", header, pos)[0]

    def locate_field(table_pos: int, slot: int) -> int | None:
        vtable_pos = table_pos - read_int("i", table_pos)
        entry = 4 + 2 * slot
        offset = (
            read_int("H", vtable_pos + entry)
            if entry < read_int("H", vtable_pos)
            else 0
        )
        return table_pos + offset if offset else None

    type_pos, header_pos, body_size_pos = (
        locate_field(read_int("I", 0), slot) for slot in (1, 2, 3)
    )
    if read_int("B", type_pos) != _RECORD_BATCH:
        return read_int("q", body_size_pos), None
    return read_int("q", body_size_pos), read_int(
        "q", locate_field(header_pos + read_int("I", header_pos), 0)
    )


def _merge_ranges(batches: Iterable[_ByteRange], task_bytes: int) -> list[_ByteRange]:
    merged: list[_ByteRange] = []
    for batch in batches:
        if merged and batch.end - merged[-1].start <= task_bytes:
            merged[-1] = _ByteRange(
                merged[-1].start, batch.end, merged[-1].n_rows + batch.n_rows
            )
        else:
            merged.append(batch)
    return merged


def _read_range(split: dict[str, Any], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Decode a byte range as a standalone IPC stream by prepending the file's schema messages."""
    with _open(split["uri"]) as file:
        start = _stream_start(file)
        header = file.read_at(split["header_end"] - start, start)
        content = file.read_at(split["end"] - split["start"], split["start"])
    for batch in pa.ipc.open_stream(header + content):
        yield batch.select(schema.names).cast(schema)


def _stream_start(file: pa.NativeFile) -> int:
    return len(_FILE_MAGIC) if file.read_at(len(_FILE_MAGIC), 0) == _FILE_MAGIC else 0


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _require_files(dataset_uri: str, filenames: list[str]) -> None:
    filesystem, root = resolve_arrow_path(dataset_uri)
    existing_paths = {
        info.path
        for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    }
    for name in filenames:
        if f"{root}/{name}" not in existing_paths:
            raise FileNotFoundError(
                f"{dataset_uri} lists the data file {name}, which is missing"
            )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(uri)
    return filesystem.open_input_file(path)


def _feature_to_arrow_type(feature: dict[str, Any]) -> pa.DataType:
    if "feature" in feature:
        return pa.list_(_feature_to_arrow_type(feature["feature"]))
    return pa.type_for_alias(
        _UNSIGNED_TO_SIGNED.get(feature["dtype"], feature["dtype"])
    )


def _arrow_type_to_feature(data_type: pa.DataType) -> dict[str, Any]:
    if pa.types.is_list(data_type):
        return {
            "feature": _arrow_type_to_feature(data_type.value_type),
            "_type": "Sequence",
        }
    return {"dtype": str(data_type), "_type": "Value"}
