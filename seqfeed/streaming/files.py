"""Streaming file sources and exactly-once table sinks.

Each job stores its checkpoint in ``<output>/progress``, next to its tables, so restarting it with
the same ``output`` resumes where it stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from seqfeed.session import session_options
from seqfeed.sources.storage import Storage
from seqfeed.sources.tables import SCHEMAS
from seqfeed.sources.versions import VersionedTable

_SCHEMA_FILE = "schema.json"

# Late rows must not be dropped, so these jobs have no watermark and their state grows with the
# number of keys. RocksDB keeps the state off-heap, and changelog checkpointing limits each commit
# to the batch's changes. Options already set on the session take precedence.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, table: str, path: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def append_rows(
    df: DataFrame, output: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to the Parquet table ``<output>/table``."""
    storage = Storage(df.sparkSession, output)
    if not storage.exists(_SCHEMA_FILE):
        storage.write_json(_SCHEMA_FILE, df.schema.jsonValue())
    writer = df.writeStream.format("parquet").options(
        path=f"{output}/table", compression="zstd"
    )
    return start(df.sparkSession, writer.partitionBy(*partition_by), output, interval)


def upsert_rows(
    df: DataFrame, output: str, interval: str | None, keys: Sequence[str]
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``<output>/table``, writing only the changed rows."""
    table = VersionedTable(df.sparkSession, f"{output}/table", keys)
    writer = df.writeStream.outputMode("update").foreachBatch(table.write)
    return start(df.sparkSession, writer, output, interval)


def read_output(spark: SparkSession, output: str, table: str = "table") -> DataFrame:
    """Read the committed rows from one of a streaming job's output tables."""
    storage = Storage(spark, output)
    if storage.exists(_SCHEMA_FILE):
        schema = StructType.fromJson(storage.read_json(_SCHEMA_FILE))
        return spark.read.schema(schema).parquet(storage.uri(table))
    return VersionedTable(spark, storage.uri(table)).read()


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        key: v for key, v in _STATE_OPTIONS.items() if spark.conf.get(key, None) is None
    }
    # A query copies the session's options when it starts.
    with session_options(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
