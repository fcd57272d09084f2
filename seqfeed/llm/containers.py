"""Directories of binary files written directly by tasks and committed through an index table.

Each task attempt writes uniquely named files and reports them as index rows. Spark keeps the rows
of only one attempt, so a lost executor can leave an orphaned file but never an incorrect index
entry. A directory is complete once its index is committed.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from seqfeed.session import ship_package
from seqfeed.sources.storage import Storage, resolve_arrow_path


class Container:
    """A directory with binary files in ``data`` and a Parquet ``index``. Safe to pass to tasks."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._root = Storage(spark, path).root

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "Container":
        """Open a container for writing; raise ``FileExistsError`` if it is already committed."""
        if Storage(spark, path).exists("finished.json"):
            raise FileExistsError(f"{path} is already finished")
        return cls(spark, path)

    def commit(self, index: DataFrame) -> DataFrame:
        """Write the index and the commit marker, then return the stored index."""
        storage = Storage(index.sparkSession, self._root)
        index_name = f"index-{uuid.uuid4().hex}"
        index.write.parquet(storage.uri(index_name))
        storage.write_json("finished.json", {"index": index_name})
        return self.index(index.sparkSession)

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index; raise ``FileNotFoundError`` if the container is not committed."""
        storage = Storage(spark, self._root)
        return spark.read.parquet(
            storage.uri(storage.read_json("finished.json")["index"])
        )

    def new_file(self, suffix: str, file_number: int = 0) -> tuple[str, pa.NativeFile]:
        """Create a file for the current task. Names sort by partition, then by ``file_number``."""
        name = f"{TaskContext.get().partitionId():07d}-{file_number:04d}-{uuid.uuid4().hex}{suffix}"
        fs, data_dir = resolve_arrow_path(f"{self._root}/data")
        fs.create_dir(data_dir)
        return name, fs.open_output_stream(f"{data_dir}/{name}", compression=None)

    def open_file(self, name: str) -> pa.NativeFile:
        """Open a file listed in the index for random access."""
        fs, path = resolve_arrow_path(f"{self._root}/data/{name}")
        return fs.open_input_file(path)
