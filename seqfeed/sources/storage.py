"""Read and write small metadata files on any file system available to the Spark session."""

import json
import uuid
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


class Storage:
    """Directory access using the session's Hadoop configuration. Names are relative to ``root``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(str(folder))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._files.makeQualified(root).toString()

    def uri(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, pattern: str) -> list[str]:
        """List the names of direct children that match a glob pattern."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def read_json(self, name: str) -> Any:
        if not self.exists(name):
            raise FileNotFoundError(self.uri(name))
        stream = self._files.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file by writing a temporary file and renaming it."""
        if self.exists(name):
            raise FileExistsError(self.uri(name))
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(name)):
            raise OSError(f"Could not create {self.uri(name)}")

    def remove(self, name: str) -> None:
        self._files.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_type(self.uri(name))


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop URI to a PyArrow file system and path, for direct file access in tasks."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), str(Path(uri.removeprefix("file:")))
    return fs.FileSystem.from_uri(
        uri.replace(scheme, "s3", 1) if scheme == "s3a" else uri
    )
