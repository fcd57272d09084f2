"""Versioned outputs with atomic commits, safe against job interruption.

Data is never overwritten. Each write goes to a new directory and becomes visible only once its
commit marker is written. Reruns ignore uncommitted files from interrupted writes. No directory
rename is needed, so this also works on object stores. Assumes a single writer at a time.
"""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from seqfeed.sources.storage import Storage

_COMMIT_MARKER = "_finished.json"
_FOLDER_NAME = re.compile(r"v(\d+)-[0-9a-f]{12}")
_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "_bucket"
_MAX_LAYERS = 64


@dataclass(frozen=True)
class Version:
    """A committed write. ``details`` is the writer-defined metadata in its commit marker."""

    number: int
    path: str
    details: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A directory of numbered, immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._storage = Storage(spark, path)
        self._published: list[str] = []

    def was_started(self) -> bool:
        """Return whether any version directory exists, committed or not."""
        return any(map(_FOLDER_NAME.fullmatch, self._storage.children("v*")))

    def newest_first(self) -> Iterator[Version]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, self._storage.children("v*"))
        )
        for number, name in sorted(((int(m[1]), m[0]) for m in matches), reverse=True):
            try:
                metadata = self._storage.read_json(f"{name}/{_COMMIT_MARKER}")
            except FileNotFoundError:
                continue
            yield Version(number, self._storage.uri(name), metadata)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    @contextmanager
    def publish(self, number: int | None = None, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        name = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
        version = Version(number, self._storage.uri(name), metadata)
        yield version
        self._storage.write_json(f"{name}/{_COMMIT_MARKER}", version.details)
        self._published.append(name)

    def keep_newest(self, count: int) -> None:
        """Retain this instance's latest ``count`` versions. Other writers' versions are kept."""
        while 0 <= count < len(self._published):
            name = self._published.pop(0)
            self._storage.remove(f"{name}/{_COMMIT_MARKER}")
            self._storage.remove(name)


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version, or ``path`` itself if there is none."""
    latest = VersionedFolder(spark, path).latest()
    return latest.path if latest else path


class VersionedTable:
    """A Parquet table with atomic appends, or atomic upserts when ``keys`` is given.

    Each write stores only the changed rows as a new layer. Its commit marker lists all active
    layers, so opening the table reads a single marker. Layers are merged on read, keeping the
    latest row for each key.

    ``bucket`` is a SQL expression that derives a small integer from the keys; it cannot change
    after the first write. Reads can be pruned to specific buckets, and each bucket is compacted
    independently once it has too many layers. Superseded files are retained for active readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        bucket: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._folder = VersionedFolder(spark, path)
        self._when_new = {
            "keys": list(keys),
            "bucket": bucket,
            "batch_id": -1,
            "layers": {},
        }

    def exists(self) -> bool:
        return self._latest is not None

    @property
    def bucket(self) -> str:
        """The SQL expression that assigns each row to a bucket."""
        return self._details["bucket"] or "0"

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append or upsert ``df``, skipping committed micro-batches replayed after a restart."""
        if batch_id is not None and batch_id <= self._details["batch_id"]:
            # The batch must still be evaluated so that Spark commits the streaming state.
            df.write.save(format="noop", mode="append")
            return
        self._publish(df, self._details["layers"], batch_id)
        layer_counts = Counter(chain.from_iterable(self._details["layers"].values()))
        buckets_to_compact = {
            bucket for bucket, n in layer_counts.items() if n > _MAX_LAYERS
        }
        if buckets_to_compact and self._details["keys"]:
            self.compact(buckets_to_compact)

    def compact(self, buckets: Collection[int] | None = None) -> None:
        """Rewrite the given buckets (all by default) as a single layer."""
        retained_layers = self._layers(
            lambda bucket: buckets is not None and bucket not in buckets
        )
        self._publish(self.read(buckets), retained_layers)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without listing or opening any others."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self._path}")
        schema = StructType.fromJson(self._details["schema"])
        keys = self._details["keys"]
        layers = self._layers(lambda bucket: buckets is None or bucket in buckets)
        partitions = [
            (name, bucket)
            for name, bucket_ids in layers.items()
            for bucket in bucket_ids
        ]
        df = self._spark.read.schema(schema).parquet(
            *(
                f"{self._path}/{name}/{_BUCKET_COLUMN}={bucket}"
                for name, bucket in partitions
            )
        )
        if keys and len(partitions) > len({bucket for _, bucket in partitions}):
            latest_value_exprs = [
                expr(f"max_by(`{name}`, {_VERSION_COLUMN}) AS `{name}`")
                for name in schema.names
                if name not in keys
            ]
            df = df.groupBy(*keys).agg(*latest_value_exprs)
        return df.select(*(name for name in schema.names if name != _VERSION_COLUMN))

    @cached_property
    def _latest(self) -> Version | None:
        """The latest version, cached so directory listings don't slow down long-running streams."""
        return self._folder.latest()

    @property
    def _details(self) -> dict[str, Any]:
        return self._latest.details if self._latest else self._when_new

    def _layers(self, predicate: Callable[[int], bool]) -> dict[str, list[int]]:
        """Map active layer names to their buckets that satisfy ``predicate``."""
        layers = self._details["layers"].items()
        return {
            name: matched
            for name, buckets in layers
            if (matched := list(filter(predicate, buckets)))
        }

    def _publish(
        self,
        df: DataFrame,
        base_layers: dict[str, list[int]],
        batch_id: int | None = None,
    ) -> None:
        version_number = self._latest.number + 1 if self._latest else 1
        df = df.selectExpr("*", f"{version_number}L AS {_VERSION_COLUMN}")
        metadata = self._details | {
            "schema": df.schema.jsonValue(),
            "layers": dict(base_layers),
        }
        if batch_id is not None:
            metadata["batch_id"] = batch_id
        df = df.selectExpr("*", f"{self.bucket} AS {_BUCKET_COLUMN}")
        if metadata["bucket"]:
            df = df.hint("rebalance", _BUCKET_COLUMN)
            df = df.sortWithinPartitions(_BUCKET_COLUMN, *metadata["keys"])
        with self._folder.publish(version_number, **metadata) as version:
            df.write.parquet(
                version.path, partitionBy=_BUCKET_COLUMN, compression="zstd"
            )
            if bucket_dirs := Storage(self._spark, version.path).children(
                f"{_BUCKET_COLUMN}=*"
            ):
                buckets = [
                    int(bucket_dir.partition("=")[2]) for bucket_dir in bucket_dirs
                ]
                version.details["layers"][version.path.rpartition("/")[2]] = buckets
        self._latest = version
