"""Spark session utilities for shared storage, parallelism and package distribution."""

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

_contexts_with_package: WeakSet[SparkContext] = WeakSet()

_LOCAL_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column operation costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(
    cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    config = {
        **_LOCAL_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        **(options or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("seqfeed")
    return builder.config(map=config).getOrCreate()


def job_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return local_session()


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily set Spark SQL options, restoring the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def fixed_tasks(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily use ``n_partitions`` shuffle partitions, with AQE coalescing disabled."""
    options = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        yield


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="seqfeed-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write Parquet to allow column pruning and predicate pushdown."""
    path = work_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages that are compute-heavy for their input size.

    AQE coalesces partitions by size, which would limit model computation to a few cores.
    """
    # Spark's default of 200 partitions suits a cluster that is scaling up, but not local mode.
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local(spark) else "200"
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    The archive is registered with ``addPyFile``, so Spark distributes it to every executor,
    including replacements for lost executors.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive has already been distributed by spark-submit.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"seqfeed-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "x") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(str(archive_path))
    _contexts_with_package.add(sc)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
