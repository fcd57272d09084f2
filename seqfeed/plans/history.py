"""Incrementally merge batches of monitor records into a history table of all training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from seqfeed.operators.joins import MAX_BROADCAST_ROWS
from seqfeed.operators.records import STEP_KEY, latest_records
from seqfeed.session import task_count
from seqfeed.sources.versions import VersionedTable

# Long runs are distributed across buckets in ranges of this many steps.
_STEPS_PER_RANGE = 4096


def merge_run_log(
    updates_df: DataFrame, path: str, n_buckets: int | None = None
) -> None:
    """Upsert records into the history table at ``path``, creating it if needed.

    A record is stored if its step is new or its attempt is higher than the stored one, so the
    merge is idempotent and independent of how updates are batched or ordered. Readers see the
    previous table version until the merge completes.

    The table has ``n_buckets`` buckets, keyed by run and step range; the default is the task
    count of the session that creates it. A merge reads only the affected buckets, scans three
    narrow columns, and writes only new or updated records.
    """
    spark = updates_df.sparkSession
    range_hash_sql = f"xxhash64(bigint(run_id), step DIV {_STEPS_PER_RANGE})"
    history = VersionedTable(
        spark,
        path,
        STEP_KEY,
        f"pmod({range_hash_sql}, {n_buckets or task_count(spark)})",
    )
    upserts_df = latest_records(updates_df)
    if history.exists():
        is_stale = expr(
            "new.run_id = stored.run_id AND new.step = stored.step "
            "AND new.attempt <= stored.attempt"
        )
        stored_df = _read_pruned_history(history, updates_df).alias("stored")
        upserts_df = upserts_df.alias("new").join(stored_df, is_stale, "left_anti")
    history.write(upserts_df)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the merged history: one record per run and step."""
    return VersionedTable(spark, path).read()


def _read_pruned_history(history: VersionedTable, updates_df: DataFrame) -> DataFrame:
    """Read the stored steps that may match the updates, pruning other buckets and row groups."""
    buckets, min_run_id, max_run_id, n_runs = updates_df.selectExpr(
        f"collect_set({history.bucket})",
        "min(run_id)",
        "max(run_id)",
        "count(DISTINCT run_id)",
    ).first()
    stored_df = history.read(set(buckets)).select(*STEP_KEY, "attempt")
    stored_df = stored_df.filter(col("run_id").between(min_run_id, max_run_id))
    if n_runs > MAX_BROADCAST_ROWS:
        return stored_df
    step_ranges_df = updates_df.groupBy(expr("run_id AS run")).agg(
        expr("min(step) AS low"), expr("max(step) AS high")
    )
    in_step_range = expr("run_id = run AND step BETWEEN low AND high")
    return stored_df.join(broadcast(step_ranges_df), in_step_range, "left_semi")
