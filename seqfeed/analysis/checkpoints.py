"""Find resumable and expired training checkpoints in a storage listing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from seqfeed.functions.scalars import sql_to_columns, extract_number
from seqfeed.operators.joins import fits_broadcast, skew_safe_join
from seqfeed.operators.running import (
    RunningAggregate,
    key_tiers,
    with_running_aggregates,
)
from seqfeed.session import materialize

# Checkpoint file path suffixes. The first group captures the number of completed steps.
_FULL_CHECKPOINT_PATTERN = r"/ep[0-9]+-ba([0-9]+)-rank0\.pt\z"
_SHARDED_CHECKPOINT_PATTERN = (
    r"/ba([0-9]+)-shards/(?:\.metadata|__([0-9]+)_0\.distcp)\z"
)


def resume_points(runs: DataFrame, listing: DataFrame, log: DataFrame) -> DataFrame:
    """Find each run's latest complete checkpoint and count the logged steps to redo on resume."""
    broadcast_runs = fits_broadcast(runs)
    latest_checkpoints = (
        _find_complete_checkpoints(runs, listing, broadcast_runs)
        .groupBy("run_id")
        .agg(
            *sql_to_columns(
                "count(*) AS n_complete",
                "max(steps_done) AS resume_step",
                "IF(max_by(is_full, steps_done), 'full', 'sharded') AS kind",
            )
        )
    )
    steps = log.select("run_id", "step").distinct()
    redo_counts = (
        skew_safe_join(
            steps,
            latest_checkpoints.select("run_id", "resume_step"),
            "run_id",
            "step",
            broadcast_runs,
        )
        .filter("step >= coalesce(resume_step, 0)")
        .groupBy("run_id")
        .agg(expr("count(*) AS steps_to_redo"))
    )
    return (
        runs.select("run_id")
        .join(latest_checkpoints, "run_id", "left")
        .join(redo_counts, "run_id", "left")
        .fillna(0, ["n_complete", "resume_step", "steps_to_redo"])
    )


def flag_expired_checkpoints(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Flag complete checkpoints that exceed their run's retention limit. Nothing is deleted."""
    checkpoints = _find_complete_checkpoints(runs, listing, fits_broadcast(runs))
    return with_running_aggregates(
        checkpoints,
        key_tiers(checkpoints, "steps_done"),
        RunningAggregate("sum", "1", "n_older", overall="n_complete"),
        by=["run_id"],
    ).selectExpr(
        "run_id",
        "steps_done",
        "n_files",
        "n_bytes",
        "keep >= 0 AND n_complete - n_older > keep AS expired",
    )


def _find_complete_checkpoints(
    runs: DataFrame, listing: DataFrame, broadcast_runs: bool
) -> DataFrame:
    """Return checkpoints that have a full checkpoint file, or metadata and a shard per device."""
    is_full = expr("endswith(file_path, '.pt')")
    path_columns = {
        "is_full": is_full,
        "is_metadata": expr("endswith(file_path, '.metadata')"),
        "device": when(
            ~is_full, extract_number("file_path", _SHARDED_CHECKPOINT_PATTERN, group=2)
        ),
        "steps_done": when(
            is_full, extract_number("file_path", _FULL_CHECKPOINT_PATTERN)
        ).otherwise(extract_number("file_path", _SHARDED_CHECKPOINT_PATTERN)),
    }
    settings = runs.selectExpr(
        "run_id", "world_size", "coalesce(checkpoints_to_keep, 1) AS keep"
    )
    files = listing.withColumns(path_columns).filter("steps_done IS NOT NULL")
    return materialize(
        skew_safe_join(
            files, settings, "run_id", "steps_done", broadcast_runs, how="inner"
        )
        .groupBy("run_id", "steps_done", "world_size", "keep")
        .agg(
            *sql_to_columns(
                "count(*) AS n_files",
                "sum(size_bytes) AS n_bytes",
                "bool_or(size_bytes > 0 AND is_full) AS is_full",
                "bool_or(size_bytes > 0 AND is_metadata) AS has_metadata",
                """count(DISTINCT IF(size_bytes > 0 AND device < world_size, device, NULL))
                AS pieces""",
            )
        )
        .filter("is_full OR (has_metadata AND world_size >= 1 AND pieces = world_size)")
    )
