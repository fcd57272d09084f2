"""Streaming jobs that maintain monitoring tables from training and prediction logs.

Rows may arrive late, duplicated or out of order. Once a job has processed all available input,
its table matches the batch report over the same rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from seqfeed.analysis.predictions import (
    DRIFT_TOLERANCE,
    POSITION_KEY,
    daily_metrics,
    join_predictions,
)
from seqfeed.analysis.runs import run_progress, throughput_windows
from seqfeed.functions.scalars import sql_to_columns
from seqfeed.streaming.files import upsert_rows


def stream_run_progress(
    log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one status row per training run."""
    return upsert_rows(run_progress(log), output, interval, ["run_id"])


def stream_throughput_windows(
    log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain sliding-window throughput and loss per run, updating windows as late rows arrive."""
    return upsert_rows(
        throughput_windows(log), output, interval, ["run_id", "window_start"]
    )


def stream_eval_metrics(
    log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily loss and accuracy per scorer."""
    return upsert_rows(daily_metrics(log), output, interval, ["scorer", "scored_on"])


def stream_compare_predictions(
    first: DataFrame,
    second: DataFrame,
    output: str,
    interval: str | None = None,
    tolerance: float = DRIFT_TOLERANCE,
) -> StreamingQuery:
    """Join two prediction streams on position and emit an alert for each mismatch.

    An alert is written in the first micro-batch in which both sides are available. Duplicate rows
    do not trigger it again.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    timestamped_dfs = (
        df.selectExpr("*", "current_timestamp() AS seen") for df in (first, second)
    )
    first_seen_exprs = sql_to_columns(
        "min(IF(is_first, seen, NULL)) AS a_seen",
        "min(IF(is_first, NULL, seen)) AS b_seen",
    )
    alerts_df = (
        join_predictions(*timestamped_dfs, *first_seen_exprs)
        .filter(
            "a IS NOT NULL AND b IS NOT NULL AND current_timestamp() IN (a_seen, b_seen)"
        )
        .filter(col("top_changed") | (col("gap") > tolerance))
        .selectExpr(
            *POSITION_KEY,
            "top_changed",
            "gap",
            "greatest(a.scored_at, b.scored_at) AS paired_at"
        )
    )
    return upsert_rows(alerts_df, output, interval, POSITION_KEY)
