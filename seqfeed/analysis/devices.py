"""Join timestamped system metrics to the training step that was in progress."""

from pyspark.sql import DataFrame

from seqfeed.functions.scalars import sql_to_columns, finite_or_null
from seqfeed.operators.joins import asof_join_next_event

# Per-device metric names. The group captures the device index.
_DEVICE_METRIC_PATTERN = (
    r"^system/gpu_([0-9]+)_(?:utilization_percentage|memory_usage_megabytes)\z"
)


def device_usage_by_epoch(
    metrics: DataFrame, log: DataFrame, tolerance_s: int = 60
) -> DataFrame:
    """Report each device's utilization and peak memory per run and epoch.

    Steps are logged on completion, so each reading is joined to the run's next log record. Readings
    with no record in the next ``tolerance_s`` seconds are considered outside training and dropped.
    """
    readings = (
        metrics.filter(finite_or_null("reading").isNotNull())
        .filter(f"metric RLIKE r'{_DEVICE_METRIC_PATTERN}'")
        .distinct()
        .selectExpr(
            "run_id",
            "sampled_at AS time",
            f"try_cast(regexp_extract(metric, r'{_DEVICE_METRIC_PATTERN}') AS int) AS device",
            "IF(endswith(metric, 'percentage'), reading, NULL) AS utilization",
            "IF(endswith(metric, 'megabytes'), reading, NULL) AS memory_mb",
        )
        .groupBy("run_id", "time", "device")
        .agg(
            *sql_to_columns(
                "count(*) AS n_readings",
                "count(utilization) AS n_utilizations",
                "sum(utilization) AS utilizations",
                "min(utilization) AS min_utilization",
                "max(memory_mb) AS memory_mb",
            )
        )
    )
    step_ends = (
        log.withColumnRenamed("logged_at", "time")
        .groupBy("run_id", "time")
        .agg(*sql_to_columns("min_by(epoch, struct(attempt, step)) AS epoch"))
    )
    return (
        asof_join_next_event(readings, step_ends, "run_id", "time", tolerance_s)
        .groupBy("run_id", "epoch", "device")
        .agg(
            *sql_to_columns(
                "sum(n_readings) AS n_readings",
                "try_divide(sum(utilizations), sum(n_utilizations)) AS mean_utilization",
                "min(min_utilization) AS min_utilization",
                "max(memory_mb) AS peak_memory_mb",
            )
        )
    )
