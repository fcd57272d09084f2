"""The training monitors, as reports over the logs of many runs.

One long run may hold a large share of all records, so nothing here partitions records by run
alone. Aggregates combine inside tasks, windows work on stretches of steps, and settings reach
the records by a checked broadcast or a salted join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from seqfeed.functions.scalars import (
    sql_to_columns,
    finite_or_null,
    explode_quantiles,
    quantile_sketch,
)
from seqfeed.functions.schedules import duration_to_steps, schedule_factor
from seqfeed.model.schedule import SCHEDULERS
from seqfeed.operators.joins import fits_broadcast, skew_safe_join
from seqfeed.operators.records import RECORD_KEY, drop_copies, latest_records
from seqfeed.operators.running import (
    FAN_OUT,
    RunningAggregate,
    key_tiers,
    with_running_aggregates,
)


def run_summary(log: DataFrame) -> DataFrame:
    """Sum up each run's progress, memory, gradient norms and last finite rate and loss."""
    records = latest_records(log).withColumns(
        {f"finite_{name}": finite_or_null(name) for name in ("loss", "lr", "grad_norm")}
    )
    sound = "loss <=> finite_loss AND grad_norm <=> finite_grad_norm"
    return records.groupBy("run_id").agg(
        *sql_to_columns(
            "count(*) AS n_steps",
            "max(step) AS last_step",
            "sum(n_tokens) AS n_tokens",
            "max(memory_bytes) AS peak_memory_bytes",
            "avg(memory_bytes) AS mean_memory_bytes",
            "avg(finite_grad_norm) AS mean_grad_norm",
            "max(finite_grad_norm) AS max_grad_norm",
            f"count_if(NOT ({sound})) AS n_nonfinite",
            "max_by(lr, step) FILTER (WHERE finite_lr IS NOT NULL) AS last_lr",
            "max_by(loss, step) FILTER (WHERE finite_loss IS NOT NULL) AS last_loss",
        )
    )


def rolling_throughput(
    log: DataFrame, runs: DataFrame, windows: Sequence[int] = (1, 500)
) -> DataFrame:
    """Give batches, samples and tokens per second over trailing windows of records.

    A window counts records, not steps, so lost steps are simply absent. Rates are null where no
    time passed.
    """
    records = latest_records(
        log.select(*RECORD_KEY, "elapsed_s", "n_samples", "n_tokens")
    )
    numbered = with_running_aggregates(
        records,
        key_tiers(log, "step"),
        RunningAggregate("sum", "1", "number"),
        by=["run_id"],
    )
    devices = runs.filter("world_size > 0").select("run_id", "world_size")
    return (
        skew_safe_join(
            _compute_rolling_totals(numbered, windows),
            devices,
            "run_id",
            "step",
            fits_broadcast(runs),
        )
        .withColumn("seconds", expr("IF(seconds > 0, seconds, NULL)"))
        .selectExpr(
            "run_id",
            "step",
            "window_size",
            "window_size / seconds AS batches_per_s",
            "samples / seconds AS samples_per_s",
            "tokens / seconds AS tokens_per_s",
            "samples / seconds / world_size AS device_samples_per_s",
            "tokens / seconds / world_size AS device_tokens_per_s",
        )
    )


def _compute_rolling_totals(numbered: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Give the seconds, samples and tokens of each complete window that ends at a record.

    A run's numbered records are cut into stretches. Each stretch also gets a copy of the records
    just before it, so that its windows are complete without the rest of the run. A window's total
    is the difference of two running sums, which costs the same for any window size.
    """
    reach = max(windows)
    length = max(FAN_OUT, 8 * reach)
    stretches = f"sequence(number DIV {length}, (number + {reach}) DIV {length})"
    in_order = "PARTITION BY run_id, stretch ORDER BY number"

    def totals(size: int) -> str:
        rises = (
            f"{name} - lag({name}, {size}) OVER ({in_order}) AS {name}"
            for name in ("seconds", "samples", "tokens")
        )
        return f"struct({size} AS window_size, {', '.join(rises)})"

    return (
        numbered.selectExpr("*", f"explode({stretches}) AS stretch")
        .selectExpr(
            "*",
            "elapsed_s AS seconds",
            f"sum(n_samples) OVER ({in_order} ROWS UNBOUNDED PRECEDING) AS samples",
            f"sum(n_tokens) OVER ({in_order} ROWS UNBOUNDED PRECEDING) AS tokens",
        )
        .selectExpr("*", f"array({', '.join(map(totals, windows))}) AS totals")
        .filter(f"stretch = number DIV {length}")
        .selectExpr("run_id", "step", "number", "inline_outer(totals)")
        .filter("number >= window_size")
    )


def remaining_time(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate at every step how long the run still needs, from its pace since its first step."""
    # The join would add this filter to one of the two uses of the records. With it on both,
    # they share their shuffle.
    log = log.filter("run_id IS NOT NULL").select(*RECORD_KEY, "elapsed_s")
    lengths = runs.select(
        "run_id",
        duration_to_steps("max_duration", "batches_per_epoch").alias("total_steps"),
    )
    records = latest_records(log)
    starts = records.groupBy("run_id").agg(
        *sql_to_columns(
            "min(step) AS first_step", "min_by(elapsed_s, step) AS first_elapsed_s"
        )
    )
    small = fits_broadcast(log.select("run_id").distinct())
    return (
        skew_safe_join(
            records, starts.join(lengths, "run_id", "left"), "run_id", "step", small
        )
        .selectExpr(
            "run_id",
            "step",
            "total_steps",
            "try_divide(elapsed_s - first_elapsed_s, step - first_step) AS seconds_per_step",
        )
        .selectExpr(
            "*",
            "seconds_per_step * IF(total_steps <= step, 0, total_steps - 1 - step) AS remaining_s",
        )
    )


def lr_audit(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Set each logged learning rate against the one that the run's schedule prescribes.

    ``off_schedule`` marks a difference of more than a ten-thousandth of the peak rate.
    """
    schedules = runs.withColumn(
        "total", duration_to_steps("max_duration", "batches_per_epoch")
    ).select(
        "run_id",
        "base_lr",
        "alpha_f",
        "total",
        duration_to_steps("t_warmup", "batches_per_epoch", "total").alias("warmup"),
        expr(f"IF(scheduler IN {SCHEDULERS}, scheduler, NULL) AS scheduler"),
    )
    factor = schedule_factor("scheduler", "step", "warmup", "total", "alpha_f")
    deviation = F.abs(finite_or_null("lr") - finite_or_null("scheduled_lr"))
    return (
        skew_safe_join(
            latest_records(log), schedules, "run_id", "step", small=fits_broadcast(runs)
        )
        .withColumn("scheduled_lr", col("base_lr") * factor)
        .withColumn("off_schedule", deviation > expr("base_lr / 10000"))
        .selectExpr("run_id", "step", "lr", "scheduled_lr", "off_schedule")
    )


def epoch_loss_curve(log: DataFrame) -> DataFrame:
    """Give each run's token-weighted loss by epoch, with the best loss and the tokens so far."""
    epochs = (
        latest_records(log)
        .withColumn("loss", when(expr("n_tokens > 0"), finite_or_null("loss")))
        .groupBy("run_id", "epoch")
        .agg(
            *sql_to_columns(
                "count(*) AS n_steps",
                "sum(n_samples) AS n_samples",
                "sum(n_tokens) AS n_tokens",
                "sum(loss * n_tokens) / sum(nvl2(loss, n_tokens, NULL)) AS loss",
            )
        )
    )
    return with_running_aggregates(
        epochs,
        key_tiers(log, "epoch"),
        RunningAggregate("min", "loss", "best_before"),
        RunningAggregate("sum", "n_tokens", "tokens_before"),
        by=["run_id"],
    ).selectExpr(
        *epochs.columns,
        "least(best_before, loss) AS best_loss",
        "tokens_before + n_tokens AS tokens_so_far",
    )


def restart_costs(log: DataFrame) -> DataFrame:
    """Count the steps and tokens that each attempt had to repeat, and the wait before it.

    What an attempt replayed is all its work less the steps that it was the first to log. Both
    are aggregates, so the attempts of a step are never paired with each other.
    """
    logged = (
        log.select(*RECORD_KEY, "n_tokens", "logged_at")
        .distinct()
        .groupBy("run_id", "attempt")
        .agg(
            *sql_to_columns(
                "min(step) AS first_step",
                "max(step) AS last_step",
                "count(*) AS n_steps",
                "sum(n_tokens) AS n_tokens",
                "unix_micros(min(logged_at)) AS began",
                "unix_micros(max(logged_at)) AS ended",
            )
        )
    )
    pioneered = (
        log.groupBy("run_id", "step")
        .agg(
            *sql_to_columns(
                "min(attempt) AS attempt", "min_by(n_tokens, attempt) AS n_tokens"
            )
        )
        .groupBy("run_id", "attempt")
        .agg(*sql_to_columns("count(*) AS new_steps", "sum(n_tokens) AS new_tokens"))
    )
    previous = RunningAggregate("max", "struct(attempt, ended)", "previous")
    return (
        with_running_aggregates(
            logged, key_tiers(log, "attempt"), previous, by=["run_id"]
        )
        .join(pioneered, ["run_id", "attempt"], "left")
        .selectExpr(
            "run_id",
            "attempt",
            "first_step",
            "last_step",
            "n_steps",
            "n_steps - coalesce(new_steps, 0) AS replayed_steps",
            "n_tokens - coalesce(new_tokens, 0) AS replayed_tokens",
            "(began - previous.ended) / 1e6 AS downtime_s",
        )
    )


def step_time_quantiles(
    log: DataFrame, runs: DataFrame, percents: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Estimate quantiles of the step time for each number of devices and batch size."""
    # A record ends its own step and starts the next, so one aggregation pairs up the
    # neighbours and drops repeats, with no sort by run.
    durations = (
        log.selectExpr(*RECORD_KEY, "elapsed_s", "explode(array(0, 1)) AS ahead")
        .groupBy("run_id", "attempt", expr("step + ahead AS step"))
        .agg(
            expr("max(IF(ahead = 1, elapsed_s, NULL)) AS began"),
            expr("max(IF(ahead = 0, elapsed_s, NULL)) AS ended"),
        )
        .selectExpr("run_id", "step", "ended - began AS seconds")
        .filter("seconds > 0")
    )
    layout = ("world_size", "train_batch_size")
    layouts = runs.select("run_id", *layout).dropna()
    return (
        skew_safe_join(
            durations,
            layouts,
            "run_id",
            "step",
            small=fits_broadcast(runs),
            how="inner",
        )
        .groupBy(*layout)
        .agg(expr("count(*) AS n_steps"), quantile_sketch("seconds", percents))
        .select("*", explode_quantiles(percents))
        .selectExpr(*layout, "percent", "n_steps", "quantile AS approx_seconds")
    )


def run_progress(log: DataFrame) -> DataFrame:
    """Give each run's current record and its extremes. Works on a table or a stream.

    Every measure is a maximum or a minimum, so repeats and arrival order cannot change it and a
    stream needs only one row of state per run.
    """
    return (
        log.groupBy("run_id")
        .agg(
            expr("max(struct(attempt, step, epoch, logged_at, loss, lr)) AS current"),
            expr("max(step) AS furthest_step"),
            expr("max(memory_bytes) AS peak_memory_bytes"),
            F.min(finite_or_null("loss")).alias("best_loss"),
        )
        .selectExpr(
            "run_id", "current.*", "furthest_step", "peak_memory_bytes", "best_loss"
        )
    )


def throughput_windows(
    log: DataFrame, length_s: int = 600, slide_s: int = 300
) -> DataFrame:
    """Give each run's speed and loss in sliding time windows. Works on a table or a stream.

    A step that another attempt logs again counts again, since the work was done.
    """
    window = F.window("logged_at", f"{length_s} seconds", f"{slide_s} seconds")
    records = log.select(*RECORD_KEY, "logged_at", "n_samples", "n_tokens", "loss")
    return (
        drop_copies(records, RECORD_KEY)
        .withColumn("loss", finite_or_null("loss"))
        .groupBy("run_id", window["start"].alias("window_start"))
        .agg(
            *sql_to_columns(
                "count(*) AS n_records",
                "sum(n_samples) AS n_samples",
                "sum(n_tokens) AS n_tokens",
                f"sum(n_tokens) / {length_s} AS tokens_per_s",
                "avg(loss) AS mean_loss",
            )
        )
    )
