"""Queries on training run logs, device metrics and checkpoint directories."""

from pyspark.sql import DataFrame, SparkSession

from seqfeed.analysis import checkpoints, devices, runs
from seqfeed.sources.tables import read_table

LATEST_CTE = """latest AS (
    SELECT * FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1)"""

_LENGTHS_CTE = """lengths AS (
    SELECT *, CASE
        WHEN max_duration SIMILAR TO '[0-9]+ba' THEN try_cast(max_duration[:-3] AS BIGINT)
        WHEN max_duration SIMILAR TO '[0-9]+ep'
            THEN try_cast(max_duration[:-3] AS BIGINT) * batches_per_epoch
        END AS total_steps
    FROM train_runs)"""

_COMPLETE_CTE = r"""files AS (
    SELECT run_id, size_bytes, world_size, checkpoints_to_keep,
           regexp_extract(file_path, 'ba([0-9]+)-(rank0\.pt|shards/[^/]*)$', 1)::BIGINT
               AS steps_done,
           try_cast(regexp_extract(file_path, '__([0-9]+)_0\.distcp$', 1) AS BIGINT) AS device,
           file_path LIKE '%.pt' AS is_full, file_path LIKE '%.metadata' AS is_metadata
    FROM checkpoint_files JOIN train_runs USING (run_id)
    WHERE regexp_matches(file_path, '/ep[0-9]+-ba[0-9]+-rank0\.pt$')
       OR regexp_matches(file_path, '/ba[0-9]+-shards/(\.metadata|__[0-9]+_0\.distcp)$')),
complete AS (
    SELECT run_id, steps_done, world_size, checkpoints_to_keep, count(*) AS n_files,
           sum(size_bytes)::BIGINT AS n_bytes, bool_or(is_full AND size_bytes > 0) AS has_full
    FROM files GROUP BY run_id, steps_done, world_size, checkpoints_to_keep
    HAVING has_full OR (world_size >= 1 AND bool_or(is_metadata AND size_bytes > 0)
        AND list_has_all(coalesce(list(device) FILTER (size_bytes > 0), []), range(world_size))))"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's progress, memory, gradient norms and last learning rate."""
    return runs.run_summary(_read_run_log(spark, data_dir))


RUN_SUMMARY_SQL = f"""
WITH {LATEST_CTE}
SELECT run_id, count(*) AS n_steps, max(step) AS last_step, sum(n_tokens)::BIGINT AS n_tokens,
       max(memory_bytes) AS peak_memory_bytes, avg(memory_bytes) AS mean_memory_bytes,
       avg(grad_norm) FILTER (isfinite(grad_norm)) AS mean_grad_norm,
       max(grad_norm) FILTER (isfinite(grad_norm)) AS max_grad_norm,
       count(*) FILTER (NOT isfinite(loss) OR NOT isfinite(grad_norm)) AS n_nonfinite,
       arg_max(lr, step) FILTER (isfinite(lr)) AS last_lr,
       arg_max(loss, step) FILTER (isfinite(loss)) AS last_loss
FROM latest GROUP BY run_id
"""


def rolling_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-device throughput over rolling windows of 1 and 500 steps."""
    return runs.rolling_throughput(
        _read_run_log(spark, data_dir), _read_train_runs(spark, data_dir)
    )


ROLLING_THROUGHPUT_SQL = f"""
WITH {LATEST_CTE},
spans AS (
    SELECT run_id, step, 1 AS window_size, elapsed_s - lag(elapsed_s) OVER run AS d,
           n_samples AS samples, n_tokens AS tokens
    FROM latest WINDOW run AS (PARTITION BY run_id ORDER BY step)
    UNION ALL
    SELECT run_id, step, 500, elapsed_s - lag(elapsed_s, 500) OVER recent,
           sum(n_samples) OVER recent, sum(n_tokens) OVER recent
    FROM latest WINDOW recent AS (PARTITION BY run_id ORDER BY step ROWS 499 PRECEDING))
SELECT run_id, step, window_size, IF(d > 0, window_size / d, NULL) AS batches_per_s,
       IF(d > 0, samples / d, NULL) AS samples_per_s, IF(d > 0, tokens / d, NULL) AS tokens_per_s,
       IF(world_size > 0, samples_per_s / world_size, NULL) AS device_samples_per_s,
       IF(world_size > 0, tokens_per_s / world_size, NULL) AS device_tokens_per_s
FROM spans LEFT JOIN train_runs USING (run_id) WHERE d IS NOT NULL
"""


def remaining_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining training time at each logged step."""
    return runs.remaining_time(
        _read_run_log(spark, data_dir), _read_train_runs(spark, data_dir)
    )


REMAINING_TIME_SQL = f"""
WITH {LATEST_CTE}, {_LENGTHS_CTE}
SELECT run_id, step, total_steps,
       (elapsed_s - first(elapsed_s) OVER run) / nullif(step - first(step) OVER run, 0)
           AS seconds_per_step,
       IF(total_steps IS NULL, NULL, seconds_per_step * greatest(0, total_steps - 1 - step))
           AS remaining_s
FROM latest LEFT JOIN lengths USING (run_id) WINDOW run AS (PARTITION BY run_id ORDER BY step)
"""


def lr_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged learning rate with its scheduled value."""
    return runs.lr_audit(
        _read_run_log(spark, data_dir), _read_train_runs(spark, data_dir)
    )


LR_AUDIT_SQL = f"""
WITH {LATEST_CTE}, {_LENGTHS_CTE},
settings AS (
    SELECT run_id, scheduler, base_lr, alpha_f AS a, total_steps AS t, CASE
        WHEN t_warmup SIMILAR TO '[0-9]+ba' THEN try_cast(t_warmup[:-3] AS BIGINT)
        WHEN t_warmup SIMILAR TO '[0-9]+ep'
            THEN try_cast(t_warmup[:-3] AS BIGINT) * batches_per_epoch
        WHEN t_warmup SIMILAR TO '[0-9.]+dur'
            THEN floor(try_cast(t_warmup[:-4] AS DOUBLE) * total_steps)::BIGINT
        END AS w
    FROM lengths),
scheduled AS (
    SELECT run_id, step, lr, base_lr, least(1, (step - w) / (t - w)) AS x, base_lr * CASE
        WHEN scheduler = 'linear' THEN greatest(0, 1 - step / 150)
        WHEN t IS NULL OR w IS NULL OR t <= w THEN NULL
        WHEN scheduler = 'constant_with_warmup' THEN IF(step < w, step / w, 1)
        WHEN a IS NULL THEN NULL
        WHEN scheduler = 'cosine_with_warmup'
            THEN IF(step < w, step / w, a + (1 - a) * (1 + cos(pi() * x)) / 2)
        WHEN scheduler = 'linear_decay_with_warmup' THEN IF(step < w, step / w, 1 + (a - 1) * x)
        END AS scheduled_lr
    FROM latest LEFT JOIN settings USING (run_id))
SELECT run_id, step, lr, scheduled_lr,
       IF(isfinite(lr) AND isfinite(scheduled_lr), abs(lr - scheduled_lr) > base_lr / 10000, NULL)
           AS off_schedule
FROM scheduled
"""


def epoch_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's loss per epoch, with sample and token counts and the best loss so far."""
    return runs.epoch_loss_curve(_read_run_log(spark, data_dir))


EPOCH_LOSS_CURVE_SQL = f"""
WITH {LATEST_CTE},
epochs AS (
    SELECT run_id, epoch, count(*) AS n_steps, sum(n_samples)::BIGINT AS n_samples,
           sum(n_tokens)::BIGINT AS n_tokens,
           sum(loss * n_tokens) FILTER (isfinite(loss) AND n_tokens > 0)
               / sum(n_tokens) FILTER (isfinite(loss) AND n_tokens > 0) AS loss
    FROM latest GROUP BY run_id, epoch)
SELECT *, min(loss) OVER so_far AS best_loss, (sum(n_tokens) OVER so_far)::BIGINT AS tokens_so_far
FROM epochs WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
"""


def restart_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the replayed steps, replayed tokens and downtime for each restart."""
    return runs.restart_costs(_read_run_log(spark, data_dir))


RESTART_COSTS_SQL = """
WITH records AS (
    SELECT *, attempt > min(attempt) OVER (PARTITION BY run_id, step) AS replayed
    FROM (SELECT DISTINCT * FROM run_log))
SELECT run_id, attempt, min(step) AS first_step, max(step) AS last_step, count(*) AS n_steps,
       count(*) FILTER (replayed) AS replayed_steps,
       sum(IF(replayed, n_tokens, 0))::BIGINT AS replayed_tokens,
       (epoch_us(min(logged_at))
           - lag(epoch_us(max(logged_at))) OVER (PARTITION BY run_id ORDER BY attempt)) / 1e6
           AS downtime_s
FROM records GROUP BY run_id, attempt
"""


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's latest complete checkpoint and the number of steps to replay on resume."""
    files_df = read_table(spark, data_dir, "checkpoint_files")
    return checkpoints.resume_points(
        _read_train_runs(spark, data_dir), files_df, _read_run_log(spark, data_dir)
    )


RESUME_POINTS_SQL = f"""
WITH {_COMPLETE_CTE},
points AS (
    SELECT run_id, count(steps_done) AS n_complete, coalesce(max(steps_done), 0) AS resume_step,
           arg_max(IF(has_full, 'full', 'sharded'), steps_done) AS kind
    FROM train_runs LEFT JOIN complete USING (run_id) GROUP BY run_id)
SELECT *, (SELECT count(DISTINCT step) FROM run_log
           WHERE run_log.run_id = points.run_id AND step >= resume_step) AS steps_to_redo
FROM points
"""


def checkpoint_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag checkpoints that exceed each run's retention limit, without deleting them."""
    files_df = read_table(spark, data_dir, "checkpoint_files")
    return checkpoints.flag_expired_checkpoints(
        _read_train_runs(spark, data_dir), files_df
    )


CHECKPOINT_RETENTION_SQL = f"""
WITH {_COMPLETE_CTE}
SELECT run_id, steps_done, n_files, n_bytes,
       coalesce(checkpoints_to_keep, 1) BETWEEN 0
           AND row_number() OVER (PARTITION BY run_id ORDER BY steps_done DESC) - 1 AS expired
FROM complete
"""


def device_usage_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's utilisation and memory for every epoch of a run."""
    metrics_df = read_table(spark, data_dir, "device_metrics")
    return devices.device_usage_by_epoch(metrics_df, _read_run_log(spark, data_dir))


DEVICE_USAGE_BY_EPOCH_SQL = """
WITH readings AS (
    SELECT DISTINCT * FROM device_metrics
    WHERE isfinite(reading)
      AND metric SIMILAR TO 'system/gpu_[0-9]+_(utilization_percentage|memory_usage_megabytes)'),
timed AS (
    SELECT r.*, epoch, regexp_extract(metric, '[0-9]+')::INT AS device
    FROM readings r JOIN run_log l ON l.run_id = r.run_id
     AND epoch_us(logged_at) - epoch_us(sampled_at) BETWEEN 0 AND 60000000
    QUALIFY row_number() OVER (
        PARTITION BY r.run_id, sampled_at, metric, reading ORDER BY logged_at, attempt, step) = 1)
SELECT run_id, epoch, device, count(*) AS n_readings,
       avg(reading) FILTER (metric LIKE '%percentage') AS mean_utilization,
       min(reading) FILTER (metric LIKE '%percentage') AS min_utilization,
       max(reading) FILTER (metric LIKE '%megabytes') AS peak_memory_mb
FROM timed GROUP BY run_id, epoch, device
"""


def approx_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate step time quantiles by world size and batch size."""
    return runs.step_time_quantiles(
        _read_run_log(spark, data_dir), _read_train_runs(spark, data_dir)
    )


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def _read_train_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_runs")
