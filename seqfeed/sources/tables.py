"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw corpus: one row per cell, with gene ids sorted by descending expression.
    "cells": "sample_id bigint, input_ids array<int>, length bigint, study_id bigint",
    # Gene names and the two special tokens. Ids are row indices into the model's matrices.
    "token_dictionary": "token string, token_id bigint",
    # Exported training data. Within a split, shard and shard_row define the read order.
    "shard_rows": (
        "sample_id bigint, split string, shard bigint, shard_row int, input_ids array<int>, "
        "length bigint"
    ),
    # Masked rows sent by clients. Labels are -100 except at targets; retries create duplicates.
    "score_requests": (
        "request_id bigint, sent_at timestamp, input_ids array<int>, attention_mask array<int>, "
        "labels array<int>"
    ),
    # Prediction logs: the top-k predictions per scoring run and target, most likely first.
    "scored_tokens": (
        "sample_id bigint, token_pos int, scorer string, label_id int, top_ids array<int>, "
        "top_logprobs array<double>, label_logprob double, scored_at timestamp"
    ),
    # The recorded configuration of each training run.
    "train_runs": (
        "run_id bigint, started_at timestamp, run_name string, world_size int, "
        "train_batch_size int, batches_per_epoch bigint, max_duration string, scheduler string, "
        "t_warmup string, alpha_f double, base_lr double, checkpoints_to_keep int"
    ),
    # One record per training step and attempt. A restart logs some steps again.
    "run_log": (
        "run_id bigint, attempt int, step bigint, epoch int, logged_at timestamp, "
        "elapsed_s double, n_samples bigint, n_tokens bigint, loss double, lr double, "
        "memory_bytes bigint, grad_norm double"
    ),
    # Timestamped system metrics from a run's devices and host.
    "device_metrics": "run_id bigint, sampled_at timestamp, metric string, reading double",
    # File listing of the runs' checkpoint directories.
    "checkpoint_files": "file_path string, run_id bigint, size_bytes bigint, written_at timestamp",
    # Full checkpoints: one row per tensor, with values in row-major order.
    "full_weights": (
        "checkpoint_name string, tensor_name string, shape array<int>, vals array<float>"
    ),
    # A sharded checkpoint: one contiguous slice of each tensor's values per device.
    "sharded_weights": (
        "tensor_name string, rank_id int, shape array<int>, first_index bigint, vals array<float>"
    ),
}


def read_with_schema(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dictionary from a Parquet table or a ``.json`` file mapping tokens to ids."""
    if not path.endswith(".json"):
        return read_with_schema(spark, "token_dictionary", path)
    explode_expr = (
        "explode(from_json(value, 'map<string, bigint>')) AS (token, token_id)"
    )
    return spark.read.text(path, wholetext=True).selectExpr(explode_expr)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return read_with_schema(spark, table, table_path(data_dir, table))
