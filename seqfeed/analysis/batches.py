"""Batch layout reports: padding overhead, device load balance, and gene and target coverage.

Each row is reduced to a few scalars before any shuffle, so token arrays are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count_if, expr

from seqfeed.functions.masking import Masking
from seqfeed.functions.scalars import sql_to_columns
from seqfeed.functions.tokens import is_gene
from seqfeed.operators.batching import (
    Layout,
    assign_batches,
    assign_microbatches,
    with_batch_width,
)
from seqfeed.operators.ordering import train_test_split, with_positions
from seqfeed.operators.running import (
    RunningAggregate,
    range_tiers,
    with_running_aggregates,
)
from seqfeed.operators.samples import to_token_counts, validate_samples
from seqfeed.session import materialize
from seqfeed.vocabulary import Vocabulary

BATCH_PROFILE_SCHEMA = (
    "n_samples bigint, first_sample_id bigint, last_sample_id bigint, n_distinct_ids bigint, "
    "neighbour_overlap bigint"
)

_BATCH_SIZE_AGGS = (
    "count(*) AS n_samples",
    "sum(n_tokens) AS real_tokens",
    "count(*) * max(n_tokens) AS padded_tokens",
)


def estimate_feed_size(
    cells: DataFrame,
    masking: Masking,
    layout: Layout = Layout(1, 16),
    test_size: float = 0.1,
) -> DataFrame:
    """Estimate sample, batch, token, padding and target counts per split from the raw corpus.

    Validation, splitting and ordering match ``prepare_corpus`` for the same seed.
    """
    token_counts = (
        validate_samples(cells, masking.vocab)
        .filter("reject_reason IS NULL")
        .withColumn("key", masking.row_key("sample_id", "0"))
        .selectExpr("sample_id", "key", "posexplode(input_ids) AS (index, id)")
        .groupBy("sample_id")
        .agg(
            expr("count(*) AS n_tokens"),
            count_if(masking.is_target("key", "index", "id")).alias("n_targets"),
        )
    )
    return (
        assign_batches(
            train_test_split(materialize(token_counts), test_size, masking.seed), layout
        )
        .groupBy("split", "rank_id", "batch_id")
        .agg(*sql_to_columns(*_BATCH_SIZE_AGGS, "sum(n_targets) AS n_targets"))
        .groupBy("split")
        .agg(
            *sql_to_columns(
                "sum(n_samples) AS n_samples",
                "count(*) AS n_batches",
                "sum(real_tokens) AS real_tokens",
                "sum(padded_tokens - real_tokens) AS pad_tokens",
                "sum(n_targets) AS n_targets",
            )
        )
    )


def padding_by_batch_size(
    token_counts: DataFrame,
    batch_sizes: Sequence[int] = (1, 12, 16),
    world_size: int = 8,
) -> DataFrame:
    """Compare padding overhead across batch sizes, given each row's token count and position."""
    return (
        token_counts.selectExpr(
            "*", f"explode(array({', '.join(map(str, batch_sizes))})) AS batch_size"
        )
        .groupBy(
            "split",
            "batch_size",
            *sql_to_columns(
                f"pos % {world_size}", f"pos DIV ({world_size} * batch_size)"
            ),
        )
        .agg(*sql_to_columns(*_BATCH_SIZE_AGGS))
        .groupBy("split", "batch_size")
        .agg(
            *sql_to_columns(
                "count(*) AS n_batches",
                "sum(real_tokens) AS real_tokens",
                "sum(padded_tokens - real_tokens) AS pad_tokens",
                "try_divide(sum(padded_tokens - real_tokens), sum(padded_tokens)) AS pad_share",
                "max(padded_tokens) AS largest_batch",
            )
        )
    )


def rank_step_balance(token_counts: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Measure load imbalance across ranks, in padded tokens, for each step of a single split."""
    world_size = layout.world_size
    return (
        assign_batches(token_counts, layout)
        .groupBy(expr("batch_id AS step"), "rank_id")
        .agg(*sql_to_columns(*_BATCH_SIZE_AGGS))
        .groupBy("step")
        .agg(
            *sql_to_columns(
                "sum(n_samples) AS n_samples",
                "sum(real_tokens) AS real_tokens",
                f"IF(count(*) < {world_size}, 0, min(padded_tokens)) AS min_load",
                "max(padded_tokens) AS max_load",
                f"max_by(rank_id, padded_tokens * {world_size} - rank_id) AS slowest_rank",
                f"try_divide({world_size} * max(padded_tokens), sum(padded_tokens)) AS imbalance",
            )
        )
    )


def compute_microbatch_loads(
    token_counts: DataFrame,
    sizes: Sequence[int] = (16, 8, 4),
    layout: Layout = Layout(),
) -> DataFrame:
    """Compute each microbatch's padded token count and its weight in the batch loss.

    Batches are padded before they are split, so a microbatch has the width of its parent batch.
    """
    return (
        assign_microbatches(
            with_batch_width(assign_batches(token_counts, layout)), sizes
        )
        .groupBy("split", "microbatch_size", "rank_id", "batch_id", "microbatch")
        .agg(
            *sql_to_columns(
                "count(*) AS n_samples",
                "sum(n_tokens) AS real_tokens",
                "sum(width) AS padded_tokens",
                "count(*) / max(batch_rows) AS loss_weight",
            )
        )
    )


def feed_coverage_curve(
    samples: DataFrame, vocab: Vocabulary, layout: Layout = Layout()
) -> DataFrame:
    """Compute cumulative sample, token and distinct gene counts per step for one stored split."""
    ((n_rows, max_abs_shard),) = samples.selectExpr(
        "count(*)", "nvl(max(abs(shard)), 0)"
    ).collect()
    # Pack shard and row into one key so the scan finds each gene's first row by hash aggregation.
    key_type = "bigint" if max_abs_shard < 2**30 else "decimal(20)"
    samples = samples.selectExpr(
        "*", f"CAST(shard AS {key_type}) * {2**32} + shard_row AS place"
    )
    new_gene_counts = (
        samples.selectExpr("place", "explode(input_ids) AS id")
        .filter(is_gene("id", vocab))
        .groupBy("id")
        .agg(expr("min(place) AS place"))
        .groupBy("place")
        .agg(expr("count(*) AS new_genes"))
    )
    step_counts = (
        with_positions(to_token_counts(samples))
        .join(
            broadcast(new_gene_counts), "place", "left"
        )  # At most one row per vocabulary gene.
        .groupBy(expr(f"pos DIV {layout.step_rows} AS step"))
        .agg(
            *sql_to_columns(
                "count(*) AS n_samples",
                "sum(n_tokens) AS n_tokens",
                "coalesce(sum(new_genes), 0) AS new_genes",
            )
        )
    )
    return with_running_aggregates(
        step_counts,
        range_tiers("step", 0, layout.steps(n_rows)),
        RunningAggregate("sum", "n_tokens", "tokens_before"),
        RunningAggregate("sum", "new_genes", "genes_before"),
    ).selectExpr(
        "step",
        f"step * {layout.step_rows} + n_samples AS samples_seen",
        "tokens_before + n_tokens AS tokens_seen",
        "new_genes",
        "genes_before + new_genes AS genes_seen",
        f"try_divide(genes_before + new_genes, {vocab.n_genes}) AS gene_coverage",
    )


def mask_coverage(samples: DataFrame, masking: Masking, epochs: int = 10) -> DataFrame:
    """Count token positions by the number of epochs in which they are selected as a target."""
    epoch_keys = {
        f"key{epoch}": masking.row_key("sample_id", str(epoch))
        for epoch in range(epochs)
    }
    target_count = sum(
        masking.is_target(key, "index", "id").cast("int") for key in epoch_keys
    )
    position_counts = (
        samples.withColumns(epoch_keys)
        .selectExpr(*epoch_keys, "posexplode(input_ids) AS (index, id)")
        .filter(f"id NOT IN ({masking.vocab.pad_id}, {masking.vocab.mask_id})")
        .select(target_count.alias("times_target"), expr("1L AS n"))
    )
    empty_bins = samples.sparkSession.range(epochs + 1, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    return (
        position_counts.union(empty_bins)
        .groupBy("times_target")
        .agg(expr("sum(n) AS n_positions"))
    )


def profile_batch(batch: pa.Table) -> pa.Table:
    """Summarize token overlap between the rows of a batch. For use with ``map_batches``."""
    ids = batch["input_ids"].combine_chunks()
    stride = batch.num_rows + 1
    # Keys sort by id, then row, and differ by exactly 1 when adjacent rows share an id.
    id_row_keys = ids.flatten().to_numpy().astype(np.int64) * stride
    id_row_keys = np.sort(id_row_keys + ids.value_parent_indices().to_numpy())
    profile = {
        "n_samples": batch.num_rows,
        "first_sample_id": batch["sample_id"][0].as_py(),
        "last_sample_id": batch["sample_id"][-1].as_py(),
        "n_distinct_ids": np.count_nonzero(np.diff(id_row_keys // stride))
        + min(1, len(id_row_keys)),
        "neighbour_overlap": np.count_nonzero(np.diff(id_row_keys) == 1),
    }
    return pa.Table.from_pylist([profile])
