"""Batching queries over stored rows. Unless noted, they use 8 devices and a batch size of 16."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seqfeed.analysis import batches
from seqfeed.operators import batching
from seqfeed.operators.batching import Layout
from seqfeed.queries.inputs import (
    BATCHED_CTE,
    POSITIONED_CTE,
    VOCAB_CTE,
    positioned_rows,
    positioned_sizes,
    stored_rows,
    vocabulary,
)
from seqfeed.sources.tables import read_table
from seqfeed.vocabulary import with_token_names

# The resume queries assume an interruption halfway through this epoch, at a step boundary.
INTERRUPTED_EPOCH = 7
_STEP_ROWS = Layout().step_rows
_STEPS_DONE = f"(split_rows + {_STEP_ROWS - 1}) DIV {_STEP_ROWS} DIV 2"


def assign_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each split evenly across ranks, padding with rows flagged as repeats."""
    assigned_df = batching.assign_ranks(positioned_rows(spark, data_dir), even=True)
    return assigned_df.select(
        "split", "pos", "sample_id", "rank_id", "local_pos", "is_repeat"
    )


ASSIGN_RANKS_SQL = f"""
WITH {POSITIONED_CTE},
places AS (
    SELECT split, n, unnest(range((n + 7) // 8 * 8)) AS pos
    FROM (SELECT DISTINCT split, n FROM positioned))
SELECT p.split, p.pos, sample_id, (p.pos % 8)::INT AS rank_id, p.pos // 8 AS local_pos,
       p.pos >= p.n AS is_repeat
FROM places p JOIN positioned r ON r.split = p.split AND r.pos = p.pos % p.n
"""


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to a batch and a loader worker, flagging incomplete final batches."""
    return batching.assign_batches(positioned_rows(spark, data_dir)).selectExpr(
        "sample_id",
        "split",
        "pos",
        "rank_id",
        "batch_id",
        "slot",
        "worker",
        "batch_rows",
        f"batch_rows < {Layout().batch_size} AS in_short_batch",
    )


ASSIGN_BATCHES_SQL = f"""
WITH {BATCHED_CTE}
SELECT sample_id, split, pos, rank_id, batch_id, slot, (batch_id % 32)::INT AS worker, batch_rows,
       batch_rows < 16 AS in_short_batch
FROM batched
"""


def assign_microbatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padded size and loss weight of train microbatches of 16, 8 and 4 rows."""
    return batches.compute_microbatch_loads(
        positioned_sizes(spark, data_dir, "train")
    ).drop("split")


ASSIGN_MICROBATCHES_SQL = f"""
WITH {BATCHED_CTE}
SELECT microbatch_size, rank_id, batch_id, slot // microbatch_size AS microbatch,
       count(*) AS n_samples, sum(n_tokens)::BIGINT AS real_tokens,
       count(*) * max(width) AS padded_tokens, count(*) / max(batch_rows) AS loss_weight
FROM (SELECT *, unnest([16, 8, 4]) AS microbatch_size FROM batched WHERE split = 'train')
GROUP BY microbatch_size, rank_id, batch_id, microbatch
"""


def limit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the samples read per epoch by two single-device runs with batch limits."""
    df = stored_rows(spark, data_dir)

    def build_limited_run(batch_size: int, **limits: int) -> DataFrame:
        return batching.limit_batches(df, limits, Layout(1, batch_size)).selectExpr(
            f"{batch_size} AS batch_size",
            "sample_id",
            "split",
            "pos",
            "batch_id",
            "slot",
        )

    return build_limited_run(16, train=100, test=10).union(
        build_limited_run(1, train=150, test=1000)
    )


LIMIT_BATCHES_SQL = f"""
WITH {POSITIONED_CTE},
caps (batch_size, split, cap) AS (
    VALUES (16, 'train', 100), (16, 'test', 10), (1, 'train', 150), (1, 'test', 1000))
SELECT batch_size, sample_id, split, pos, pos // batch_size AS batch_id,
       (pos % batch_size)::INT AS slot
FROM positioned JOIN caps USING (split) WHERE pos // batch_size < cap
"""


def first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first batch of the test split, with gene names."""
    batch_df = batching.get_first_batch(stored_rows(spark, data_dir))
    ids_df = batch_df.selectExpr(
        "slot", "sample_id", "posexplode_outer(input_ids) AS (index, id)"
    )
    sorted_genes_sql = (
        "sort_array(collect_list(nvl2(index, struct(index, id, token), NULL))) AS genes"
    )
    return (
        with_token_names(ids_df, read_table(spark, data_dir, "token_dictionary"), "id")
        .groupBy("slot", "sample_id")
        .agg(expr(sorted_genes_sql))
        .selectExpr(
            "slot", "sample_id", "genes.id AS input_ids", "genes.token AS tokens"
        )
    )


FIRST_BATCH_SQL = f"""
WITH {POSITIONED_CTE},
batch AS (SELECT * FROM positioned WHERE split = 'test' AND pos < 16),
named AS (
    SELECT sample_id, list(token ORDER BY index) AS tokens
    FROM (SELECT sample_id, unnest(input_ids) AS id, generate_subscripts(input_ids, 1) AS index
          FROM batch)
    LEFT JOIN token_dictionary ON token_id = id GROUP BY sample_id)
SELECT pos::INT AS slot, sample_id, input_ids, coalesce(tokens, []) AS tokens
FROM batch LEFT JOIN named USING (sample_id)
"""


def repeat_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the train samples and their positions for each of ten epochs."""
    train_df = positioned_rows(spark, data_dir, "train")
    return batching.repeat_epochs(train_df).select("epoch", "pos", "sample_id")


REPEAT_EPOCHS_SQL = f"""
WITH {POSITIONED_CTE}
SELECT unnest(range(10))::INT AS epoch, pos, sample_id FROM positioned WHERE split = 'train'
"""


def resume_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining samples of an interrupted ten-epoch run."""
    epochs_df = batching.repeat_epochs(positioned_rows(spark, data_dir, "train"))
    rows_consumed = expr(f"{_STEPS_DONE} * {_STEP_ROWS}")
    remaining_df = batching.resume_feed(epochs_df, INTERRUPTED_EPOCH, rows_consumed)
    return remaining_df.select("epoch", "pos", "sample_id")


RESUME_FEED_SQL = f"""
WITH {POSITIONED_CTE}
SELECT epoch, pos, sample_id
FROM (SELECT *, unnest(range(10))::INT AS epoch FROM positioned WHERE split = 'train')
WHERE epoch > 7 OR (epoch = 7 AND pos >= 128 * floor(ceil(n / 128) / 2))
"""


def resume_on_other_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted epoch on 12 devices with batch size 12, without dropping samples."""
    train_df = positioned_sizes(spark, data_dir, "train")
    remaining_df = batching.change_layout(
        train_df, expr(_STEPS_DONE), Layout(), Layout(12, 12)
    )
    return batching.with_batch_width(remaining_df).selectExpr(
        "sample_id", "pos", "batch_id AS step", "rank_id", "slot", "width"
    )


RESUME_ON_OTHER_RANKS_SQL = f"""
WITH {POSITIONED_CTE},
stopped AS (
    SELECT *, floor(ceil(n / 128) / 2)::BIGINT AS done FROM positioned WHERE split = 'train'),
rest AS (SELECT *, pos - 128 * done AS q FROM stopped WHERE pos >= 128 * done)
SELECT sample_id, pos, done + q // 144 AS step, (q % 12)::INT AS rank_id,
       (q // 12 % 12)::INT AS slot,
       (max(n_tokens) OVER (PARTITION BY q // 144, q % 12))::INT AS width
FROM rest
"""


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-pad every sample to the longest in its batch and build its attention mask."""
    batched_df = batching.assign_batches(positioned_rows(spark, data_dir))
    partitioned_df = batching.repartition_by_batch(batched_df, Layout())
    return batching.pad_batches(partitioned_df, vocabulary(spark, data_dir)).select(
        "sample_id",
        "split",
        "rank_id",
        "batch_id",
        "slot",
        "n_tokens",
        "width",
        "input_ids",
        "attention_mask",
    )


PAD_BATCHES_SQL = f"""
WITH {VOCAB_CTE}, {BATCHED_CTE}
SELECT sample_id, split, rank_id, batch_id, slot, n_tokens, width,
       input_ids || repeat([(SELECT pad_id::INT FROM vocab)], width - n_tokens) AS input_ids,
       repeat([1], n_tokens) || repeat([0], width - n_tokens) AS attention_mask
FROM batched
"""


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch with a Python function that receives all its rows in slot order."""
    batched_df = batching.assign_batches(positioned_rows(spark, data_dir))
    projected_df = batched_df.select(
        "split", "rank_id", "batch_id", "slot", "sample_id", "input_ids"
    )
    return batching.map_batches(
        projected_df, batches.profile_batch, batches.BATCH_PROFILE_SCHEMA
    )


MAP_BATCHES_SQL = f"""
WITH {BATCHED_CTE},
neighbours AS (
    SELECT *, lag(input_ids) OVER (PARTITION BY split, rank_id, batch_id ORDER BY slot) AS previous
    FROM batched)
SELECT split, rank_id, batch_id, count(*) AS n_samples,
       arg_min(sample_id, slot) AS first_sample_id, arg_max(sample_id, slot) AS last_sample_id,
       len(list_distinct(flatten(list(input_ids)))) AS n_distinct_ids,
       coalesce(sum(len(list_intersect(input_ids, previous))), 0)::BIGINT AS neighbour_overlap
FROM neighbours GROUP BY split, rank_id, batch_id
"""


def padding_by_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare padding overhead at batch sizes 1, 12 and 16."""
    return batches.padding_by_batch_size(positioned_sizes(spark, data_dir))


PADDING_BY_BATCH_SIZE_SQL = f"""
WITH {POSITIONED_CTE},
batches AS (
    SELECT split, batch_size, sum(n_tokens) AS tokens, count(*) * max(n_tokens) AS padded
    FROM (SELECT *, unnest([1, 12, 16]) AS batch_size FROM positioned)
    GROUP BY split, batch_size, pos % 8, pos // (8 * batch_size))
SELECT split, batch_size, count(*) AS n_batches, sum(tokens)::BIGINT AS real_tokens,
       (sum(padded) - sum(tokens))::BIGINT AS pad_tokens,
       pad_tokens / nullif(sum(padded), 0) AS pad_share, max(padded) AS largest_batch
FROM batches GROUP BY split, batch_size
"""


def rank_step_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load imbalance across ranks and identify the straggler in each training step."""
    return batches.rank_step_balance(positioned_sizes(spark, data_dir, "train"))


RANK_STEP_BALANCE_SQL = f"""
WITH {BATCHED_CTE},
train AS (SELECT * FROM batched WHERE split = 'train'),
loads AS (
    SELECT batch_id AS step, rank_id, count(pos) AS n_samples, sum(n_tokens) AS tokens,
           coalesce(sum(width), 0)::BIGINT AS load
    FROM (SELECT DISTINCT batch_id, unnest(range(8))::INT AS rank_id FROM train)
    LEFT JOIN train USING (batch_id, rank_id) GROUP BY batch_id, rank_id)
SELECT step, sum(n_samples)::BIGINT AS n_samples, sum(tokens)::BIGINT AS real_tokens,
       min(load) AS min_load, max(load) AS max_load,
       first(rank_id ORDER BY load DESC, rank_id) AS slowest_rank,
       max(load) / nullif(avg(load), 0) AS imbalance
FROM loads GROUP BY step
"""


def feed_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cumulative samples, tokens and genes per step, to help choose a batch limit."""
    train_df = stored_rows(spark, data_dir, "train")
    return batches.feed_coverage_curve(train_df, vocabulary(spark, data_dir))


FEED_COVERAGE_CURVE_SQL = f"""
WITH {POSITIONED_CTE},
train AS (SELECT *, pos // 128 AS step FROM positioned WHERE split = 'train'),
genes AS (SELECT token_id AS id FROM token_dictionary WHERE token NOT IN ('<pad>', '<mask>')),
debuts AS (
    SELECT min(step) AS step
    FROM (SELECT step, unnest(input_ids) AS id FROM train) JOIN genes USING (id) GROUP BY id),
steps AS (
    SELECT step, count(*) AS samples, sum(n_tokens) AS tokens,
           (SELECT count(*) FROM debuts WHERE debuts.step = train.step) AS new_genes
    FROM train GROUP BY step)
SELECT step, (sum(samples) OVER so_far)::BIGINT AS samples_seen,
       (sum(tokens) OVER so_far)::BIGINT AS tokens_seen, new_genes,
       (sum(new_genes) OVER so_far)::BIGINT AS genes_seen,
       genes_seen / (SELECT count(*) FROM genes) AS gene_coverage
FROM steps WINDOW so_far AS (ORDER BY step)
"""
