"""Assign rows to ranks, batches and epochs by position, then pad and collate them.

Rows are assigned to ranks round-robin, so a training step covers consecutive positions and a
single offset tracks progress through an epoch. Assignment is arithmetic and needs no shuffle.
Operations that need a whole batch shuffle by batch key, with group size bounded by the layout.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqfeed.functions.tokens import NO_LABEL, attention_mask, right_pad
from seqfeed.operators.ordering import take_first_rows, require_unique
from seqfeed.operators.ranges import with_range_index
from seqfeed.session import fixed_tasks, materialize, ship_package, task_count
from seqfeed.vocabulary import Vocabulary

_BATCH_KEY = ("split", "epoch", "rank_id", "batch_id")
_ROW_KEY = ("split", "shard", "shard_row", "sample_id")


@dataclass(frozen=True)
class Layout:
    """The number of ranks (devices) and the batch size per rank."""

    world_size: int = 8
    batch_size: int = 16

    def __post_init__(self) -> None:
        if self.world_size < 1 or self.batch_size < 1:
            raise ValueError(f"Devices and batch size must be positive: {self}")

    @property
    def step_rows(self) -> int:
        return self.world_size * self.batch_size

    def steps(self, n_rows: int) -> int:
        """Return the number of steps in an epoch of ``n_rows``, including a final partial step."""
        return -(-n_rows // self.step_rows)


def get_batch_key(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that together identify a batch."""
    return [name for name in _BATCH_KEY if name in df.columns]


def assign_ranks(df: DataFrame, world_size: int = 8, even: bool = False) -> DataFrame:
    """Add each row's ``rank_id`` and ``local_pos``, its position within that rank.

    With ``even``, each split is padded by repeating its first rows until all ranks have the same
    row count, and ``is_repeat`` flags the added rows.
    """
    if even:
        padded_count = f"split_rows + pmod(-split_rows, {world_size})"
        df = df.withColumn(
            "pos", expr(f"explode(sequence(pos, {padded_count} - 1, split_rows))")
        )
        df = df.selectExpr("*", "pos >= split_rows AS is_repeat")
        df = df.withColumn("split_rows", expr(padded_count))
    rank_id = expr(f"int(pos % {world_size})")
    local_pos = expr(f"pos DIV {world_size}")
    return df.withColumns({"rank_id": rank_id, "local_pos": local_pos})


def assign_batches(
    df: DataFrame,
    layout: Layout = Layout(),
    drop_last: bool = False,
    num_workers: int = 32,
    test_batch_size: int | None = None,
) -> DataFrame:
    """Add each row's rank, ``batch_id``, ``slot``, data loader ``worker`` and ``batch_rows``.

    A rank's last batch may be incomplete; ``drop_last`` drops such batches. ``test_batch_size``
    overrides the batch size for the ``test`` split.
    """
    size = layout.batch_size
    world_size = layout.world_size
    if test_batch_size not in (None, size):
        size = f"IF(split = 'test', {test_batch_size}, {size})"
    rank_rows = f"(split_rows - rank_id + {world_size - 1}) DIV {world_size}"
    batches = _with_slots(df, world_size, size).selectExpr(
        "*",
        f"int(batch_id % {num_workers}) AS worker",
        f"int(least({size}, {rank_rows} - batch_id * {size})) AS batch_rows",
    )
    return batches.where(f"batch_rows = {size}") if drop_last else batches


def assign_microbatches(df: DataFrame, sizes: Iterable[int] = (16,)) -> DataFrame:
    """Split batches into microbatches, emitting each row once per candidate ``microbatch_size``."""
    exploded_df = _explode_values(df, "microbatch_size", sizes)
    return exploded_df.selectExpr("*", "int(slot DIV microbatch_size) AS microbatch")


def limit_batches(
    df: DataFrame, limits: Mapping[str, int], layout: Layout = Layout()
) -> DataFrame:
    """Keep the stored rows of each split's first batches. A limit of -1 keeps all batches."""
    split_dfs = [
        take_first_rows(df, split, limit * layout.step_rows)
        for split, limit in limits.items()
    ]
    return _with_slots(
        reduce(DataFrame.unionByName, split_dfs), layout.world_size, layout.batch_size
    )


def get_first_batch(
    df: DataFrame, split: str = "test", batch_size: int = 16
) -> DataFrame:
    """Return the first ``batch_size`` stored rows of a split, numbered by ``slot``."""
    return take_first_rows(df, split, batch_size).selectExpr("*", "int(pos) AS slot")


def repeat_epochs(df: DataFrame, epochs: Iterable[int] = range(10)) -> DataFrame:
    """Repeat every row once per ``epoch``. Apply this after the last shuffle."""
    return _explode_values(df, "epoch", epochs)


def resume_feed(feed: DataFrame, epoch: int, rows_consumed: int | Column) -> DataFrame:
    """Return the rest of the feed after the first ``rows_consumed`` rows of ``epoch``."""
    rest_of_epoch = expr(f"epoch = {epoch}") & (col("pos") >= rows_consumed)
    return feed.where(expr(f"epoch > {epoch}") | rest_of_epoch)


def change_layout(
    df: DataFrame, steps_done: int | Column, old: Layout, new: Layout
) -> DataFrame:
    """Reassign the rest of an epoch to a new layout. ``batch_id`` continues from ``steps_done``."""
    return (
        df.withColumn("_done", lit(steps_done).cast("bigint"))
        .selectExpr("*", f"pos - _done * {old.step_rows} AS _ahead")
        .where("_ahead >= 0")
        .selectExpr(
            "* EXCEPT (_done, _ahead)",
            f"int(_ahead % {new.world_size}) AS rank_id",
            f"_done + _ahead DIV {new.step_rows} AS batch_id",
            f"int(_ahead DIV {new.world_size} % {new.batch_size}) AS slot",
        )
    )


def repartition_by_batch(df: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Colocate the rows of each batch in one partition, before masking and padding.

    ``with_batch_width``, collation and ``map_batches`` reuse this partitioning, so the arrays
    added later by masking and padding are never shuffled.

    To pad or collate rows numbered by ``with_positions``, also pass the batch ``layout``.
    Positions are then computed eagerly without the token ids, so the ids are shuffled only once,
    and a ``_stretch`` range index column is added. A null or duplicate key disables this
    optimization but does not affect correctness.
    """
    n_tasks = task_count(df.sparkSession)
    if layout:
        # Keys compress so well that partitions coalesced by size would use far more memory.
        with fixed_tasks(df.sparkSession, n_tasks):
            slots_df = materialize(df.drop("input_ids"))
            if _has_unique_keys(slots_df):
                # Halve the rows per task to leave memory for the join's hash table of slots.
                return _repartition_by_step_range(df, slots_df, layout, 2 * n_tasks)
    return df.repartition(n_tasks, *get_batch_key(df))


def with_batch_width(df: DataFrame) -> DataFrame:
    """Add ``width``, the batch's maximum sequence length. Accepts ``to_token_counts`` output."""
    length_sql = "size(input_ids)" if "input_ids" in df.columns else "n_tokens"
    batch_key = ", ".join(_get_batch_grouping_key(df))
    return df.selectExpr(
        "*", f"max({length_sql}) OVER (PARTITION BY {batch_key}) AS width"
    )


def pad_batches(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Right-pad ids and labels to the batch's ``width``; add ``n_tokens``, ``attention_mask``.

    An existing ``width`` column is used as is.
    """
    if "width" not in df.columns:
        df = with_batch_width(df)
    ids, width = col("input_ids"), col("width")
    padded_cols = {
        "n_tokens": expr("bigint(size(input_ids))"),
        "input_ids": right_pad(ids, width, vocab.pad_id),
        "attention_mask": attention_mask(F.size(ids), width),
    }
    for name, pad_value in (("masked_ids", vocab.pad_id), ("labels", NO_LABEL)):
        if name in df.columns:
            padded_cols[name] = right_pad(col(name), width, pad_value)
    return df.withColumns(padded_cols)


def collate_batches(padded_df: DataFrame) -> DataFrame:
    """Stack masked, padded rows into one row of rectangular matrices per batch, in slot order."""
    key = get_batch_key(padded_df)
    rows_sql = (
        "collect_list(struct(slot, sample_id, input_ids, attention_mask, labels))"
    )
    return (
        padded_df.groupBy(*_get_batch_grouping_key(padded_df))
        .agg(expr(f"sort_array({rows_sql}) AS lines"), expr("max(width) AS width"))
        .selectExpr(
            *key,
            "lines.sample_id AS sample_ids",
            "width",
            *(
                f"lines.{name} AS {name}"
                for name in ("input_ids", "attention_mask", "labels")
            ),
        )
    )


def map_batches(
    df: DataFrame, collate_fn: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``collate_fn`` to each whole batch, passed as an Arrow table in slot order.

    It may return any number of rows matching ``schema``. The batch key columns are prepended.
    """
    ship_package(df.sparkSession)
    key = get_batch_key(df)
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    keyed_schema = StructType(
        [*(df.schema[name] for name in key), *result_schema.fields]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def collate_partition(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in filter(len, chunks):
            batches = (
                pa.Table.from_struct_array(rows.values) for rows in chunk["rows"]
            )
            results = [collate_fn(batch).cast(arrow_schema) for batch in batches]
            keys = chunk.select(key).take(
                np.repeat(range(len(chunk)), list(map(len, results)))
            )
            columns = [
                *keys.columns,
                *pa.concat_tables(results).combine_chunks().columns,
            ]
            yield from pa.table(columns, names=keyed_schema.names).to_batches()

    # Pack each batch into one row so that many are sent to Python at once. A grouped map would
    # open an Arrow stream per batch, which usually costs more than processing so few rows.
    rows_sql = "array_sort(collect_list(struct(*)), (a, b) -> a.slot - b.slot) AS rows"
    return (
        repartition_by_batch(df)
        .groupBy(*key)
        .agg(expr(rows_sql))
        .mapInArrow(collate_partition, keyed_schema)
    )


def _has_unique_keys(df: DataFrame) -> bool:
    try:
        require_unique(df, *_ROW_KEY)
    except ValueError:
        return False
    return True


def _repartition_by_step_range(
    df: DataFrame, slots_df: DataFrame, layout: Layout, n_tasks: int
) -> DataFrame:
    """Range-partition each split on step boundaries, then join token ids to their slots.

    Steps follow the read order, so a row's stored key determines its range. The token id side of
    the join therefore needs no position, and Spark reads it directly from the scan.
    """
    steps_per_task = f"split_rows DIV {n_tasks * layout.step_rows} + 1"
    is_boundary = f"rank_id = 0 AND slot = 0 AND batch_id % ({steps_per_task}) = 0"
    boundaries = slots_df.where(is_boundary).select(*_ROW_KEY).collect()
    ids_df, slots_df = (
        with_range_index(side, boundaries, _ROW_KEY, "_stretch").repartitionById(
            n_tasks, "_stretch"
        )
        for side in (_downcast_ids(df.select(*_ROW_KEY, "input_ids")), slots_df)
    )
    joined_df = ids_df.join(slots_df.hint("shuffle_hash"), ["_stretch", *_ROW_KEY])
    joined_df = joined_df.withColumn("input_ids", coalesce("input_ids", "_small_ids"))
    return joined_df.select(*(f"`{name}`" for name in df.columns), "_stretch")


def _downcast_ids(df: DataFrame) -> DataFrame:
    """Move ``input_ids`` to ``_small_ids``, at half the size, in rows where all fit in 16 bits."""
    fits_smallint = f"forall(input_ids, id -> id BETWEEN {-(2**15)} AND {2**15 - 1})"
    small_ids_sql = (
        f"IF({fits_smallint}, CAST(input_ids AS array<smallint>), NULL) AS _small_ids"
    )
    fallback_ids = expr("IF(_small_ids IS NULL, input_ids, NULL)")
    return df.selectExpr("*", small_ids_sql).withColumn("input_ids", fallback_ids)


def _get_batch_grouping_key(df: DataFrame) -> list[str]:
    """Return the batch key plus ``_stretch``, if present, so that grouping avoids a shuffle."""
    return [name for name in ("_stretch", *get_batch_key(df)) if name in df.columns]


def _with_slots(df: DataFrame, world_size: int, batch_size: int | str) -> DataFrame:
    return assign_ranks(df, world_size).selectExpr(
        "*",
        f"local_pos DIV {batch_size} AS batch_id",
        f"int(local_pos % {batch_size}) AS slot",
    )


def _explode_values(df: DataFrame, name: str, values: Iterable[int]) -> DataFrame:
    values_sql = ", ".join(map(str, values))
    return df.selectExpr(
        "*", f"explode(CAST(array({values_sql}) AS array<int>)) AS {name}"
    )
