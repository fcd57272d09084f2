import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from seqfeed.analysis.runs import lr_audit, restart_costs
from seqfeed.plans.continuation import continue_training
from seqfeed.queries.inputs import stored_rows, vocabulary
from seqfeed.sources.tables import read_table
from tests import odd_tables
from tests.odd_tables import VOCAB


def create_sequential_rows(spark, n_rows, last_offset_expr="id"):
    """Create training rows with consecutive token IDs.

    ``last_offset_expr`` is a SQL expression for the last row's starting token offset (modulo 10).
    """
    start_expr = f"4 + IF(id = {n_rows - 1}, {last_offset_expr}, id) % 10"
    return spark.range(n_rows).selectExpr(
        *("id AS sample_id", "'train' AS split", "0L AS shard", "int(id) AS shard_row"),
        f"sequence(int({start_expr}), int({start_expr}) + 39) AS input_ids",
    )


def test_continue_training_runs_no_steps_without_targets(spark, odd_dir, tmp_path):
    unlabeled_df = read_table(spark, odd_dir, "score_requests").filter(
        "array_max(labels) < 0"
    )
    assert (
        continue_training(
            unlabeled_df, odd_tables.model("ep5"), VOCAB, str(tmp_path)
        ).collect()
        == []
    )
