import shutil

import pyarrow.parquet as pq
import pytest
from seqfeed.queries import corpus
from seqfeed.queries.inputs import stored_rows
from tests.support import reference_batch_assignments

COLUMNS = ("split", "pos", "sample_id", "input_ids", "length")


def expected_rows(tables, *splits):
    rows = [
        row
        for split in splits
        for row in reference_batch_assignments(tables["shard_rows"], split)
    ]
    return [{column: row[column] for column in COLUMNS} for row in rows]


def test_shards_are_contiguous_and_near_target_size(spark, odd, odd_dir):
    exported_cells = [cell for cell in odd["cells"] if cell["input_ids"] is not None]
    cells = sorted((cell["sample_id"], cell["input_ids"]) for cell in exported_cells)
    row_bytes = [8 + 4 * len(ids) for _, ids in cells]
    target_bytes = -(-sum(row_bytes) // 16)
    shards = sorted(corpus.write_shards(spark, odd_dir).collect())
    start = 0
    for shard_index, shard in enumerate(shards):
        end = start + shard.n_samples
        assert shard[:3] == (shard_index, cells[start][0], cells[end - 1][0])
        assert (
            shard.n_bytes == sum(row_bytes[start:end]) <= target_bytes + max(row_bytes)
        )
        assert shard.n_bytes >= target_bytes - max(row_bytes) or shard is shards[-1]
        start = end
    assert start == len(cells)
