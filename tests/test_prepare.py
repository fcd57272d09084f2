import math

import pytest
from seqfeed.queries import feed
from seqfeed.settings import CorpusSettings
from seqfeed.sources.arrow_dataset import write_arrow_dataset
from seqfeed.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    is_valid,
    reference_masking,
    collect_rows,
    reference_shuffle,
)

SETTINGS = CorpusSettings(shard_bytes=9000)


def expected_splits(tables) -> dict[str, list[dict]]:
    valid_cells = {
        cell["sample_id"]: cell for cell in tables["cells"] if is_valid(cell)
    }
    shuffled_cells = [
        valid_cells[sample_id] for sample_id in reference_shuffle(valid_cells)
    ]
    n_test = math.ceil(len(shuffled_cells) / 10)
    return {"test": shuffled_cells[:n_test], "train": shuffled_cells[n_test:]}


def test_feed_size_estimate_matches_prepared_corpus(spark, odd, odd_dir):
    expected = []
    for split, cells in expected_splits(odd).items():
        lengths = [len(cell["input_ids"]) for cell in cells]
        batches = [lengths[start : start + 16] for start in range(0, len(lengths), 16)]
        expected.append(
            {
                "split": split,
                "n_samples": len(cells),
                "n_batches": len(batches),
                "real_tokens": sum(lengths),
                "pad_tokens": sum(len(batch) * max(batch) for batch in batches)
                - sum(lengths),
                "n_targets": sum(
                    label != -100
                    for cell in cells
                    for label in reference_masking(cell)[1]
                ),
            }
        )
    assert_same_rows(collect_rows(feed.feed_budget(spark, odd_dir)), expected)
