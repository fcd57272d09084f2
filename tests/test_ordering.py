import math
from functools import partial

import numpy as np
import pytest

from seqfeed.operators.ordering import shuffle_key, shuffle_samples, train_test_split
from seqfeed.plans.prepare import prepare_cells
from seqfeed.queries import corpus
from tests.odd_tables import VOCAB
from tests.support import assert_same_rows, collect_rows, reference_shuffle


def samples(spark, count, n_partitions=2):
    return spark.range(count, numPartitions=n_partitions).toDF("sample_id")


def test_shuffle_sorts_by_hash(spark, odd, odd_dir):
    shuffled_ids = reference_shuffle(cell["sample_id"] for cell in odd["cells"])
    expected = [
        {"sample_id": sample_id, "pos": pos}
        for pos, sample_id in enumerate(shuffled_ids)
    ]
    assert_same_rows(collect_rows(corpus.shuffle_samples(spark, odd_dir)), expected)


def test_shuffle_order_is_stable_across_versions(spark):
    assert (
        samples(spark, 1).selectExpr(shuffle_key(42)).first()[0] == 9139658312196803461
    )
    rows = shuffle_samples(samples(spark, 11)).sort("pos").collect()
    assert [row.sample_id for row in rows] == [8, 5, 10, 2, 9, 7, 6, 3, 1, 4, 0]


def test_split_assigns_first_tenth_of_shuffled_rows_to_test(spark, odd, odd_dir):
    shuffled_ids = reference_shuffle(cell["sample_id"] for cell in odd["cells"])
    n_test = math.ceil(len(shuffled_ids) / 10)
    expected = [
        {"sample_id": sample_id, "split": split, "pos": pos}
        for split, ids in (
            ("test", shuffled_ids[:n_test]),
            ("train", shuffled_ids[n_test:]),
        )
        for pos, sample_id in enumerate(ids)
    ]
    assert_same_rows(collect_rows(corpus.train_test_split(spark, odd_dir)), expected)


@pytest.mark.parametrize(
    ("count", "share", "n_test"),
    [(0, 0.1, 0), (1, 0.1, 1), (30, 0.1, 3), (100, 0.07, 7)],
)
def test_split_sizes_are_exact(spark, count, share, n_test):
    splits = [
        row.split for row in train_test_split(samples(spark, count), share).collect()
    ]
    assert (splits.count("test"), splits.count("train")) == (n_test, count - n_test)


def test_order_depends_only_on_seed(spark, monkeypatch):
    def get_train_order(n_partitions, seed, cluster_tasks=3):
        monkeypatch.setattr(
            "seqfeed.operators.ordering.task_count", lambda _: cluster_tasks
        )
        split_df = train_test_split(samples(spark, 2000, n_partitions), seed=seed)
        return [
            row.sample_id
            for row in split_df.filter("split = 'train'").orderBy("pos").collect()
        ]

    baseline = get_train_order(1, 42)
    assert (
        baseline
        == get_train_order(7, 42, cluster_tasks=20_000)
        != get_train_order(7, 43)
    )
    assert abs(np.corrcoef(baseline, range(len(baseline)))[0, 1]) < 5 / math.sqrt(
        len(baseline)
    )


@pytest.mark.parametrize("share", [0, 1, -0.1, math.nan])
def test_split_fraction_outside_open_unit_interval_raises(spark, share):
    with pytest.raises(ValueError, match="strictly between"):
        train_test_split(samples(spark, 5), share)


@pytest.mark.parametrize("key", ["nullif(id, 3)", "least(id, 3)"])
def test_null_or_duplicate_sample_id_raises(spark, tmp_path, key):
    cells_df = spark.range(5).selectExpr(f"{key} AS sample_id", "array(5) AS input_ids")
    prepare = partial(prepare_cells, output=str(tmp_path), vocab=VOCAB)
    for job in (shuffle_samples, train_test_split, prepare):
        with pytest.raises(ValueError, match="null or repeated"):
            job(cells_df)
