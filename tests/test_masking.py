import math
from collections import Counter

import numpy as np
import pytest
from seqfeed.queries import feed
from seqfeed.queries.inputs import stored_rows, vocabulary
from tests.odd_tables import VOCAB
from tests.support import (
    assert_binomial,
    assert_same_rows,
    reference_masking,
    collect_rows,
)


def test_masking_matches_reference(spark, odd, odd_dir):
    expected = [
        {
            "sample_id": row["sample_id"],
            "n_tokens": len(row["input_ids"]),
            **dict(zip(("masked_ids", "labels"), reference_masking(row))),
        }
        for row in odd["shard_rows"]
    ]
    assert_same_rows(collect_rows(feed.mask_samples(spark, odd_dir)), expected)


def test_separate_labelling_and_corruption_match_reference(spark, odd, odd_dir):
    expected = {row["sample_id"]: reference_masking(row) for row in odd["shard_rows"]}
    actual_labels = {
        row.sample_id: row.labels for row in feed.mlm_labels(spark, odd_dir).collect()
    }
    assert actual_labels == {
        sample_id: labels for sample_id, (_, labels) in expected.items()
    }
    assert sorted(feed.mlm_corrupt(spark, odd_dir).collect()) == sorted(
        (sample_id, index, label, masked_ids[index])
        for sample_id, (masked_ids, labels) in expected.items()
        for index, label in enumerate(labels)
        if label != -100
    )


def test_targets_follow_15_percent_and_80_10_10_rule(spark, data_dir):
    vocab = vocabulary(spark, data_dir)
    table = feed.mask_samples(spark, data_dir).toArrow()
    masked_ids, labels = (
        np.concatenate(table[name].to_numpy()) for name in ("masked_ids", "labels")
    )
    assert_binomial((labels != -100).sum(), len(labels), 0.15)
    masked_ids = masked_ids[labels != -100]
    labels = labels[labels != -100]
    assert_binomial((masked_ids == vocab.mask_id).sum(), len(labels), 0.8)
    assert_binomial((masked_ids == labels).sum(), len(labels), 0.1)
    replacements = masked_ids[(masked_ids != labels) & (masked_ids != vocab.mask_id)]
    assert_binomial((replacements < vocab.size / 2).sum(), len(replacements), 0.5)


def test_coverage_counts_masks_across_epochs(spark, odd, odd_dir):
    expected_histogram = Counter(dict.fromkeys(range(11), 0))
    for row in odd["shard_rows"]:
        if row["split"] == "train":
            labels_by_epoch = [reference_masking(row, epoch)[1] for epoch in range(10)]
            for token, *labels in zip(row["input_ids"], *labels_by_epoch):
                if token not in (VOCAB.pad_id, VOCAB.mask_id):
                    expected_histogram[10 - labels.count(-100)] += 1
    assert (
        dict(feed.mask_coverage_epochs(spark, odd_dir).collect()) == expected_histogram
    )


def test_masks_are_independent_across_epochs(spark, data_dir):
    histogram = dict(feed.mask_coverage_epochs(spark, data_dir).collect())
    for times_masked, count in histogram.items():
        probability = (
            math.comb(10, times_masked)
            * 0.15**times_masked
            * 0.85 ** (10 - times_masked)
        )
        assert_binomial(count, sum(histogram.values()), probability)
