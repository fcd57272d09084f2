import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seqfeed.llm import arrays
from seqfeed.llm.__main__ import main
from seqfeed.llm.corpus import (
    hash_sample,
    repartition_if_small,
    deduplicate_by_key,
    read_table,
)
from tests.llm.support import words


def test_deduplicate_by_key_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, "c", 4),
        (2, "c", 5),
        (None, "d", 6),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, extra int")
    deduped_rows = sorted(deduplicate_by_key(df).collect())
    assert [row[:2] for row in deduped_rows] == [(1, "b"), (2, "c")]
    assert (
        sorted(deduplicate_by_key(df.sort(df.extra.desc()).coalesce(1)).collect())
        == deduped_rows
    )


def test_deduplicate_by_key_skips_shuffle_for_unique_keys(spark, data_dir, capsys):
    deduplicate_by_key(read_table(spark, data_dir, "documents")).explain()
    assert not re.search("Exchange|Aggregate", capsys.readouterr().out)


def test_repartitions_single_file_table_across_cores_only_if_small(
    spark, data_dir, monkeypatch
):
    df = read_table(spark, data_dir, "documents")
    n_partitions = (
        repartition_if_small(df).selectExpr("spark_partition_id()").distinct().count()
    )
    assert n_partitions == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("seqfeed.llm.corpus._ROW_GROUP_BYTES", 1000)
    assert repartition_if_small(df) is df


@pytest.mark.parametrize(("n_rows", "expected"), [(0, 0), (30, 30), (100_000, 50)])
def test_hash_sample_is_bounded_and_deterministic(spark, n_rows, expected):
    first, second = (
        hash_sample(spark.range(0, n_rows, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert len(first) == expected
    assert first == second


@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aé\x00"), min_size=1))
def test_split_words_handles_sliced_array(texts):
    flat_words, offsets = arrays.split_words(pa.array(texts, pa.string())[1:])
    assert arrays.to_list_array(flat_words, offsets).to_pylist() == [
        words(text) for text in texts[1:]
    ]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_aligned_batches_never_split_groups(keys, batch_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    aligned = [
        batch["key"].to_pylist()
        for batch in arrays.align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in aligned) == len(set(keys))


def test_cli_runs_query(spark, odd_text_dir, tmp_path):
    main(["quality_rules", odd_text_dir, f"{tmp_path}/judged"])
    n_docs = read_table(spark, odd_text_dir, "documents").count()
    assert spark.read.parquet(f"{tmp_path}/judged").count() == n_docs
