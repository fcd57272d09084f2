import pytest

import corpus_pipeline
from seqfeed.llm.corpus import read_table
from seqfeed.session import materialize_to_parquet
from tests.llm.support import (
    collect_by_id,
    generate_text,
    add_dirty_data,
    words,
    write_table,
)

ITEM = generate_text(30, 1)
PASSAGE = generate_text(60, 2)
TEXTS = {
    1: generate_text(2000, 3),
    2: "too short",
    3: None,
    4: generate_text(2000, 3).replace(" ", "  ") + " more",
    5: f"{generate_text(300, 4)}\n{PASSAGE}",
    6: f"{PASSAGE}\n{generate_text(300, 5)}",
    7: PASSAGE,
    8: f"{generate_text(100, 6)} {ITEM}",
}


@pytest.fixture
def folder(tmp_path):
    rows = [
        {"doc_id": i, "text": text, "n_chars": text and len(text)}
        for i, text in TEXTS.items()
    ]
    write_table(tmp_path, "documents", rows)
    write_table(tmp_path, "benchmark", [{"item_id": 0, "text": ITEM}])
    return str(tmp_path)


def test_each_stage_filters_previous_stage_output(spark, folder):
    docs = input_df = add_dirty_data(read_table(spark, folder, "documents"))
    expected_ids_by_stage = [
        {1, 4, 5, 6, 7, 8},
        {1, 5, 6, 7, 8},
        {1, 5, 6, 8},
        {1, 5, 6},
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = materialize_to_parquet(stage(spark, docs, folder), name)
        assert docs.dtypes == input_df.dtypes
        assert collect_by_id(docs).keys() == expected_ids
    expected_texts = {1: TEXTS[1], 5: TEXTS[5], 6: generate_text(300, 5)}
    assert {
        i: (row["text"], row["n_chars"]) for i, row in collect_by_id(docs).items()
    } == {i: (text, len(text)) for i, text in expected_texts.items()}


def test_pipeline_packs_retained_documents(spark, folder):
    sequences = corpus_pipeline.run_pipeline(spark, folder).collect()
    assert {row.doc_id for row in sequences} == {1, 5, 6}
    assert all(len(row.ids) == 4 * row.length for row in sequences)
    assert sum(row.length for row in sequences if row.doc_id == 1) > len(
        words(TEXTS[1])
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_dirty_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, folder, "documents")
    rows = stage(spark, add_dirty_data(docs), folder).collect()
    assert len(set(rows)) == len(rows)
    assert {1, 5, 6} <= {row.doc_id for row in rows} <= TEXTS.keys()
    assert stage(spark, docs.limit(0), folder).collect() == []
