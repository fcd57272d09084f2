import random
import zlib

import pytest

from seqfeed.llm import queries, toxicity
from seqfeed.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_column,
    add_dirty_data,
    write_table,
)

# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["grumwazzle", "snorkflitch", "vexprattle"]
LABELS = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join(
        [
            generate_text(60, seed),
            *random.Random(seed).choices(insults, k=3),
            generate_text(40, -seed),
        ]
    )


TEXTS = {
    i: generate_toxic_text(i, INSULTS) if i % 5 == 0 else generate_text(100, i)
    for i in range(200)
}


def test_held_out_accuracy(spark, data_dir):
    scored = collect_by_id(queries.toxicity_scores(spark, data_dir))
    labels = read_column(data_dir, "labels", "toxic")
    assert scored.keys() == read_column(data_dir, "documents", "text").keys()
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    clean_predictions, toxic_predictions = (
        [
            scored[i]["predicted"]
            for i in labels
            if scored[i]["held_out"] and labels[i] == label
        ]
        for label in (0, 1)
    )
    assert sum(toxic_predictions) / len(toxic_predictions) >= 0.7
    assert sum(clean_predictions) / len(clean_predictions) <= 0.04


def test_detects_unseen_misspellings_anywhere_in_text(spark):
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in TEXTS], LABELS)
    model = fit_toxicity(create_documents_df(spark, TEXTS), labels)
    unseen_texts = {
        1: generate_toxic_text(901, ["GRUMWAZZZLE!", "snorkflich", "vexpratle"]),
        2: generate_text(20_000, 902) + " vexprattle" * 700,
        3: generate_text(100, 903),
        4: None,
        5: "",
    }
    scored = collect_by_id(
        score_toxicity(add_dirty_data(create_documents_df(spark, unseen_texts)), model)
    )
    assert {i: row["predicted"] for i, row in scored.items()} == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
        5: 0,
    }


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [{"doc_id": i, "text": text} for i, text in TEXTS.items()],
    )
    results = []
    for flip in (False, True):
        flipped_ids = {
            i for i in TEXTS if flip and zlib.crc32(str(i).encode()) % 3 == 1
        }
        rows = [
            {"doc_id": i, "toxic": int((i % 5 == 0) != (i in flipped_ids))}
            for i in TEXTS
        ]
        write_table(tmp_path, "labels", rows)
        results.append(collect_by_id(queries.toxicity_scores(spark, str(tmp_path))))
    assert results[0] == results[1]


@pytest.mark.parametrize(
    ("bounds", "n_rows"), [({"max_rows": 6}, 6), ({"max_bytes": 45}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, n_rows):
    monkeypatch.setattr(toxicity.SubwordModel, "fit", lambda batches: batches)
    docs = create_documents_df(spark, dict.fromkeys(range(20), "ten bytes."))
    ((_, labels),) = fit_toxicity(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), **bounds
    )
    assert (len(labels), sum(labels)) == (n_rows, n_rows // 2)


def test_edge_case_texts_have_valid_scores(spark, odd_text_dir):
    scored = queries.toxicity_scores(spark, odd_text_dir).collect()
    assert all(0 <= row.score <= 1 for row in scored)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 0), (1, 1), (2, None), (9, 0)], 2 / 3), ([(2, 0), (3, 1)], 0.5)],
)
def test_handles_dirty_labels_and_empty_input(spark, labels, score):
    docs = create_documents_df(spark, {1: "a", 2: None, 3: ""})
    model = fit_toxicity(add_dirty_data(docs), spark.createDataFrame(labels, LABELS))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([score] * 3)
    assert score_toxicity(docs.limit(0), model).collect() == []
