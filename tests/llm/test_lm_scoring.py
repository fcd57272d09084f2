import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seqfeed.llm import queries
from seqfeed.llm.corpus import held_out, read_table
from seqfeed.llm.gru import END, Gru, class_bounds, windows
from seqfeed.llm.lm_scoring import LanguageModelSettings, score_documents
from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    create_documents_df,
    add_dirty_data,
)

N_TOKENS, WIDTH = 40, 5


@pytest.fixture
def model():
    """Return a small GRU with random double-precision weights."""
    base_model = Gru.initial(np.ones(N_TOKENS), WIDTH, 0)
    return base_model.with_flat(
        np.random.default_rng(0).normal(0, 0.7, base_model.flat().size)
    )


def generate_random_documents(*sizes: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    docs = [[*rng.integers(1, N_TOKENS, size), END] for size in sizes]
    return np.concatenate(docs).astype(np.uint16), np.cumsum([0, *map(len, docs)])


def reference_token_scores(model: Gru, document: np.ndarray) -> list[float]:
    def log_softmax(weights):
        logits = weights @ np.append(state, 1)
        return logits - np.logaddexp.reduce(logits)

    state, bounds, scores = np.zeros(WIDTH), class_bounds(N_TOKENS), []
    for previous, token in pairwise([END, *document]):
        gate_inputs = (
            model.input_weights @ model.embeddings[previous] + model.gate_biases[:, 0]
        )
        x_z, x_r, x_n = np.split(gate_inputs, 3)
        h_z, h_r, h_n = np.split(model.recurrent_weights @ state, 3)
        update = 1 / (1 + np.exp(-x_z - h_z))
        reset = 1 / (1 + np.exp(-x_r - h_r))
        state = update * state + (1 - update) * np.tanh(x_n + reset * h_n)
        class_id = np.searchsorted(bounds, token, "right") - 1
        class_slice = slice(bounds[class_id], bounds[class_id + 1])
        token_log_probs = log_softmax(model.token_weights[class_slice])
        class_log_probs = log_softmax(model.class_weights)
        scores.append(
            class_log_probs[class_id] + token_log_probs[token - class_slice.start]
        )
    return scores


@pytest.mark.parametrize(("lanes", "steps"), [(1, 500), (3, 4), (50, 7)])
def test_hidden_state_resets_only_at_document_boundaries(model, lanes, steps):
    ids, bounds = generate_random_documents(30, 0, 200, 1, 17)
    expected = [
        score
        for a, b in pairwise(bounds)
        for score in reference_token_scores(model, ids[a:b])
    ]
    assert model.log_probabilities(ids, bounds, lanes, steps) == pytest.approx(expected)


def test_large_logits_do_not_overflow(model):
    model.class_weights[:] *= 1000
    ids, bounds = generate_random_documents(20)
    assert model.log_probabilities(ids, bounds) == pytest.approx(
        reference_token_scores(model, ids)
    )


def test_backpropagation_matches_finite_differences(model):
    ids, bounds = generate_random_documents(3, 0, 5, 4)
    (window,) = windows(ids, bounds[[0, 3, 4]], steps=12)
    gradients, _ = model.gradients(window, np.zeros((WIDTH, 2)))

    def loss(delta):
        return (
            -model.with_flat(model.flat() + delta)
            .log_probabilities(ids, bounds, 2, 12)
            .mean()
        )

    expected = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(model.flat().size)
    ]
    assert gradients.flat() == pytest.approx(expected, abs=1e-7)


def test_counts_and_base_scores_match_reference_sql(spark, text_dir):
    scored = queries.language_model_scores(spark, text_dir)
    assert_matches_sql(scored, queries.UNIGRAM_SCORES_SQL, text_dir)


def test_words_outside_broadcast_list_are_counted_exactly(spark, odd_text_dir):
    # With a zero learning rate the GRU predicts from unigram counts alone, so both scores must agree.
    settings = LanguageModelSettings(vocabulary=20, listed_words=50, rate=0, stages=1)
    scored = score_documents(
        read_table(spark, odd_text_dir, "documents"), held_out(5), settings
    )
    assert_matches_sql(scored, queries.UNIGRAM_SCORES_SQL, odd_text_dir)
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5) for row in scored.collect()
    )


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = queries.language_model_scores(spark, data_dir).filter("held_out").collect()
    assert sum(row.score for row in rows) > 0.97 * sum(row.base_score for row in rows)
    assert sum(row.score > row.base_score for row in rows) > 0.8 * len(rows)


def test_averaged_replicas_learn_word_order(spark):
    rng = random.Random(0)
    cycle = list("abcdefgh") * 12
    texts = {i: " ".join(cycle[rng.randrange(8) :]) for i in range(400)}
    texts |= {-1: " ".join(cycle), -2: " ".join(reversed(cycle))}
    settings = LanguageModelSettings(stages=2, tokens_per_replica=1000)
    scored = collect_by_id(
        score_documents(create_documents_df(spark, texts), col("doc_id") < 0, settings)
    )
    assert scored[-1]["base_score"] == pytest.approx(scored[-2]["base_score"])
    assert scored[-2]["score"] < scored[-1]["base_score"] < 5 * scored[-1]["score"]


def test_handles_dirty_input_empty_training_set_and_empty_input(spark):
    docs = create_documents_df(spark, {1: "A b a", 2: None, 3: "a z"})
    settings = LanguageModelSettings(stages=1)
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    scored = score_documents(add_dirty_data(docs), col("doc_id") == 3, settings).sort(
        "doc_id"
    )
    assert list(map(tuple, scored.select(count_cols).collect())) == [
        (4, 4, 5),
        (1, 1, 5),
        (3, 2, 5),
    ]
    for row in score_documents(docs, lit(True), settings).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert -math.inf < row.score < 0
    assert score_documents(docs.limit(0), held_out(5), settings).collect() == []
