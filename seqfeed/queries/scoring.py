"""Queries that run inference with saved checkpoints on the test split or client requests."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from seqfeed.analysis import requests
from seqfeed.model.architecture import Model
from seqfeed.operators import scoring
from seqfeed.plans import annotate, infer
from seqfeed.queries.inputs import (
    read_valid_requests,
    standard_masking,
    stored_rows,
    vocabulary,
)
from seqfeed.session import work_folder
from seqfeed.settings import ModelSettings
from seqfeed.sources.registry import ModelRegistry
from seqfeed.sources.tables import read_table
from seqfeed.sources.weights import (
    load_full_checkpoint,
    load_full_checkpoints,
    load_sharded_checkpoint,
)
from seqfeed.vocabulary import Vocabulary, with_token_names

_MODEL_NAME = ModelSettings.registered_name


def infer_full_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the masked test split with both the latest checkpoint and its registered copy."""
    masking = standard_masking(spark, data_dir)
    return infer.infer_and_register(
        stored_rows(spark, data_dir, "test"),
        _load_checkpoint(spark, data_dir, masking.vocab),
        masking,
        read_table(spark, data_dir, "token_dictionary"),
        ModelRegistry(spark, work_folder(spark, "registry")),
        _MODEL_NAME,
    )


def infer_sharded_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the sharded checkpoint and score the masked test split with it."""
    masking = standard_masking(spark, data_dir)
    model = load_sharded_checkpoint(
        read_table(spark, data_dir, "sharded_weights"), masking.vocab
    )
    return infer.infer(stored_rows(spark, data_dir, "test"), model, masking)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every full checkpoint on the entire masked test split."""
    masking = standard_masking(spark, data_dir)
    models = load_full_checkpoints(
        read_table(spark, data_dir, "full_weights"), masking.vocab
    )
    metrics_df = infer.evaluate_model(
        stored_rows(spark, data_dir, "test"), models, masking
    )
    return metrics_df.drop("top5_accuracy")


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-5 gene predictions for every target position in each request."""
    vocab = vocabulary(spark, data_dir)
    model = _load_checkpoint(spark, data_dir, vocab)
    scored_df = scoring.score_samples(
        read_valid_requests(spark, data_dir, vocab), model, "request_id"
    )
    predictions_df = scored_df.selectExpr(
        "*", "posexplode(top_ids) AS (index, token_id)"
    )
    # Safe to broadcast: the dictionary size was validated when the vocabulary was loaded.
    dictionary_df = broadcast(read_table(spark, data_dir, "token_dictionary"))
    return with_token_names(predictions_df, dictionary_df, "token_id").selectExpr(
        "request_id",
        "token_pos",
        "index + 1 AS place",
        "token_id",
        "token",
        "top_logprobs[index] AS logprob",
        "label_id",
        "label_logprob",
    )


def score_all_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-1 prediction and its confidence for every position in each request."""
    vocab = vocabulary(spark, data_dir)
    model = _load_checkpoint(spark, data_dir, vocab)
    return scoring.score_all_positions(
        read_valid_requests(spark, data_dir, vocab), model, "request_id"
    )


def register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two checkpoints as model versions and predict masked tokens with their SQL UDFs."""
    vocab = vocabulary(spark, data_dir)
    registry = _create_registry(spark, data_dir, vocab)
    map_entries = []
    for version in (1, 2):
        registry.function(_MODEL_NAME, version)
        map_entries.append(
            f"{version}, {_MODEL_NAME}_v{version}(input_ids, attention_mask)"
        )
    return (
        scoring.spread(read_valid_requests(spark, data_dir, vocab), "request_id")
        .selectExpr("request_id", f"map({', '.join(map_entries)}) AS answers")
        .selectExpr("request_id", "explode(answers) AS (model_version, answer)")
        .selectExpr("request_id", "model_version", "answer.*")
    )


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all full and sharded checkpoints on the same requests for model selection."""
    vocab = vocabulary(spark, data_dir)
    requests_df = scoring.spread(
        read_valid_requests(spark, data_dir, vocab), "request_id"
    )
    full_models = load_full_checkpoints(
        read_table(spark, data_dir, "full_weights"), vocab
    )
    sharded_model = load_sharded_checkpoint(
        read_table(spark, data_dir, "sharded_weights"), vocab
    )
    named_models = ((f"full/{name}", model) for name, model in full_models)
    return scoring.measure_models(
        requests_df, chain(named_models, [("sharded/sharded", sharded_model)])
    ).selectExpr(
        "split(checkpoint_name, '/', 2)[0] AS kind",
        "split(checkpoint_name, '/', 2)[1] AS checkpoint_name",
        "* EXCEPT (checkpoint_name, n_samples, n_tokens)",
    )


def score_new_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register two checkpoints, then load one by name and version to score the raw corpus."""
    registry = _create_registry(spark, data_dir, vocabulary(spark, data_dir))
    cells_df = read_table(spark, data_dir, "cells")
    output_dir = work_folder(spark, "scores")
    return annotate.score_corpus(cells_df, registry, _MODEL_NAME, 2, output_dir)


def embed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write an embedding for each valid cell using the latest checkpoint."""
    vocab = vocabulary(spark, data_dir)
    cells_df = read_table(spark, data_dir, "cells")
    model = _load_checkpoint(spark, data_dir, vocab)
    return annotate.embed_corpus(
        cells_df, model, vocab, work_folder(spark, "embeddings")
    )


def sampled_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest checkpoint's loss and its sampling error from a random request sample."""
    vocab = vocabulary(spark, data_dir)
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests.estimate_loss_from_sample(
        requests_df, _load_checkpoint(spark, data_dir, vocab), vocab
    )


def _create_registry(
    spark: SparkSession, data_dir: str, vocab: Vocabulary
) -> ModelRegistry:
    """Create a registry with the checkpoints from epochs 5 and 10 as versions 1 and 2."""
    dictionary_df = read_table(spark, data_dir, "token_dictionary")
    registry = ModelRegistry(spark, work_folder(spark, "registry"))
    for name in ("ep5", "ep10"):
        registry.register(
            _MODEL_NAME,
            _load_checkpoint(spark, data_dir, vocab, name),
            dictionary_df,
            vocab,
        )
    return registry


def _load_checkpoint(
    spark: SparkSession, data_dir: str, vocab: Vocabulary, name: str = "ep10"
) -> Model:
    return load_full_checkpoint(
        read_table(spark, data_dir, "full_weights"), name, vocab
    )
