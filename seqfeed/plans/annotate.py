"""Run batch inference over a raw corpus and write per-cell scores or embeddings.

Output folders are versioned, and each version's marker records how its table was produced.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from seqfeed.functions.masking import Masking
from seqfeed.model.architecture import Model
from seqfeed.operators.masking import as_model_inputs, mask_samples
from seqfeed.operators.samples import validate_samples
from seqfeed.operators.scoring import (
    array_mean,
    spread,
    with_embeddings,
    with_predictions,
)
from seqfeed.sources.registry import ModelRegistry
from seqfeed.sources.versions import VersionedFolder, resolve_latest_path
from seqfeed.vocabulary import Vocabulary


def score_corpus(
    cells: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    version: int | None,
    output: str,
    mlm_probability: float = 0.15,
    seed: int = 42,
) -> DataFrame:
    """Mask each valid cell, then write its loss and the predictions at its target positions.

    Weights, settings and vocabulary all come from the registered model, by default the latest
    version. Rejected cells stay in the output, with a ``reject_reason`` and no scores.
    """
    registered = registry.load(model_name, version)
    validated_df = validate_samples(cells, registered.vocab).selectExpr(
        "sample_id",
        "reject_reason",
        "IF(reject_reason IS NULL, input_ids, NULL) AS input_ids",
    )
    masking = Masking(registered.vocab, mlm_probability, seed)
    inputs_df = as_model_inputs(
        mask_samples(spread(validated_df, "sample_id"), masking)
    )
    scores_df = with_predictions(inputs_df, registered.model).select(
        "sample_id",
        lit(registered.version).alias("model_version"),
        "reject_reason",
        expr("bigint(array_size(input_ids)) AS n_tokens"),
        expr("input_ids AS masked_ids"),
        "labels",
        expr("flatten(predictions.top_ids) AS predicted_ids"),
        (-array_mean("predictions.label_logprob")).alias("loss"),
    )
    metadata = {"model_name": model_name, "model_version": registered.version}
    metadata |= {"seed": seed, "mlm_probability": mlm_probability}
    with VersionedFolder(cells.sparkSession, output).publish(
        **metadata
    ) as output_version:
        scores_df.write.parquet(f"{output_version.path}/cells", compression="zstd")
    return read_annotations(cells.sparkSession, output)


def embed_corpus(
    cells: DataFrame, model: Model, vocab: Vocabulary, output: str
) -> DataFrame:
    """Write an embedding for each valid cell, and write rejected cells to the ``set_aside`` table.

    Columns other than ``input_ids`` and ``length``, such as the study, are passed through.
    """
    validated_df = validate_samples(cells, vocab).drop("length")
    valid_df = spread(
        validated_df.filter("reject_reason IS NULL").drop("reject_reason"), "sample_id"
    )
    tables = {
        "cells": with_embeddings(valid_df, model, vocab),
        "set_aside": validated_df.filter("reject_reason IS NOT NULL"),
    }
    with VersionedFolder(cells.sparkSession, output).publish() as output_version:
        for name, df in tables.items():
            df.drop("input_ids").write.parquet(
                f"{output_version.path}/{name}", compression="zstd"
            )
    return read_annotations(cells.sparkSession, output)


def read_annotations(
    spark: SparkSession, output: str, table: str = "cells"
) -> DataFrame:
    """Read a table from the latest version of the scores or embeddings in ``output``."""
    return spark.read.parquet(f"{resolve_latest_path(spark, output)}/{table}")
