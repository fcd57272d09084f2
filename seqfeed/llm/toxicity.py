"""Score documents for toxicity with averaged subword embeddings and a linear softmax."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from seqfeed.llm import arrays
from seqfeed.llm.arrays import Batches
from seqfeed.llm.corpus import hash_sample, repartition_if_small, select_document_texts
from seqfeed.llm.subword_model import SubwordBags, SubwordModel
from seqfeed.session import materialize, ship_package

_TRAINING_BATCH_BYTES = 1 << 20
_SCORING_CHUNK_BYTES = 1 << 22


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
) -> SubwordModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    The model is fitted on the driver, on a sample of at most ``max_rows`` untruncated texts and
    ``max_bytes`` bytes, with half of each limit allocated to each class. Sampling is hash-based, so
    the model does not depend on row order or partitioning.

    Null labels and labels of unknown documents are ignored, and a document with conflicting labels
    is treated as toxic. Without any labels, every text scores 0.5.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    doc_metadata = materialize(
        select_document_texts(docs)
        .selectExpr("doc_id", "xxhash64(doc_id) AS turn", "octet_length(text) AS size")
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
        )
    )
    sampled_rows = []
    for label in (0, 1):
        remaining_bytes = max_bytes // 2
        class_docs = doc_metadata.filter(col("toxic") == label)
        for row in hash_sample(class_docs, "doc_id", max_rows // 2).collect():
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                sampled_rows.append(row)
    sample = broadcast(
        docs.sparkSession.createDataFrame(sampled_rows, doc_metadata.schema)
    )
    train_table = (
        select_document_texts(docs)
        .join(sample, "doc_id")
        .toArrow()
        .sort_by("turn")
        .combine_chunks()
    )
    batches = arrays.chunk_batches(
        train_table.to_batches(), "text", _TRAINING_BATCH_BYTES
    )
    return SubwordModel.fit(
        [(SubwordBags(b["text"]), b["toxic"].to_numpy()) for b in batches]
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.7
) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` from 0 to 1, based only on its full text.

    ``predicted`` is 1 for a score at or above ``threshold``. A null or empty text has a zero mean
    embedding, so its score depends only on the model's biases. Rows with a null ``doc_id`` are
    dropped, duplicate rows count once, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    # Safe to broadcast: the model has a fixed number of buckets, regardless of its training data.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return (
        repartition_if_small(select_document_texts(docs))
        .mapInArrow(
            partial(_score, model=broadcast_model), "doc_id bigint, score double"
        )
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def _score(batches: Batches, model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunk_batches(batches, "text", _SCORING_CHUNK_BYTES):
        scores = model.value.probabilities(SubwordBags(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
