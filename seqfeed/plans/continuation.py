"""Continue training from saved weights with full-batch steps over a table of masked rows."""

import pyarrow as pa
from pyspark.sql import DataFrame

from seqfeed.model.architecture import Model
from seqfeed.model.optimizer import Optimizer, TrainingState
from seqfeed.model.schedule import to_steps
from seqfeed.operators.gradients import loss_gradient
from seqfeed.operators.requests import get_distinct_valid_requests
from seqfeed.operators.scoring import spread
from seqfeed.session import materialize, task_count
from seqfeed.sources.versions import VersionedFolder
from seqfeed.sources.weights import CheckpointStore, write_model
from seqfeed.vocabulary import Vocabulary

_HISTORY_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "n_targets": pa.int64(),
        "loss": pa.float64(),
        "grad_norm": pa.float64(),
    }
)


def continue_training(
    requests: DataFrame,
    model: Model,
    vocab: Vocabulary,
    output: str,
    duration: str = "5ba",
    optimizer: Optimizer = Optimizer(),
) -> DataFrame:
    """Run full-batch steps at the peak learning rate for ``duration``, with fresh optimizer state.

    Returns each step's ``n_targets``, ``loss`` and ``grad_norm``, measured before its update.
    Each step is a full pass over the data, so each is checkpointed, and a rerun resumes from the
    latest checkpoint. The final model is written to ``<output>/model`` as checkpoint ``ba<steps>``.

    Intermediate state is kept in double precision. ReLU gradients are discontinuous, so rounding
    the weights after a step can change the third digit of the next gradient norm.
    """
    spark = requests.sparkSession
    total_steps = to_steps(duration, steps_per_epoch=1)
    store = CheckpointStore(spark, f"{output}/checkpoints")
    checkpoint = store.latest(vocab)
    state = (
        checkpoint.state if checkpoint else TrainingState.start(model.astype("float64"))
    )
    history = checkpoint.notes["history"] if checkpoint else []

    train_df = spread(get_distinct_valid_requests(requests, vocab), "request_id")
    train_df = materialize(train_df.sortWithinPartitions("request_id"))
    while state.step < total_steps:
        gradient = loss_gradient(train_df, state.model, task_count(spark))
        if not gradient.n_targets:
            break
        state = optimizer.update(state, gradient.values, optimizer.lr)
        metrics = (state.step, gradient.n_targets, gradient.loss, gradient.norm)
        history.append(dict(zip(_HISTORY_SCHEMA.names, metrics)))
        store.save(state, f"ba{state.step}", history=history)

    with VersionedFolder(spark, f"{output}/model").publish() as version:
        write_model(
            spark, state.model.astype("float32"), version.path, f"ba{state.step}"
        )
    return spark.createDataFrame(pa.Table.from_pylist(history, _HISTORY_SCHEMA))
