"""Run a job: ``seqfeed COMMAND [SETTINGS_FILE] [key=value ...]``. Overrides take precedence."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seqfeed.analysis.predictions import filter_by_scorer
from seqfeed.functions.masking import Masking
from seqfeed.model.architecture import Model
from seqfeed.operators.samples import filter_unusable_samples
from seqfeed.plans import (
    annotate,
    continuation,
    feed,
    history,
    infer,
    prepare,
    pretrain,
)
from seqfeed.queries.catalog import catalog
from seqfeed.session import job_session
from seqfeed.settings import SHARDED_TRIAL, Settings, load_settings
from seqfeed.sources import shards, weights
from seqfeed.sources.registry import ModelRegistry
from seqfeed.sources.tables import read_with_schema, read_dictionary
from seqfeed.sources.versions import resolve_latest_path
from seqfeed.streaming import monitors, samples
from seqfeed.streaming.files import read_stream
from seqfeed.vocabulary import Vocabulary

_log = logging.getLogger(__name__)


@dataclass
class _JobContext:
    """A job's Spark session and settings, with accessors for the configured inputs."""

    spark: SparkSession
    settings: Settings

    def path(self, name: str) -> str:
        path = getattr(self.settings.paths, name)
        if path is None:
            raise SystemExit(f"This command needs the setting paths.{name}")
        return path

    @cached_property
    def dictionary(self) -> DataFrame:
        return read_dictionary(self.spark, self.path("dictionary"))

    @cached_property
    def vocab(self) -> Vocabulary:
        return Vocabulary.of(self.dictionary)

    def masking(self) -> Masking:
        return Masking(
            self.vocab, self.settings.feed.mlm_probability, self.settings.seed
        )

    def stored_rows(self, split: str | None = None) -> DataFrame:
        return shards.read_stored_rows(self.spark, self.path("input"), split)

    def weights(self, table: str) -> DataFrame:
        return read_with_schema(
            self.spark, table, resolve_latest_path(self.spark, self.path("weights"))
        )

    def full_checkpoint(self) -> Model:
        model_settings = self.settings.model
        weights_df = self.weights("full_weights")
        return weights.load_full_checkpoint(
            weights_df, model_settings.checkpoint_name, self.vocab, model_settings.heads
        )

    def save_scores(self, scores: DataFrame) -> None:
        """Write the test split's scores and its unusable rows to separate output directories."""
        output = self.path("output")
        scores.write.parquet(f"{output}/scores", compression="zstd")
        filter_unusable_samples(self.stored_rows("test"), self.vocab).write.parquet(
            f"{output}/set_aside"
        )

    def arrivals(self, table: str) -> DataFrame:
        files_per_trigger = self.settings.stream.files_per_trigger
        return read_stream(self.spark, table, self.path("input"), files_per_trigger)

    def run_stream(self, start: Callable[..., StreamingQuery], *inputs) -> None:
        start(
            *inputs, self.path("output"), self.settings.stream.interval
        ).awaitTermination()


def _prepare(job: _JobContext) -> None:
    """Convert an Arrow dataset directory into shuffled train and test shards."""
    source = job.path("input")
    output = job.path("output")
    settings = job.settings
    prepare.prepare_corpus(
        job.spark, source, output, job.vocab, settings.seed, settings.corpus
    )


def _feed(job: _JobContext) -> None:
    """Write masked, padded batches per epoch and device, resuming from the saved position."""
    feed.run_feed(job.stored_rows(), job.vocab, job.path("output"), job.settings)


def _pretrain(job: _JobContext) -> None:
    """Pretrain the encoder, or resume from the latest checkpoint in the output directory."""
    loss_curve = pretrain.pretrain(
        job.stored_rows(), job.vocab, job.path("output"), job.settings
    )
    loss_curve.orderBy("epoch").show()


def _pretrain_sharded(job: _JobContext) -> None:
    """Pretrain on 12 devices without evaluation, saving one checkpoint shard per device."""
    _pretrain(job)


def _continue_training(job: _JobContext) -> None:
    """Run full-batch optimizer steps on a table of masked rows, starting from saved weights."""
    requests = read_with_schema(job.spark, "score_requests", job.path("input"))
    settings = job.settings
    continuation.continue_training(
        requests,
        job.full_checkpoint(),
        job.vocab,
        job.path("output"),
        settings.max_duration,
        settings.optimizer,
    ).show()


def _infer(job: _JobContext) -> None:
    """Score the masked test split with a full checkpoint, register the model, and score again."""
    registry = ModelRegistry(job.spark, job.path("registry"))
    test_df = job.stored_rows("test")
    model_name = job.settings.model.registered_name
    job.save_scores(
        infer.infer_and_register(
            test_df,
            job.full_checkpoint(),
            job.masking(),
            job.dictionary,
            registry,
            model_name,
        )
    )


def _infer_sharded(job: _JobContext) -> None:
    """Score the masked test split with a sharded checkpoint."""
    weights_df = job.weights("sharded_weights")
    model = weights.load_sharded_checkpoint(
        weights_df, job.vocab, job.settings.model.heads
    )
    job.save_scores(infer.infer(job.stored_rows("test"), model, job.masking()))


def _evaluate(job: _JobContext) -> None:
    """Evaluate every saved full checkpoint on the masked test split."""
    weights_df = weights.read_full_checkpoints(job.spark, job.path("weights"))
    models = weights.load_full_checkpoints(
        weights_df, job.vocab, job.settings.model.heads
    )
    job.save_scores(
        infer.evaluate_model(job.stored_rows("test"), models, job.masking())
    )


def _score(job: _JobContext) -> None:
    """Mask and score an entire raw corpus with a registered model."""
    cells = read_with_schema(job.spark, "cells", job.path("input"))
    settings = job.settings
    annotate.score_corpus(
        cells,
        ModelRegistry(job.spark, job.path("registry")),
        settings.model.registered_name,
        settings.model.registered_version,
        job.path("output"),
        settings.feed.mlm_probability,
        settings.seed,
    )


def _embed(job: _JobContext) -> None:
    """Compute an embedding for every valid cell in a raw corpus, using a full checkpoint."""
    cells = read_with_schema(job.spark, "cells", job.path("input"))
    annotate.embed_corpus(cells, job.full_checkpoint(), job.vocab, job.path("output"))


def _merge_log(job: _JobContext) -> None:
    """Upsert a batch of monitor records into the stored run history."""
    history.merge_run_log(
        read_with_schema(job.spark, "run_log", job.path("input")), job.path("output")
    )


def _stream_shards(job: _JobContext) -> None:
    """Mask train shards as they arrive."""
    job.run_stream(samples.stream_shards, job.arrivals("shard_rows"), job.masking())


def _stream_requests(job: _JobContext) -> None:
    """Deduplicate and score masked requests as they arrive."""
    requests = job.arrivals("score_requests")
    job.run_stream(
        samples.stream_score_requests, requests, job.full_checkpoint(), job.vocab
    )


def _stream_cells(job: _JobContext) -> None:
    """Route incoming cells to an accepted or a quarantine table, with counts per study."""
    job.run_stream(samples.stream_validate_cells, job.arrivals("cells"), job.vocab)


def _stream_progress(job: _JobContext) -> None:
    """Maintain a status table of training runs."""
    job.run_stream(monitors.stream_run_progress, job.arrivals("run_log"))


def _stream_throughput(job: _JobContext) -> None:
    """Track each run's throughput and loss over sliding ten-minute windows."""
    job.run_stream(monitors.stream_throughput_windows, job.arrivals("run_log"))


def _stream_metrics(job: _JobContext) -> None:
    """Track each scoring run's daily loss and accuracy."""
    job.run_stream(monitors.stream_eval_metrics, job.arrivals("scored_tokens"))


def _stream_alerts(job: _JobContext) -> None:
    """Emit an alert for each prediction mismatch between a model and its registered copy."""
    logs = (
        filter_by_scorer(job.arrivals("scored_tokens"), scorer)
        for scorer in ("direct", "registered")
    )
    job.run_stream(monitors.stream_compare_predictions, *logs)


_COMMANDS: dict[str, Callable[[_JobContext], None]] = {
    "prepare": _prepare,
    "feed": _feed,
    "pretrain": _pretrain,
    "pretrain-sharded": _pretrain_sharded,
    "continue": _continue_training,
    "infer": _infer,
    "infer-sharded": _infer_sharded,
    "evaluate": _evaluate,
    "score": _score,
    "embed": _embed,
    "merge-log": _merge_log,
    "stream-shards": _stream_shards,
    "stream-requests": _stream_requests,
    "stream-cells": _stream_cells,
    "stream-progress": _stream_progress,
    "stream-throughput": _stream_throughput,
    "stream-metrics": _stream_metrics,
    "stream-alerts": _stream_alerts,
}
_DEFAULTS = {
    "pretrain-sharded": SHARDED_TRIAL,
    "continue": Settings(max_duration="5ba"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    overrides = list(args.settings)
    settings_file = overrides.pop(0) if overrides and "=" not in overrides[0] else None
    defaults = _DEFAULTS.get(args.command, Settings())
    try:
        settings = load_settings(settings_file, overrides, defaults)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seqfeed").setLevel(logging.INFO)
    _log.info("%s with %s", args.command, settings)
    job = _JobContext(job_session(), settings)
    if args.command != "query":
        _COMMANDS[args.command](job)
        return
    result = catalog()[args.name](job.spark, job.path("input"))
    if settings.paths.output:
        result.write.parquet(settings.paths.output, compression="zstd")
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seqfeed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    job_parsers = [
        subparsers.add_parser(name, help=fn.__doc__) for name, fn in _COMMANDS.items()
    ]
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a folder of tables.",
        epilog="\n".join(f"{name}: {fn.__doc__}" for name, fn in catalog().items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=catalog(), metavar="NAME")
    for subparser in (*job_parsers, query_parser):
        subparser.add_argument(
            "settings", nargs="*", help="a settings file, then key=value pairs"
        )
    return parser
