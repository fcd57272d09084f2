"""Job settings, in increasing precedence: defaults, a settings file, ``key=value`` overrides."""

import json
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any, get_args

from seqfeed.model.optimizer import Optimizer
from seqfeed.model.schedule import Clock, Schedule
from seqfeed.operators.batching import Layout
from seqfeed.sources.shards import SHARD_BYTES
from seqfeed.vocabulary import Vocabulary

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class Paths:
    """Input and output paths. Each job requires only a subset."""

    input: str | None = None
    output: str | None = None
    dictionary: str | None = None
    weights: str | None = None
    registry: str | None = None


@dataclass(frozen=True)
class CorpusSettings:
    """Train/test split and sharding settings for a corpus."""

    test_size: float = 0.1
    shard_bytes: int = SHARD_BYTES


@dataclass(frozen=True)
class FeedSettings:
    """Data loading and batching settings.

    ``train_batches`` and ``eval_batches`` limit the batches per epoch; -1 means no limit.
    ``even`` repeats leading rows so that all devices get the same row count, and ``drop_last``
    drops a device's last batch if it is incomplete.
    """

    world_size: int = 8
    train_batch_size: int = 16
    eval_batch_size: int = 16
    train_batches: int = -1
    eval_batches: int = -1
    microbatch_size: int = 16
    num_workers: int = 32
    even: bool = False
    drop_last: bool = False
    mlm_probability: float = 0.15
    batches_per_file: int = 4096

    def __post_init__(self) -> None:
        batch_sizes = (
            self.train_batch_size,
            self.eval_batch_size,
            self.microbatch_size,
        )
        if (
            min(*batch_sizes, self.world_size, self.num_workers, self.batches_per_file)
            < 1
        ):
            raise ValueError(
                f"Devices, workers and batch sizes must be positive: {self}"
            )

    def layout(self, split: str) -> Layout:
        batch_size = self.train_batch_size if split == "train" else self.eval_batch_size
        return Layout(self.world_size, batch_size)

    def max_rows(self, split: str) -> int | None:
        """Return the per-epoch limit on leading rows of the split, or ``None`` if unlimited."""
        max_batches = self.train_batches if split == "train" else self.eval_batches
        return None if max_batches < 0 else max_batches * self.layout(split).step_rows

    def steps(self, split: str, n_rows: int) -> int:
        """Return the number of steps per epoch for a split with ``n_rows`` rows."""
        layout = self.layout(split)
        max_rows = self.max_rows(split)
        n_rows = n_rows if max_rows is None else min(n_rows, max_rows)
        if self.drop_last:
            return -(-n_rows // layout.world_size) // layout.batch_size
        return layout.steps(n_rows)


@dataclass(frozen=True)
class ModelSettings:
    """Encoder hyperparameters, checkpoint selection and model registry settings.

    ``checkpoint_name`` is required only if the weights table contains multiple checkpoints.
    ``registered_version`` selects the model version for scoring and defaults to the latest.
    """

    width: int = 256
    layers: int = 6
    feed_forward: int = 512
    heads: int = 4
    init_deviation: float = 0.02
    dropout: float = 0.02
    checkpoint_name: str | None = None
    registered_name: str = "masked_genes"
    registered_version: int | None = None


@dataclass(frozen=True)
class CheckpointSettings:
    """Checkpoint interval, retention count (-1 keeps all), sharding and auto-resume settings."""

    interval: str = "5ep"
    keep: int = 1
    sharded: bool = False
    autoresume: bool = True


@dataclass(frozen=True)
class AveragingSettings:
    """Number of parallel replicas (one per core by default) and model averaging frequency."""

    replicas: int | None = None
    per_epoch: int = 1

    def __post_init__(self) -> None:
        if self.per_epoch < 1 or (self.replicas is not None and self.replicas < 1):
            raise ValueError(
                f"Replicas and averagings per epoch must be positive: {self}"
            )


@dataclass(frozen=True)
class StreamSettings:
    """File stream settings. Without an ``interval``, the job processes available data and stops."""

    files_per_trigger: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level job settings.

    If ``pause_at`` is set, training stops at the first averaging round at or after that point.
    """

    seed: int = 42
    run_id: int = 0
    max_duration: str = "10ep"
    eval_interval: str | None = "5ep"
    pause_at: str | None = None
    paths: Paths = Paths()
    corpus: CorpusSettings = CorpusSettings()
    feed: FeedSettings = FeedSettings()
    model: ModelSettings = ModelSettings()
    optimizer: Optimizer = Optimizer()
    scheduler: Schedule = Schedule()
    averaging: AveragingSettings = AveragingSettings()
    checkpoints: CheckpointSettings = CheckpointSettings()
    stream: StreamSettings = StreamSettings()

    def __post_init__(self) -> None:
        clock = Clock.of(self.max_duration, per_epoch=1)
        for duration in (self.eval_interval, self.pause_at, self.checkpoints.interval):
            if duration is not None:
                clock.steps(
                    duration
                )  # Fail fast on an invalid duration, not hours into a run.

    def draws(
        self, vocab: Vocabulary, split_sizes: Mapping[str, int]
    ) -> dict[str, Any]:
        """Return the parameters that determine an epoch's row sampling and masking."""
        return {
            "seed": self.seed,
            "mlm_probability": self.feed.mlm_probability,
            "dictionary": asdict(vocab),
            **{f"{split}_rows": n_rows for split, n_rows in split_sizes.items()},
        }


def validate_resume_settings(
    saved: Mapping[str, Any], current: Mapping[str, Any]
) -> None:
    """Raise ``ValueError`` if any setting saved by the original job differs on resume."""
    for name, saved_value in saved.items():
        if current.get(name) != saved_value:
            raise ValueError(
                f"Cannot resume: {name} was {saved_value}, not {current.get(name)}"
            )


# Preset for a 12-device run with evaluation disabled and one checkpoint shard per device.
SHARDED_TRIAL = Settings(
    eval_interval=None,
    feed=FeedSettings(world_size=12, train_batch_size=12),
    optimizer=Optimizer(name="adamw", lr=3e-5, weight_decay=3e-6),
    scheduler=Schedule(t_warmup="0ba", alpha_f=0.0),
    checkpoints=CheckpointSettings(keep=-1, sharded=True),
)


def load_settings(
    path: str | None = None,
    overrides: Iterable[str] = (),
    defaults: Settings = Settings(),
) -> Settings:
    """Read a TOML, JSON or YAML file and apply overrides such as ``optimizer.lr=1e-3``.

    Unknown keys and values of the wrong type raise ``ValueError``.
    """
    merged = _read_file(Path(path)) if path else {}
    for override in overrides:
        key, separator, value = override.partition("=")
        if not separator:
            raise ValueError(f"An override must look like key=value, not {override!r}")
        *sections, name = key.split(".")
        section = merged
        for part in sections:
            section = section.setdefault(part, {})
        section[name] = value
    return _apply_overrides(defaults, merged, "")


def _read_file(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix in (".yaml", ".yml"):
        if yaml is None:
            raise ValueError("YAML settings need PyYAML; TOML and JSON work without it")
        return yaml.safe_load(text) or {}
    return json.loads(text) if path.suffix == ".json" else tomllib.loads(text)


def _apply_overrides(section: Any, overrides: Any, prefix: str) -> Any:
    if not isinstance(overrides, Mapping):
        raise ValueError(f"{prefix.rstrip('.')} is a section, not a single setting")
    field_types = {field.name: field.type for field in fields(section)}
    values = {}
    for name, value in overrides.items():
        if name not in field_types:
            raise ValueError(f"Unknown setting {prefix}{name}")
        if is_dataclass(field_types[name]):
            values[name] = _apply_overrides(
                getattr(section, name), value, f"{prefix}{name}."
            )
        else:
            values[name] = _coerce_value(value, field_types[name], f"{prefix}{name}")
    return replace(section, **values)


def _coerce_value(value: Any, declared_type: Any, name: str) -> Any:
    base_type, *optional = get_args(declared_type) or (declared_type,)
    text = str(value)
    if optional and text.lower() in ("none", "null"):
        return None
    try:
        return (
            {"true": True, "false": False}[text.lower()]
            if base_type is bool
            else base_type(text)
        )
    except (KeyError, ValueError):
        raise ValueError(
            f"{name} must be of type {base_type.__name__}, not {value!r}"
        ) from None
