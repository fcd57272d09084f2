"""Small synthetic test tables with a high proportion of edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqfeed.model.architecture import Architecture, Model
from seqfeed.sources.tables import SCHEMAS
from seqfeed.vocabulary import Vocabulary

VOCAB = Vocabulary(size=150, pad_id=7, mask_id=66)
ARCHITECTURE = Architecture(VOCAB.size, width=8, layers=2, feed_forward=12)
CHECKPOINT_SEEDS = {"ep5": 5, "ep10": 10, "sharded": 8}

_START = datetime(2024, 3, 1, 23, 55, tzinfo=UTC)
_NOT_FINITE = (None, math.nan, math.inf, -math.inf)
_LONG_RUN_ID = 2**40

_EDGE_CASE_INPUT_IDS = [
    [],
    [5],
    [VOCAB.pad_id, VOCAB.mask_id],
    [3, VOCAB.pad_id, 3, VOCAB.mask_id, 9],
    [1, -1, 2],
    [1, VOCAB.size, 2],
    [-100] * 40,
    [i % 100 for i in range(2048)],
    [i % 100 for i in range(2049)],
    [4, 5, 6] * 20,
    [4, 5, 6] * 20,
]


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(0)
    shard_rows = _build_shard_rows(rng)
    runs = _build_train_runs(rng)
    run_log = _build_run_log(rng, [run["run_id"] for run in runs[:-3]] + [-5])
    return {
        "token_dictionary": _build_dictionary(),
        "cells": _build_cells(rng),
        "shard_rows": shard_rows,
        "score_requests": _with_duplicates(rng, _build_requests(rng)),
        "scored_tokens": _with_duplicates(rng, _build_predictions(rng, shard_rows)),
        "train_runs": runs,
        "run_log": _with_duplicates(rng, run_log),
        "device_metrics": _with_duplicates(rng, _build_device_metrics(rng, run_log)),
        "checkpoint_files": _build_checkpoint_files(rng, runs),
        "full_weights": _build_full_weights(),
        "sharded_weights": _build_sharded_weights(),
    }


def write(table: str, rows: list[dict], path: Path) -> None:
    """Write rows in shuffled order to a single Parquet file with the table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(random.Random(1).sample(rows, len(rows)), schema), path
    )


def model(checkpoint_name: str) -> Model:
    rng = np.random.default_rng(CHECKPOINT_SEEDS[checkpoint_name])
    return Model(
        ARCHITECTURE, rng.normal(0, 0.5, ARCHITECTURE.n_values).astype(np.float32)
    )


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 30


def _random_gene_ids(rng):
    return [
        rng.randrange(VOCAB.size - 10) for _ in range(rng.choice([1, 3, 10, 25, 60]))
    ]


def _maybe_non_finite(rng, value):
    return rng.choice(_NOT_FINITE) if rng.random() < 0.2 else value


def _build_dictionary():
    tokens = {
        VOCAB.pad_id: "<pad>",
        VOCAB.mask_id: "<mask>",
        0: "<PAD>",
        1: "<mask> ",
        2: "gène",
    }
    return [{"token": tokens.get(i, f"G{i}"), "token_id": i} for i in range(VOCAB.size)]


def _build_cells(rng):
    sequences = [None, [1, None, VOCAB.size], [None], *_EDGE_CASE_INPUT_IDS] * 3
    sequences += [_random_gene_ids(rng) for _ in range(300)]
    cells = [
        {
            "sample_id": (index - 20) * 1000 if index % 2 else 2**61 + index,
            "input_ids": ids,
            "length": rng.choice([len(ids or [])] * 8 + [None, -1, 2]),
            "study_id": rng.choice([None, 1, 1, 1, 2**40, 3]),
        }
        for index, ids in enumerate(sequences)
    ]
    return [*cells, {"sample_id": 1, "input_ids": None, "length": None, "study_id": 99}]


def _build_shard_rows(rng):
    train = _EDGE_CASE_INPUT_IDS + [_random_gene_ids(rng) for _ in range(378)]
    test = _EDGE_CASE_INPUT_IDS + [_random_gene_ids(rng) for _ in range(30)]
    rows = []
    for split, sequences in (("train", train), ("test", test)):
        row_offsets = rng.sample(range(20_000), len(sequences))
        for ids, shard_row in zip(sequences, row_offsets):
            rows.append(
                {
                    "sample_id": 2**33 + 7 * len(rows),
                    "split": split,
                    "shard": rng.choice([0, 0, 0, 2, 3, 5000, 2**31]),
                    "shard_row": shard_row,
                    "input_ids": ids,
                    "length": len(ids) + (rng.random() < 0.1),
                }
            )
    return rows


def _build_requests(rng):
    pad, mask = VOCAB.pad_id, VOCAB.mask_id
    payloads = [
        ([4, mask, 9, mask, 5], [0, 1, 0, 1, 1], [-100, 3, -100, mask, 5]),
        ([pad, 4, mask], [1, 1, 0], [pad, -100, -100]),
        ([4, 5], [1, 1], [-100, -100]),
        ([mask] * 2048, [1] * 3 + [0] * 2044 + [1], [-100] * 2047 + [8]),
        ([4] * 2049, [1] * 2049, [4] * 2049),
        (None, [1], [4]),
        ([4], None, [4]),
        ([4], [1], None),
        ([], [], []),
        ([4, None], [1, 1], [4, 4]),
        ([4, 5], [1, None], [4, -100]),
        ([4, 5], [1, 1], [4, None]),
        ([4, 5], [1], [4, 5]),
        ([4, 5], [1, 1], [4]),
        ([4, 5], [0, 0], [-100, -100]),
        ([4, 5], [1, 2], [4, -100]),
        ([4, 5], [1, -1], [4, -100]),
        ([4, 5], [1, 0], [4, 5]),
        ([4, 5], [1, 1], [4, -1]),
        ([4, 5], [1, 1], [4, VOCAB.size]),
        ([4, VOCAB.size], [1, 0], [4, -100]),
        ([-1, 4], [1, 1], [4, -100]),
    ]
    for _ in range(70):
        genes, n_pad = _random_gene_ids(rng), rng.randrange(4)
        labels = [gene if rng.random() < 0.3 else -100 for gene in genes]
        masked_ids = [
            gene if label < 0 else rng.choice([mask, mask, gene, 11])
            for gene, label in zip(genes, labels)
        ]
        payloads.append(
            (
                masked_ids + [pad] * n_pad,
                [1] * len(genes) + [0] * n_pad,
                labels + [-100] * n_pad,
            )
        )
    return [
        {
            "request_id": 2**35 + 3 * index,
            "sent_at": _START
            + timedelta(hours=rng.randrange(60), days=9 * (index == 2)),
            **dict(zip(("input_ids", "attention_mask", "labels"), payload)),
        }
        for index, payload in enumerate(payloads)
    ]


def _build_predictions(rng, shard_rows):
    samples = [
        (row["sample_id"], len(row["input_ids"])) for row in shard_rows[-41:]
    ] + [(1, 5)]
    rows = []
    for sample_id, length in samples:
        for token_pos in {
            -1,
            0,
            length - 1,
            length,
            *(rng.randint(0, length) for _ in range(6)),
        }:
            label = rng.randrange(8)
            top_ids = rng.sample(range(8), 5)
            logprob = -rng.uniform(0, 9)
            for scorer in rng.sample(["direct", "registered", "previous", "Direct"], 3):
                edge_case_top_ids = [None, [], [None, label], top_ids[::-1]]
                top_logprob = _maybe_non_finite(
                    rng, rng.choice([0.0, math.log(rng.random())])
                )
                rows.append(
                    {
                        "sample_id": sample_id,
                        "token_pos": token_pos,
                        "scorer": scorer,
                        "label_id": rng.choice([label] * 10 + [None, 999]),
                        "top_ids": rng.choice([top_ids] * 10 + edge_case_top_ids),
                        "top_logprobs": rng.choice(
                            [[top_logprob, -9.0]] * 8 + [None, []]
                        ),
                        "label_logprob": _maybe_non_finite(
                            rng, logprob - rng.choice([0, 0, 5e-5, 0.5])
                        ),
                        "scored_at": _START + timedelta(minutes=rng.randrange(3000)),
                    }
                )
    return [*rows, {**rows[0], "scorer": "broken", "label_logprob": None}]


def _build_train_runs(rng):
    durations = ["10ep", "40ba", "007ep"] * 4 + [
        None,
        "",
        "10EP",
        " 5ep",
        "5ep\n",
        "٣ep",
        "0ba",
    ]
    warmups = ["0.06dur", "0.29dur", ".5dur", "1ep", "5ba", "0ba"] * 2
    warmups += [None, "6%", "900ba", "1dur"]
    schedulers = [
        "constant_with_warmup",
        "cosine_with_warmup",
        "linear_decay_with_warmup",
    ] * 3
    runs = [
        {
            "run_id": _LONG_RUN_ID + index,
            "started_at": _START,
            "run_name": "trial",
            "world_size": rng.choice([None, 0, -1, 1, 2, 2, 3, 3]),
            "train_batch_size": rng.choice([None, 12, 16, 16]),
            "batches_per_epoch": rng.choice([None, 10, 10, 4]),
            "max_duration": rng.choice([*durations, "9" * 30 + "ba"]),
            "scheduler": rng.choice([*schedulers, "linear", "Linear", "linear ", None]),
            "t_warmup": rng.choice(warmups),
            "alpha_f": rng.choice([None, 0.0, 0.02, 0.1]),
            "base_lr": rng.choice([None, math.nan, *[5e-4] * 8]),
            "checkpoints_to_keep": rng.choice([None, -1, -3, 0, 1, 2]),
        }
        for index in range(120)
    ]
    runs[0].update(world_size=2, train_batch_size=16, scheduler="linear", base_lr=5e-4)
    return runs


def _build_run_log(rng, run_ids):
    records = []
    for run_id in run_ids:
        for attempt in rng.choice([[0], [0, 1], [1, 2, 5000]]):
            first_step = rng.randrange(10)
            step_range = range(first_step, first_step + rng.randint(1, 45))
            steps = [step for step in step_range if rng.random() < 0.9]
            if run_id == _LONG_RUN_ID and not records:
                steps = [*range(4200), *range(30_000, 30_600), 2**25]
            logged_at = _START + timedelta(seconds=rng.randrange(600))
            elapsed = 0.0
            for step in steps:
                seconds = rng.choice([0, 0.25, 1, 1.5, 7, 100])
                logged_at += timedelta(seconds=seconds)
                elapsed += seconds * rng.choice([1, 1, rng.random(), -1])
                records.append(
                    {
                        "run_id": run_id,
                        "attempt": attempt,
                        "step": step,
                        "epoch": step // 5,
                        "logged_at": logged_at,
                        "elapsed_s": elapsed,
                        "n_samples": rng.randrange(129),
                        "n_tokens": rng.choice([0, -1, *rng.sample(range(5000), 6)]),
                        "loss": _maybe_non_finite(rng, rng.uniform(1, 9)),
                        "lr": _maybe_non_finite(rng, rng.choice([0.0, 5e-4])),
                        "memory_bytes": rng.choice([None, rng.randrange(2**36)]),
                        "grad_norm": _maybe_non_finite(rng, rng.random()),
                    }
                )
    return records


def _build_device_metrics(rng, run_log):
    metric_names = ["utilization_percentage", "memory_usage_megabytes"] * 3
    metric_names += [
        "power_watts",
        "utilization_percentage\n",
        "Memory_usage_megabytes",
    ]
    seconds_early = [0, 0, 1e-6, 30, 60, 60.000001, -1e-6, -5]
    return [
        {
            "run_id": rng.choice([record["run_id"]] * 9 + [77]),
            "sampled_at": record["logged_at"]
            - timedelta(seconds=rng.choice(seconds_early)),
            "metric": f"system/gpu_{rng.choice(['0', '1', '01', 'x'])}_{rng.choice(metric_names)}",
            "reading": _maybe_non_finite(rng, float(rng.randrange(100))),
        }
        for record in rng.sample(run_log, 400)
        for _ in range(8)
    ]


def _build_checkpoint_files(rng, runs):
    files = []
    for run_id in [run["run_id"] for run in runs[:90]] + [77]:
        for step in rng.sample([0, 5, 20, 30, 100_000], 3):
            names = [
                f"ba{step}-shards/{name}" for name in (".metadata", "__01_0.distcp")
            ]
            names += [f"ba{step}-shards/__{rank}_0.distcp" for rank in range(4)]
            names = [name for name in names if rng.random() < 0.85]
            extra_names = [
                f"ep1-ba{step}-rank0.pt",
                f"ep2-ba00{step}-rank0.pt",
                f"ep1-ba{step}-rank0.pt.tmp",
                f"ep1-ba{step}-rank1.pt",
                f"xep1-ba{step}-rank0.pt",
                f"EP1-ba{step}-rank0.pt",
                f"ep1-ba{step}-rank0.pt\n",
                f"ba{step}-shards/xmetadata",
                "latest-rank0.pt.symlink",
            ]
            files += [
                {
                    "file_path": f"runs/{run_id}/{step}/{name}",
                    "run_id": run_id,
                    "size_bytes": rng.choice([0, *range(1, 10)]),
                    "written_at": _START,
                }
                for name in names + rng.sample(extra_names, 3)
            ]
    return files


def _build_full_weights():
    return [
        {
            "checkpoint_name": checkpoint,
            "tensor_name": f"model.{name}",
            "shape": tensor.shape,
            "vals": tensor.ravel(),
        }
        for checkpoint in ("ep5", "ep10")
        for name, tensor in model(checkpoint).tensors().items()
    ]


def _build_sharded_weights():
    shards = [
        {
            "tensor_name": f"state.model.model.{name}",
            "rank_id": 2 - shard_index,
            "shape": tensor.shape,
            "first_index": int(indexes[0]),
            "vals": tensor.ravel()[indexes],
        }
        for name, tensor in model("sharded").tensors().items()
        for shard_index, indexes in enumerate(np.array_split(np.arange(tensor.size), 3))
    ]
    return [*shards, {**shards[1], "tensor_name": "state.optimizers.moment"}]
