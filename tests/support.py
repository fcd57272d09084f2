"""Assertion helpers and simple, unoptimized reference implementations of the library's logic."""

import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import xxhash

from seqfeed.sources.tables import SCHEMAS, read_with_schema
from tests import odd_tables
from tests.odd_tables import VOCAB


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def create_table_df(spark, table: str, rows: list[dict], path: Path):
    """Create a DataFrame from rows using the declared schema of ``table``."""
    odd_tables.write(table, rows, path)
    return read_with_schema(spark, table, str(path))


def group_rows(rows, *columns) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order, with a relative float tolerance and NaN equal to NaN."""

    def sort_key(row):
        values = (row[name] for name in sorted(row) if not isinstance(row[name], float))
        return repr([v.timestamp() if isinstance(v, datetime) else v for v in values])

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(row[name], float):
                is_close = math.isclose(
                    row[name], value, rel_tol=tolerance, abs_tol=1e-12
                )
                assert is_close or math.isnan(value) and math.isnan(row[name]), (
                    name,
                    row,
                    expected_row,
                )
            else:
                assert row[name] == value, (name, row, expected_row)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard deviations of its expected value."""
    std_dev = math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= 5 * std_dev + 1


def is_valid_sequence(ids) -> bool:
    return bool(ids) and len(ids) <= 2048 and all(i in range(VOCAB.size) for i in ids)


def is_valid(cell: dict) -> bool:
    return is_valid_sequence(cell["input_ids"]) and cell["length"] in (
        None,
        len(cell["input_ids"]),
    )


def well_formed(requests: list[dict]) -> list[dict]:
    """Deduplicate requests by ``request_id`` and return those that are valid model inputs."""

    def is_valid_request(ids, mask, labels):
        if not (
            is_valid_sequence(ids) and len(ids) == len(mask or []) == len(labels or [])
        ):
            return False
        labelled = [
            (attended, label) for attended, label in zip(mask, labels) if label != -100
        ]
        labels_valid = all(
            attended == 1 and label in range(VOCAB.size) for attended, label in labelled
        )
        return set(mask) <= {0, 1} and 1 in mask and labels_valid

    deduped = {request["request_id"]: request for request in requests}.values()
    return [
        r
        for r in deduped
        if is_valid_request(r["input_ids"], r["attention_mask"], r["labels"])
    ]


def reference_batch_assignments(shard_rows: list[dict], split: str) -> list[dict]:
    """Index a split's rows and assign them round-robin to 8 ranks in batches of 16 per rank."""
    rows = [row for row in shard_rows if row["split"] == split]
    rows.sort(key=lambda row: (row["shard"], row["shard_row"]))
    return [
        {
            **row,
            "pos": pos,
            "rank_id": pos % 8,
            "batch_id": pos // 128,
            "slot": pos // 8 % 16,
        }
        for pos, row in enumerate(rows)
    ]


def spark_hash(*values) -> int:
    """Hash strings and NumPy integers to match Spark's ``xxhash64``."""
    state = 42
    for value in values:
        encoded = value.encode() if isinstance(value, str) else value.tobytes()
        state = xxhash.xxh64_intdigest(encoded, state)
    return state - 2**64 * (state >= 2**63)


def reference_shuffle(sample_ids, seed: int = 42) -> list[int]:
    return sorted(
        sample_ids, key=lambda i: spark_hash(np.int64(seed), "shuffle", np.int64(i))
    )


def reference_masking(
    row: dict, epoch: int = 0, seed: int = 42
) -> tuple[list[int], list[int]]:
    """Compute a row's masked IDs and labels one token at a time."""
    key = np.int64(
        spark_hash(np.int64(seed), "mask", np.int32(epoch), np.int64(row["sample_id"]))
    )

    def uniform(*salts):
        return spark_hash(key, *map(np.int32, salts)) / 2**64 + 0.5

    masked_ids = list(row["input_ids"])
    labels = [-100] * len(row["input_ids"])
    for index, token in enumerate(row["input_ids"]):
        if token not in (VOCAB.pad_id, VOCAB.mask_id, -100) and uniform(index) < 0.15:
            labels[index] = token
            if uniform(index, 1) < 0.8:
                masked_ids[index] = VOCAB.mask_id
            elif uniform(index, 2) < 0.5:
                masked_ids[index] = (
                    spark_hash(key, np.int32(index), np.int32(3)) % VOCAB.size
                )
    return masked_ids, labels


def pad_right(values: list[int], width: int, pad_value: int) -> list[int]:
    return values + [pad_value] * (width - len(values))


def reference_logprobs(model, ids, attention_mask=None) -> np.ndarray:
    return reference_forward_pass(model, ids, attention_mask)[1]


def reference_forward_pass(
    model, ids, attention_mask=None
) -> tuple[np.ndarray, np.ndarray]:
    """Return final hidden states and log-probabilities for all positions, in double precision."""
    weights = model.astype("float64").tensors()
    attended = np.array(attention_mask or [1] * len(ids), bool)

    def dense(name, x):
        return x @ weights[f"{name}.weight"].T + weights[f"{name}.bias"]

    def layer_norm(name, x):
        normalized = (x - x.mean(1, keepdims=True)) / np.sqrt(
            x.var(1, keepdims=True) + 1e-12
        )
        return (
            normalized * weights[f"{name}.LayerNorm.weight"]
            + weights[f"{name}.LayerNorm.bias"]
        )

    def log_softmax(x):
        x = x - x.max(1, keepdims=True)
        return x - np.log(np.exp(x).sum(1, keepdims=True))

    def attention(query, key, value):
        scores = np.where(attended, query @ key.T / math.sqrt(key.shape[1]), -np.inf)
        return np.exp(log_softmax(scores)) @ value

    x = weights["bert.embeddings.word_embeddings.weight"][ids]
    x = x + weights["bert.embeddings.position_embeddings.weight"][: len(ids)]
    x = layer_norm(
        "bert.embeddings",
        x + weights["bert.embeddings.token_type_embeddings.weight"][0],
    )
    for layer_index in range(model.architecture.layers):
        layer = f"bert.encoder.layer.{layer_index}"
        heads = [
            np.split(dense(f"{layer}.attention.self.{projection}", x), 4, axis=1)
            for projection in ("query", "key", "value")
        ]
        context = np.hstack(list(map(attention, *heads)))
        x = layer_norm(
            f"{layer}.attention.output",
            x + dense(f"{layer}.attention.output.dense", context),
        )
        intermediate = dense(f"{layer}.intermediate.dense", x).clip(0)
        x = layer_norm(
            f"{layer}.output", x + dense(f"{layer}.output.dense", intermediate)
        )
    y = layer_norm(
        "cls.predictions.transform", dense("cls.predictions.transform.dense", x).clip(0)
    )
    embeddings = weights["bert.embeddings.word_embeddings.weight"]
    return x, log_softmax(y @ embeddings.T + weights["cls.predictions.bias"])


def targets(model, request: dict) -> list[tuple[int, int, np.ndarray]]:
    """Return (position, label, vocabulary log-probabilities) for each target in a masked row."""
    logprobs = reference_logprobs(
        model, request["input_ids"], request.get("attention_mask")
    )
    return [
        (i, label, logprobs[i])
        for i, label in enumerate(request["labels"])
        if label != -100
    ]


def mean_loss(model, requests: list[dict]) -> float | None:
    losses = [
        -logprobs[label]
        for row in requests
        for _, label, logprobs in targets(model, row)
    ]
    return float(np.mean(losses)) if losses else None
