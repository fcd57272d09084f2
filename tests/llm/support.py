"""Small synthetic corpora and helpers for testing the text operators."""

import random
import re
import string
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from seqfeed.llm.corpus import SCHEMAS
from tests.support import assert_same_rows, collect_rows

_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SYLLABLES = [
    "an",
    "be",
    "ci",
    "do",
    "eu",
    "fá",
    "gö",
    "hi",
    "jo",
    "ka",
    "lu",
    "mé",
    "ni",
    "or",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: int) -> str:
    """Generate random text that shares no long phrase with text from a different seed."""
    rng = random.Random(seed)
    raw_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    cased_words = (
        word.capitalize() if rng.random() < 0.1 else word for word in raw_words
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in cased_words
    ).rstrip()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def odd_texts() -> dict[int, str | None]:
    """Return edge-case texts by id: empty, long, duplicate, repetitive, oddly spaced, non-ASCII."""
    shared_passage = generate_text(70, 1)
    original = generate_text(400, 2)
    edge_cases = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "One  two\tTHREE",
        original,
        original,
        original.replace(" ", " \t"),
        original.upper(),
        " ".join(words(original)[:-1] + ["changed"]),
        f"{generate_text(80, 3)} {shared_passage} {generate_text(90, 4)}",
        f"{shared_passage}\n{generate_text(60, 5)}",
        f"{generate_text(55, 6)} {shared_passage}  ",
        f"{generate_text(60, 7)}\n{generate_text(20, 8)}\n{generate_text(60, 7)}",
        "spam " * 300,
        "a" * 1500,
        "same line\n \n \nsame line\nsame line\r\n\n" + generate_text(60, 9),
        "### $5 & 10% <b>|*</b> " * 3 + generate_text(50, 10),
        "ÀÉÎ İß ǅ K 中文 字 x  y　\n😀 é \x00 \x1c\x85 it's 'S "
        + generate_text(60, 11),
        generate_text(30_000, 12),
    ]
    ids = [
        -(2**63),
        -7,
        0,
        1,
        2,
        3,
        5,
        8,
        13,
        21,
        34,
        55,
        89,
        144,
        233,
        377,
        610,
        2**40,
        2**62,
    ]
    regular_texts = {
        1000 + 3 * i: generate_text(40 + 7 * i, 100 + i) for i in range(30)
    }
    return dict(zip([*ids, 2**63 - 1], edge_cases, strict=True)) | regular_texts


def create_documents_df(spark, texts: dict[int, str | None]):
    return spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")


def add_dirty_data(df, key: str = "doc_id", content_column: str = "text"):
    """Add duplicate rows and ids, null ids and conflicting columns. None should affect results."""
    null_content_df = df.selectExpr(
        *(f"NULL AS {c}" if c == content_column else c for c in df.columns)
    )
    null_key_df = df.selectExpr(
        *(f"NULL AS {c}" if c == key else c for c in df.columns)
    )
    column_names = "words count start row shard bytes length n_words kept score held_out host `a.b`"
    conflicting_columns = [f"'other' AS {name}" for name in column_names.split()]
    dirty_df = df.union(df).union(null_content_df).union(null_key_df).coalesce(3)
    return dirty_df.selectExpr("*", *conflicting_columns)


def collect_by_id(df, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_table(data_dir, table: str, rows: list[dict]) -> None:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _TYPES[type_name]) for name, type_name in fields])
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{table}.parquet")


def read_column(data_dir: str, table: str, column: str) -> dict:
    """Return the values of ``column`` keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result of ``sql`` on the columns the query returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(
        collect_rows(df.select(expected.column_names)), expected.to_pylist()
    )
