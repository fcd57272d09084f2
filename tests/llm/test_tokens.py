import io
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from seqfeed.llm import queries, tokenizing
from seqfeed.llm.grammar import Grammar
from seqfeed.llm.packing import pack_by_powers_of_two
from seqfeed.llm.token_store import read_token_store, write_token_store
from seqfeed.llm.tokenizing import CachingTokenizer, tokenizer_path
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_text,
    read_column,
    add_dirty_data,
)
from tests.support import group_rows, collect_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\uffff's.,!<|a7éΣ中😀"]
FRAGMENTS += ["  ", "'ll", "<|endoftext|>"]


@cache
def plain(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def caching(name: str) -> CachingTokenizer:
    return CachingTokenizer(plain(name).to_str())


def reference_token_ids(text: str | None, name: str, end_id: int) -> list[int]:
    return [*plain(name).encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_texts(tokenizer: CachingTokenizer, texts: list[str]) -> list[list[int]]:
    ids, bounds = tokenizer.encode(pa.array(texts, pa.string()), 2)
    return [ids[start:stop].tolist() for start, stop in pairwise(bounds)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
)
def test_caching_tokenizer_matches_reference_tokenizer(name, texts):
    assert caching(name)._respects_cuts
    assert encode_texts(caching(name), texts) == [
        reference_token_ids(text, name, 2) for text in texts
    ]


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHED_PIECES", 50)
    for text in (generate_text(100, seed) for seed in range(4)):
        assert encode_texts(caching(BYTE_BPE), [text]) == [
            reference_token_ids(text, BYTE_BPE, 2)
        ]
        assert len(caching(BYTE_BPE)._pieces) < 200


def test_incompatible_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(plain(BYTE_BPE).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree"
    expected = [tokenizer.encode(text).ids + [2], [2]]
    assert encode_texts(CachingTokenizer(tokenizer.to_str()), [text, ""]) == expected


def test_packing_assigns_each_token_to_one_power_of_two_sequence(spark, text_dir):
    chunks = collect_rows(queries.power_of_two_packing(spark, text_dir))
    chunks.sort(key=lambda chunk: (-chunk["length"], chunk["doc_id"], chunk["start"]))
    assert [(c["sequence_id"], c["offset"]) for c in chunks] == [
        (i, 0) for i in range(len(chunks))
    ]
    texts = read_column(text_dir, "documents", "text")
    chunks_by_doc = group_rows(chunks, "doc_id")
    assert len(chunks_by_doc) == len(texts)
    for (doc_id,), doc_chunks in chunks_by_doc.items():
        ids = reference_token_ids(texts[doc_id], WORD_BPE, 2)
        lengths = [4096] * (len(ids) // 4096)
        lengths += [1 << bit for bit in reversed(range(12)) if len(ids) >> bit & 1]
        assert [
            (c["start"], c["length"], c["ids_crc32"], c["doc_tokens"])
            for c in doc_chunks
        ] == [
            (start, stop - start, zlib.crc32(as_bytes(ids[start:stop])), len(ids))
            for start, stop in pairwise(accumulate(lengths, initial=0))
        ]


def test_packing_handles_dirty_and_empty_input(spark):
    docs = create_documents_df(spark, {1: "a b c d e f g h i j", 2: None})
    tokenizer_file = tokenizer_path(WORD_BPE)
    sequences = (
        pack_by_powers_of_two(add_dirty_data(docs), tokenizer_file, 2, 4)
        .sort("sequence_id")
        .collect()
    )
    assert [(s.doc_id, s.length) for s in sequences] == [
        (1, 4),
        (1, 4),
        (1, 2),
        (1, 1),
        (2, 1),
    ]
    expected = reference_token_ids("a b c d e f g h i j", WORD_BPE, 2) + [2]
    assert b"".join(row.ids for row in sequences) == as_bytes(expected)
    assert pack_by_powers_of_two(docs.limit(0), tokenizer_file, 2).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(docs, tokenizer_file, 2, 3000)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 70_000]), max_size=300),
    st.integers(2, 3),
    st.data(),
)
def test_serialized_grammar_decodes_any_range(ids, min_uses, data):
    grammar = Grammar.read(
        io.BytesIO(Grammar.compress(np.array(ids), min_uses).to_bytes())
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_most_frequent_pair_is_replaced_first():
    grammar = Grammar.compress(np.array([1, 2, 3, 4, 1, 2, 3, 5, 1, 2, 3, 6, 2, 3]))
    assert grammar.rules.tolist() == [[2, 3], [1, 7]]
    assert grammar.lengths[7:].tolist() == [2, 3]
    assert grammar.sequence.tolist() == [8, 4, 8, 5, 8, 6, 7]


@pytest.mark.parametrize("unit", [[7], range(500), range(2**23, 2**23 + 500)])
def test_long_repeats_compress_losslessly(unit):
    ids = np.resize(np.array(unit), 200_000)
    grammar = Grammar.compress(ids)
    assert len(grammar.to_bytes()) < 10_000
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_token_store_round_trips_every_document(spark, text_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(read_column(text_dir, "documents", "text").items()):
        ids = reference_token_ids(text, BYTE_BPE, 0)
        checksum = zlib.crc32(as_bytes(ids))
        expected[doc_id] = {"start": start, "n_tokens": len(ids), "ids_crc32": checksum}
        start += len(ids)
    assert collect_by_id(queries.token_store_round_trip(spark, text_dir)) == expected


def test_token_store_ordering_lookup_by_id_and_error_handling(spark, tmp_path):
    texts = {7 * i: generate_text(50, i) for i in range(60)} | {-1: None}
    path = str(tmp_path)
    docs = add_dirty_data(create_documents_df(spark, texts))
    tokenizer_file = tokenizer_path(BYTE_BPE)
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, path)
    index = write_token_store(docs, path, tokenizer_file, 0, shard_bytes=1000)
    index = index.sort("file", "offset").collect()
    assert len(index) > 10
    assert all(a.first_doc_id < b.first_doc_id for a, b in pairwise(index))

    stored_docs = collect_by_id(read_token_store(spark, path))
    assert {i: row["ids"] for i, row in stored_docs.items()} == {
        i: as_bytes(reference_token_ids(text, BYTE_BPE, 0)) for i, text in texts.items()
    }
    lookup_df = spark.createDataFrame(
        [(-9,), (-1,), (70,), (70,), (71,), (413,), (None,)], ["doc_id"]
    )
    assert collect_by_id(read_token_store(spark, path, lookup_df)) == {
        i: stored_docs[i] for i in (-1, 70, 413)
    }

    with pytest.raises(FileExistsError):
        write_token_store(docs, path, tokenizer_file, 0)
    corrupt_file = Path(path, "data", index[0].file)
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="is damaged"):
        read_token_store(spark, path).collect()


def test_empty_token_store_round_trips(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, {}), str(tmp_path), tokenizer_path(BYTE_BPE), 0
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
