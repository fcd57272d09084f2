"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from seqfeed.llm import arrays
from seqfeed.session import ship_package

MAX_TOKENIZER_BYTES = 1 << 28

_MAX_CACHED_PIECES = 1 << 21
_MAX_CACHED_BYTES = 1 << 25
_BYTES_PER_CALL = 1 << 12

# A Unicode noncharacter, added as a special token to delimit the pieces encoded in one call.
_SEPARATOR = "\uffff"

# Encoded both whole and in pieces to check that pre-splitting preserves a tokenizer's output.
_PROBE = "It's  a test,\tisn't it?  \n\n Über 12.50 €; naïve   中文 ...\r\n'S é: x!\n"


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_VISIBLE = _build_byte_mask(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
_PUNCTUATION = _build_byte_mask(b",.!?;:")
# Leading bytes of UTF-8 characters that cannot be whitespace.
_OPENS_WORD = _ALPHANUMERIC | _build_byte_mask(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``CachingTokenizer`` so executors do not need a copy of the tokenizer file."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    ship_package(spark)
    return spark.sparkContext.broadcast(CachingTokenizer(Path(path).read_text("utf-8")))


class CachingTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    BPE tokenizers never merge across word boundaries, so texts are split into pieces at guaranteed
    word boundaries, and only pieces missing from a bounded cache are encoded. If the tokenizer
    splits text differently, each text is treated as a single piece.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and each text's bounds."""
        data, bounds = arrays.get_bytes_and_bounds(texts)
        splits = (
            _piece_bounds(data, bounds) if self._respects_cuts else np.unique(bounds)
        )
        unique_pieces, piece_ids = arrays.distinct(arrays.to_binary_array(data, splits))
        entries = self._entries(unique_pieces)
        starts = self._bounds[entries]
        sizes = self._bounds[entries + 1] - self._bounds[entries]
        ids = self._ids[arrays.ranges(starts[piece_ids], sizes[piece_ids])]
        id_bounds = arrays.sizes_to_bounds(sizes[piece_ids])[
            np.searchsorted(splits, bounds)
        ]
        return np.insert(ids, id_bounds[1:], end_id), id_bounds + np.arange(len(bounds))

    def _load(self, *special_tokens: str) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(special_tokens))
        return tokenizer

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating(self) -> Tokenizer:
        return self._load(_SEPARATOR)

    @cached_property
    def _respects_cuts(self) -> bool:
        added_tokens = {
            str(token) for token in self._separating.get_added_tokens_decoder().values()
        }
        added_tokens.remove(_SEPARATOR)
        probe = pa.array(
            [_PROBE + "".join(f"a {token} b  {token}. " for token in added_tokens)]
        )
        data, bounds = arrays.get_bytes_and_bounds(probe)
        split_ids, _ = self._encode_pieces(
            arrays.to_binary_array(data, _piece_bounds(data, bounds))
        )
        unsplit_ids, _ = self._encode_pieces(probe.cast(pa.binary()))
        return np.array_equal(split_ids, unsplit_ids)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _entries(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        if (
            len(self._pieces) > _MAX_CACHED_PIECES
            or self._pieces.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        # A hash table of the few requested pieces is cheaper to build than one of the whole cache.
        request_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        entries = np.full(len(unique_pieces), -1)
        entries[request_indices[hits]] = hits
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._pieces) + np.arange(len(misses))
        ids, sizes = self._encode_pieces(unique_pieces.take(misses))
        self._pieces = pa.concat_arrays([self._pieces, unique_pieces.take(misses)])
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(sizes))
        self._ids = np.append(self._ids, ids)
        return entries

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each piece."""
        ids = [np.empty(0, "<u4")]
        sizes = np.zeros(len(pieces), np.int64)
        batch_bounds = arrays.run_bounds(
            arrays.get_bytes_and_bounds(pieces)[1][:-1] // _BYTES_PER_CALL
        )
        for start, stop in pairwise(batch_bounds):
            batch_ids, sizes[start:stop] = self._encode_together(pieces[start:stop])
            ids.append(batch_ids)
        return np.concatenate(ids), sizes

    def _encode_together(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces as one text, since per-call overhead exceeds the cost of encoding a word."""
        (joined,) = pc.binary_join(
            arrays.to_list_array(pieces, [0, len(pieces)]), _SEPARATOR.encode()
        )
        ids = _ids(self._separating, joined.as_py())
        sep_positions = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        if len(sep_positions) == len(pieces) - 1:
            return (
                np.delete(ids, sep_positions),
                np.diff(sep_positions, prepend=-1, append=len(ids)) - 1,
            )
        ids_per_piece = [_ids(self._plain, piece) for piece in pieces.to_pylist()]
        return np.concatenate(ids_per_piece), np.array(
            [len(token_ids) for token_ids in ids_per_piece]
        )


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    inputs = [text.decode(errors="replace")]
    return np.array(
        tokenizer.encode_batch_fast(inputs, add_special_tokens=False)[0].ids, "<u4"
    )


def _piece_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Split where whitespace starts, at the space before a word, and at punctuation after a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    # Every byte that can trigger a split is less than "@".
    candidates = np.flatnonzero(data < ord("@"))
    prev_byte, curr_byte, next_byte = (
        data.take(candidates + step, mode="clip") for step in (-1, 0, 1)
    )
    is_boundary[candidates] = (
        (arrays.is_space(curr_byte) & _VISIBLE[prev_byte])
        | ((curr_byte == ord(" ")) & _OPENS_WORD[next_byte])
        | (_PUNCTUATION[curr_byte] & _ALPHANUMERIC[prev_byte])
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
