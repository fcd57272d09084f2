"""NumPy and Arrow helpers for the work that tasks do on batches of texts.

Ragged data is a flat array plus ``bounds``: row ``i`` holds items ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def chunk_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold ``max_bytes`` of a column, or a row more."""
    for batch in batches:
        before = sizes_to_bounds(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, stop in pairwise(run_bounds(before // max_bytes)):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system, as the worker may idle beside the JVM's next stage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def align_batches_to_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Move the cuts between batches that are sorted by ``keys``, so that no group is divided."""
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        last_group = run_bounds(*numbers(held, *keys))[-2]
        if last_group:
            yield held.slice(0, last_group)
            held = held.slice(last_group)
    if held is not None:
        yield held


def numbers(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return columns without nulls as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of rows with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which none of ``keys`` changes."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of positions that rise by one under equal keys: their first indexes and sizes."""
    bounds = run_bounds(positions - np.arange(len(positions)), *keys)
    return bounds[:-1], np.diff(bounds)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    items = np.repeat(starts - bounds[:-1], sizes)
    items += np.arange(bounds[-1])
    return items


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_row_indices(bounds: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the rows of some items."""
    return np.searchsorted(bounds, items, "right") - 1


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add up each row's values; an empty row gives zero."""
    filled = bounds[:-1] < bounds[1:]
    totals = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros((len(filled), *values.shape[1:]), totals.dtype)
    sums[filled] = totals
    return sums


def get_bytes_and_bounds(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of strings or binaries without nulls, not copying the bytes."""
    bounds = sizes_to_bounds(pc.binary_length(strings).to_numpy())
    if not bounds[-1]:
        return np.empty(0, np.uint8), bounds
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    first = np.frombuffer(offsets, np.int64, 1, 8 * wide.offset)[0]
    return np.frombuffer(data, np.uint8, bounds[-1], first), bounds


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return each row's values as one binary; the reverse of ``raw_bytes``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return each row's values as one list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Flag the bytes that are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at ASCII white space; return all the words and each text's bounds in them."""
    parts = pc.ascii_split_whitespace(strings)
    flat = parts.flatten()
    bounds = sizes_to_bounds(pc.list_value_length(parts).to_numpy())
    # White space at either end of a text leaves an empty part.
    filled = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(filled), bounds - np.searchsorted(
        np.flatnonzero(~filled), bounds
    )


def join_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join words with a space after each; return the bytes and the words' bounds in them."""
    data, bounds = get_bytes_and_bounds(words)
    return np.insert(data, bounds[1:], ord(" ")).tobytes(), bounds + np.arange(
        len(bounds)
    )


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the different strings, in order of appearance, and each string's index among them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 well-spread bits, one to one (the SplitMix64 output function)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class RollingHash:
    """A polynomial hash of every ``size`` consecutive values, in blocks up to ``capacity``."""

    def __init__(self, size: int, capacity: int, seed: int = 0):
        base = int(splitmix64(np.array([seed]))[0]) | 1
        self._size = size
        self._powers = np.cumprod(np.full(capacity, base, np.uint64))
        self._inverses = np.cumprod(
            np.full(capacity + 1, pow(base, -1, 1 << 64), np.uint64)
        )[1:]

    def __call__(self, block: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=sums[1:])
        shifted = sums[self._size :] - sums[: -self._size]
        return shifted * self._inverses[: len(shifted)]
