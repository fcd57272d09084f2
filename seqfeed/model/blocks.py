"""Helpers for processing large matrices in blocks that fit in the CPU cache.

Scores and logits are in bits (base 2), because ``exp2`` costs half as much as ``exp``.
"""

import math
from collections.abc import Iterator

import numpy as np

BITS_PER_NAT = 1 / math.log(2)
SAFE_EXPONENT = 44
CACHE_LINE_BYTES = 64

# Up to this many multiplications, BLAS reads the operands in place instead of copying them.
_SMALL_MATMUL_THRESHOLD = 1_000_000
_PANEL_SIZE = 64
BANDS = 4


class ScratchBuffers:
    """Named, reusable buffers that grow to the largest size requested.

    Each is aligned to a cache line, so that no SIMD store crosses a cache line boundary.
    """

    def __init__(self, dtype: np.dtype):
        self._precision, self._buffers = dtype, {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        """Return an uninitialised array, reusing the named buffer's memory if it is big enough."""
        size = math.prod(shape)
        buffer = self._buffers.get(name)
        if buffer is None or len(buffer) < size:
            unaligned = np.empty(size + CACHE_LINE_BYTES, self._precision)
            offset = -unaligned.ctypes.data % CACHE_LINE_BYTES // unaligned.itemsize
            buffer = self._buffers[name] = unaligned[offset:]
        return buffer[:size].reshape(shape)


def round_up(value: int, multiple: int) -> int:
    return value + -value % multiple


def iter_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, total)) for start in range(0, total, size))


def blocked_matmul(a: np.ndarray, b: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write ``a @ b`` to ``out``, splitting large products into column panels or row blocks."""
    (n_rows, inner_dim), n_cols = a.shape, b.shape[1]
    if n_rows * inner_dim * n_cols <= _SMALL_MATMUL_THRESHOLD or n_rows % BANDS:
        np.matmul(a, b, out)
    elif n_rows < inner_dim and n_cols > _PANEL_SIZE and not n_cols % _PANEL_SIZE:
        panels = b.reshape(inner_dim, -1, _PANEL_SIZE).swapaxes(0, 1)
        np.matmul(a, panels, out.reshape(n_rows, -1, _PANEL_SIZE).swapaxes(0, 1))
    else:
        np.matmul(a.reshape(BANDS, -1, inner_dim), b, out.reshape(BANDS, -1, n_cols))
    return out
