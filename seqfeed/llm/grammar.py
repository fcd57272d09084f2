"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent symbol pairs are iteratively replaced with new symbols. To allow NumPy vectorization, each
pass replaces many pairs at once: every occurrence that does not overlap a more frequent pair.
"""

import struct
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np

from seqfeed.llm import arrays

# Header fields: terminal count, rule count, sequence length and bits per expansion length.
_HEADER = struct.Struct("<4Q")


@dataclass
class Grammar:
    """A compressed ``sequence`` and its rules. Symbols below ``n_terminals`` are token ids.

    Nonterminal ``n_terminals + i`` expands to the pair ``rules[i]``. ``lengths`` holds each
    symbol's expansion length in tokens, which allows random-access decoding of any range.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(
        cls, ids: np.ndarray, min_count: int = 3, min_gain: float = 0.01
    ) -> "Grammar":
        """Replace pairs until a pass shortens the sequence by a fraction of at most ``min_gain``.

        A rule takes as much space as two or three symbols, so it needs at least ``min_count`` uses.
        """
        sequence = ids.astype(np.int64)
        n_terminals = int(sequence.max(initial=0)) + 1
        rules = [np.empty((0, 2), np.int64)]
        lengths = np.ones(n_terminals, np.int64)
        positions = np.arange(len(sequence) - 1)
        while len(positions):
            compressed, positions, new_rules = _replace_pairs(
                sequence, positions, len(lengths), min_count
            )
            rules.append(new_rules)
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            gain = 1 - len(compressed) / len(sequence)
            sequence = compressed
            if gain <= min_gain:
                break
        return cls(n_terminals, np.concatenate(rules), lengths, sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at ``start:stop``, expanding only the symbols that overlap that range."""
        low = arrays.find_row_indices(self._bounds, start)
        high = np.searchsorted(self._bounds, stop)
        symbols = self.sequence[low:high]
        offsets = self._bounds[low:high] - start
        # Each symbol is written at its offset; nonterminals are later overwritten by their left
        # child. The extra last slot absorbs writes for symbols that start before the range.
        ids = np.empty(stop - start + 1, "<u4")
        while len(symbols):
            ids[np.maximum(offsets, -1)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.n_terminals)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.n_terminals, axis=0
            ).T
            offsets = offsets[nonterminal_idx]
            right_offsets = offsets + self.lengths[left]
            left_in_range = right_offsets > 0
            right_in_range = right_offsets < stop - start
            symbols = np.concatenate([left[left_in_range], right[right_in_range]])
            offsets = np.concatenate(
                [offsets[left_in_range], right_offsets[right_in_range]]
            )
        return ids[:-1]

    def to_bytes(self) -> bytes:
        """Serialize the rules, their expansion lengths and the sequence as bit-packed arrays."""
        symbol_bits = len(self.lengths).bit_length()
        length_bits = int(self.lengths.max()).bit_length()
        return (
            _HEADER.pack(
                self.n_terminals, len(self.rules), len(self.sequence), length_bits
            )
            + _pack(self.rules.ravel(), symbol_bits)
            + _pack(self.lengths[self.n_terminals :], length_bits)
            + _pack(self.sequence, symbol_bits)
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "Grammar":
        """Deserialize a grammar written by ``to_bytes``."""
        n_terminals, n_rules, n_symbols, length_bits = _HEADER.unpack(
            stream.read(_HEADER.size)
        )
        symbol_bits = (n_terminals + n_rules).bit_length()
        rules = _unpack(stream, 2 * n_rules, symbol_bits).reshape(-1, 2)
        lengths = np.append(
            np.ones(n_terminals, np.int64), _unpack(stream, n_rules, length_bits)
        )
        return cls(n_terminals, rules, lengths, _unpack(stream, n_symbols, symbol_bits))

    @cached_property
    def _bounds(self) -> np.ndarray:
        return arrays.sizes_to_bounds(self.lengths[self.sequence])


def _replace_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one replacement pass over the pairs at ``positions``, modifying ``sequence`` in place.

    Returns the compressed sequence, candidate pair positions for the next pass, and the new rules.
    """
    pairs, positions = _sorted_pairs(sequence, positions, n_symbols)
    bounds = arrays.run_bounds(pairs)
    counts = np.diff(bounds)
    frequent = np.flatnonzero(counts >= min_count)
    run_starts = bounds[frequent]
    counts = counts[frequent]
    # Break ties by hash so that each pass compresses a long repeat along its entire length.
    tie_breakers = (arrays.splitmix64(pairs[run_starts]) >> np.uint64(40)).astype(
        np.int64
    )
    frequency_order = np.argsort(counts << 24 | tie_breakers)
    run_starts = run_starts[frequency_order]
    counts = counts[frequency_order]

    # Infrequent pairs get priority 0. In a run of one symbol, the low bit selects alternate pairs.
    positions = positions[arrays.ranges(run_starts, counts)]
    priority = np.zeros(len(sequence) + 1, np.int32)
    priority[1:][positions] = np.repeat(
        2 * np.arange(1, len(run_starts) + 1), counts
    ) + (positions & 1)
    selected = np.flatnonzero(priority[1:-1] > np.maximum(priority[:-2], priority[2:]))
    ranks = (priority[1:][selected] >> 1) - 1
    meets_min_count = np.bincount(ranks, minlength=len(run_starts)) >= min_count
    replace_idx = np.flatnonzero(meets_min_count[ranks])
    selected = selected[replace_idx]
    ranks = ranks[replace_idx]

    sequence[selected] = (n_symbols - 1 + np.cumsum(meets_min_count))[ranks]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][selected] = False
    keep_idx = np.flatnonzero(keep_mask)
    # An infrequent pair cannot become frequent unless one of its symbols was just replaced.
    is_candidate = priority > 0
    is_candidate[selected] = True
    rules = np.column_stack(np.divmod(pairs[run_starts[meets_min_count]], n_symbols))
    return sequence[keep_idx], np.flatnonzero(is_candidate[1:][keep_idx[:-1]]), rules


def _sorted_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the pairs at ``positions`` as integers and return them sorted, with positions."""
    pairs = sequence[positions]
    position_bits = len(sequence).bit_length()
    pairs *= n_symbols
    pairs += sequence[1:][positions]
    if (n_symbols**2).bit_length() + position_bits > 63:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    # Sorting with the positions packed into the low bits is several times faster than argsort.
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    positions = pairs & ((1 << position_bits) - 1)
    pairs >>= position_bits
    return pairs, positions


def _pack(values: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack ``values`` as byte planes, followed by bit planes for the remaining high bits."""
    aligned_bits = bit_width - bit_width % 8
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, aligned_bits, 8)]
    high_bits = (values >> aligned_bits).astype(np.uint8)
    planes += [np.packbits(high_bits >> shift & 1) for shift in range(bit_width % 8)]
    return b"".join(planes)


def _unpack(stream: BinaryIO, count: int, bit_width: int) -> np.ndarray:
    as_bytes = np.zeros((count, 8), np.uint8)
    for plane in range(bit_width // 8):
        as_bytes[:, plane] = np.frombuffer(stream.read(count), np.uint8)
    for shift in range(bit_width % 8):
        packed = np.frombuffer(stream.read((count + 7) // 8), np.uint8)
        as_bytes[:, bit_width // 8] |= np.unpackbits(packed, count=count) << shift
    return as_bytes.view("<i8").ravel()
