"""Wavelet matrix: an integer sequence stored as bit planes with rank and select (Claude and Navarro, 2012)."""

import functools
import itertools
from collections.abc import Sequence

import numpy as np

_WORDS_PER_BLOCK = 1024

# Full sequences are sorted in chunks small enough for their indices to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A packed little-endian bit vector with a rank directory of cumulative counts (25% space overhead)."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length

    @functools.cached_property
    def n_zeros(self) -> int:
        return int(self.rank(0, np.array([self.length]))[0])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: int | np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position in ``ends``."""
        words, block_ranks, word_ranks = self._directory
        word_index = ends >> 6
        masked_word = words[word_index] & (
            (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        )
        n_ones = (
            block_ranks[word_index // _WORDS_PER_BLOCK]
            + word_ranks[word_index]
            + np.bitwise_count(masked_word)
        )
        return np.where(bit, n_ones, ends - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given 0-based ``ranks``."""
        positions = np.zeros(len(ranks), np.int64)
        for shift in reversed(range(self.length.bit_length())):
            candidates = np.minimum(positions + (1 << shift), self.length)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions

    def descend(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, where this plane's zeros are ordered before its ones."""
        return self.rank(bit, positions) + bit * self.n_zeros

    @functools.cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block_bytes = 8 * _WORDS_PER_BLOCK
        words = np.pad(
            self.packed, (0, block_bytes - len(self.packed) % block_bytes)
        ).view("<u8")
        counts = np.bitwise_count(words).astype(np.int64).reshape(-1, _WORDS_PER_BLOCK)
        totals = counts.sum(axis=1)
        return (
            words,
            totals.cumsum() - totals,
            (counts.cumsum(axis=1) - counts).astype(np.uint16).ravel(),
        )


class WaveletMatrix:
    """One plane per value bit, most significant first. After each plane, values are stably sorted by that bit."""

    def __init__(self, planes: Sequence[np.ndarray], length: int):
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values, planes = values.astype(np.min_scalar_type(max_value)), []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little"))
            chunks = _chunk_slices(len(values))
            values = np.concatenate(
                [
                    values[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in chunks
                ]
            )
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unsorted = np.empty_like(values)
            offset = 0
            values[self.length - np.count_nonzero(bits) :] |= 1 << shift
            for mask, chunk in itertools.product(
                (~bits, bits), _chunk_slices(self.length)
            ):
                indices = np.flatnonzero(mask[chunk])
                unsorted[chunk][indices] = values[offset : offset + len(indices)]
                offset += len(indices)
            values = unsorted
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.descend(bits, positions)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in the range ``[start, end)``."""
        run_start, run_end = self._run(
            value, start, self.length if end is None else end
        )
        return int(run_end - run_start)

    def find(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        positions = np.arange(*self._run(value, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _run(self, value: int, start: int, end: int) -> np.ndarray:
        """Return the bounds of the contiguous run that the occurrences of ``value`` form after the final sort."""
        bounds = np.array([start, end if 0 <= value < 1 << len(self.planes) else start])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(value >> shift & 1, bounds)
        return bounds


def _chunk_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, length + 1, _CHUNK_SIZE)
    ]
