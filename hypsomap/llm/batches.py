"""Executor-side helpers for texts and token ids: flat NumPy views of Arrow columns and size-bounded batch slices."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer words are rare, and caching them would make memory usage hard to predict.
_MAX_CACHED_WORD_LENGTH = 40


class Ragged(NamedTuple):
    """A ragged array: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``, and ``bounds[0]`` is 0."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """View the bytes of a string or binary array as ``dtype`` values. The array must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_bytes(self) -> pa.Array:
        """Return an Arrow array with one binary value per sequence."""
        offsets = self.bounds.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column_name: str, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each slice has about ``target_bytes`` of the given string or id list column."""
    for batch in batches:
        column = batch[column_name]
        is_list = pa.types.is_list(column.type)
        sizes = (
            (pc.list_value_length if is_list else pc.binary_length)(column)
            .fill_null(0)
            .to_numpy()
        )
        slice_ids = (
            np.cumsum(sizes, dtype=np.int64) * (4 if is_list else 1) // target_bytes
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


class CachedWordEncoder:
    """Encodes texts word by word, caching the token ids of each distinct word. A full cache evicts its newer half.

    ``find_split_points_fn`` flags the bytes before which a text can be split without changing its token ids, and
    ``encode_words`` returns the int32 ids of each word in an array. ``capacity`` counts words, at 150 bytes each.
    """

    def __init__(
        self,
        find_split_points_fn: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], Ragged],
        capacity: int,
    ):
        self._find_cuts = find_split_points_fn
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. The array must not contain nulls."""
        data, text_bounds = Ragged.of_bytes(texts)
        is_split_point = np.append(self._find_cuts(data), True)
        is_split_point[text_bounds] = True
        word_bounds = np.flatnonzero(is_split_point)
        words = Ragged(data, word_bounds).to_bytes().dictionary_encode()
        ids, id_bounds = Ragged.of_bytes(
            self._ids_of(words.dictionary).take(words.indices), np.int32
        )
        return Ragged(ids, id_bounds[np.searchsorted(word_bounds, text_bounds)])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, words)), pa.large_binary())
        if not ids.null_count:
            return ids
        miss_indices = np.flatnonzero(ids.is_null())
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_words(new_words.cast(pa.large_string())).to_bytes()
        if len(self._known) + len(miss_indices) > self._capacity:
            self._known = dict(
                itertools.islice(self._known.items(), self._capacity // 2)
            )
        is_cacheable = pc.binary_length(new_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        self._known.update(
            zip(
                words[miss_indices[is_cacheable]],
                new_ids.to_numpy(zero_copy_only=False)[is_cacheable],
            )
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)


def find_split_points(data: np.ndarray, split_table: np.ndarray) -> np.ndarray:
    """For each byte, look up the pair (previous byte, current byte) in the 256 x 256 ``split_table``."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return split_table.ravel()[pairs]
