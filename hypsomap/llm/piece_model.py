"""A SentencePiece BPE tokenizer that applies merges in vectorised rounds (Kudo and Richardson, 2018)."""

import functools
import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hypsomap.llm.batches import Ragged, CachedWordEncoder, find_split_points

_SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

_REMEMBERED_WORDS = 300_000
_NO_RANK = (1 << 31) - 1
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Each round merges one pair per word, so the cost is quadratic in word length. Longer words use a heap instead.
_MAX_VECTORISED_WORD_LENGTH = 256


class SentencePieceModel:
    """A BPE model with byte fallback and no text normalisation other than escaping spaces.

    A *symbol* is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(self, content: bytes):
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        self._kinds = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        _require_supported(
            self._kinds, trainer_spec, normaliser_spec, denormaliser_spec
        )

        self.size = len(pieces)
        self._prefix = " " if normaliser_spec.get(_DUMMY_PREFIX, 1) else ""
        texts = [piece[_TEXT].decode().replace(_SPACE_MARK, " ") for piece in pieces]
        normal_piece_ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if self._kinds[piece_id] == _NORMAL
        }
        self._characters = {
            ord(text): piece_id
            for text, piece_id in normal_piece_ids.items()
            if len(text) == 1
        }
        self._byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        _, ranks = np.unique(
            [-piece.get(_SCORE, 0.0) for piece in pieces], return_inverse=True
        )
        self._ranks = np.append(ranks, _NO_RANK)
        self._pairs, self._merged = self._merge_table(normal_piece_ids)

        surfaces = [
            text.encode() if kind == _NORMAL else b""
            for text, kind in zip(texts, self._kinds)
        ]
        self._separable = _separable_bytes(surfaces)
        self._opens_with_space = np.array(
            [surface.startswith(b" ") for surface in surfaces] + [False]
        )
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        for piece_id in np.flatnonzero(self._kinds == _UNKNOWN):
            surfaces[piece_id] = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self._surfaces = pa.array([*surfaces, "�".encode()], pa.large_binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids. The array must not contain nulls."""
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(unescaped, ""),
            unescaped,
            pc.binary_replace_slice(unescaped, 0, 0, self._prefix),
        )
        return self._memo.encode(prefixed)

    def decode(self, encoded: Ragged) -> pa.Array:
        """Decode each id sequence to text, dropping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        ids, bounds = self._without_control_ids(encoded)
        data, piece_bounds = Ragged.of_bytes(self._surfaces.take(ids))
        byte_strings = Ragged(data, piece_bounds[bounds]).to_bytes()
        if self._prefix:
            first_ids = np.where(
                np.diff(bounds) > 0, np.append(ids, 0)[bounds[:-1]], self.size
            )
            trimmed = pc.binary_replace_slice(byte_strings, 0, 1, b"")
            byte_strings = pc.if_else(
                self._opens_with_space[first_ids], trimmed, byte_strings
            )
        try:
            return byte_strings.cast(pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                byte_string.decode(errors="surrogateescape")
                for byte_string in byte_strings.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE.sub("�", text) for text in escaped], pa.large_string()
            )

    @functools.cached_property
    def _memo(self) -> CachedWordEncoder:
        return CachedWordEncoder(
            lambda data: find_split_points(data, self._separable),
            self._encode_words,
            _REMEMBERED_WORDS,
        )

    def _merge_table(
        self, normal_piece_ids: dict[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of all mergeable symbol pairs and the piece id that each pair merges into."""

        def to_symbol(text: str) -> int | None:
            return normal_piece_ids.get(
                text, self.size + ord(text) if len(text) == 1 else None
            )

        merges = {
            left << 32 | right: piece_id
            for text, piece_id in normal_piece_ids.items()
            for split_at in range(1, len(text))
            if (left := to_symbol(text[:split_at])) is not None
            and (right := to_symbol(text[split_at:])) is not None
        }
        return tuple(
            np.array(column)
            for column in zip(*sorted(merges.items()), (np.iinfo(np.int64).max, 0))
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            Ragged.of_bytes(words).values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alphabet, alphabet_indices = np.unique(code_points, return_inverse=True)
        symbols = np.array(
            [self._characters.get(code, self.size + code) for code in alphabet.tolist()]
        )[alphabet_indices]
        word_indices = np.repeat(np.arange(len(words)), lengths)

        is_short = lengths <= _MAX_VECTORISED_WORD_LENGTH
        finished = list(
            self._merge_in_rounds(
                symbols[is_short[word_indices]], word_indices[is_short[word_indices]]
            )
        )
        ends = np.cumsum(lengths)
        for word_index in np.flatnonzero(~is_short):
            merged = self._merge_by_heap(
                symbols[
                    ends[word_index] - lengths[word_index] : ends[word_index]
                ].tolist()
            )
            finished.append((np.array(merged), np.full(len(merged), word_index)))
        symbols, word_indices = map(np.concatenate, zip(*finished))
        order = np.argsort(word_indices, kind="stable")
        ids, word_indices = self._with_byte_fallback(
            symbols[order], word_indices[order]
        )
        return Ragged.of_lengths(ids, np.bincount(word_indices))

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """In each round, merge the leftmost best-ranked pair of every word and yield the words with no merges left."""
        merged = self._pieces_of(symbols, word_indices, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            best = np.minimum.reduceat(
                self._ranks[merged] << 32 | np.arange(len(symbols)), starts
            )
            has_pair = best >> 32 != _NO_RANK
            is_active = np.repeat(has_pair, np.diff(starts, append=len(symbols)))
            yield symbols[~is_active], word_indices[~is_active]

            left = best[has_pair] & 0xFFFFFFFF
            symbols[left], is_active[left + 1] = merged[left], False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_indices = word_indices[active]
            merged = merged[active]
            left = np.searchsorted(active, left)
            stale_positions = np.concatenate([left[left > 0] - 1, left])
            merged[stale_positions] = self._pieces_of(
                symbols, word_indices, stale_positions
            )

    def _pieces_of(
        self, symbols: np.ndarray, word_indices: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the piece id formed by each symbol at ``left`` and the next symbol in its word, or -1 if none."""
        right = np.minimum(left + 1, len(symbols) - 1)
        pairs = symbols[left] << 32 | symbols[right]
        table_indices = np.searchsorted(self._pairs, pairs)
        is_mergeable = (
            (self._pairs[table_indices] == pairs)
            & (word_indices[left] == word_indices[right])
            & (left < right)
        )
        return np.where(is_mergeable, self._merged[table_indices], -1)

    @functools.cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.tolist(),
                zip(self._ranks[self._merged].tolist(), self._merged.tolist()),
            )
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long word in the same order as ``_merge_in_rounds``. -1 marks removed symbols and the word's end."""
        count, merges = len(symbols), self._merges
        symbols.append(-1)
        next_index = list(range(1, count + 2))
        prev_index = [count, *range(count)]

        def find_merge(left: int) -> tuple[int, int] | None:
            return (
                merges.get(symbols[left] << 32 | symbols[next_index[left]])
                if symbols[left] >= 0
                else None
            )

        heap = [
            merge[0] << 32 | left
            for left in range(count)
            if (merge := find_merge(left))
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if (merge := find_merge(left)) and merge[0] == rank:
                right = next_index[left]
                symbols[left], symbols[right] = merge[1], -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for position in (prev_index[left], left):
                    if merge := find_merge(position):
                        heapq.heappush(heap, merge[0] << 32 | position)
        return [symbol for symbol in symbols if symbol >= 0]

    def _with_byte_fallback(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each out-of-vocabulary character with the piece ids of its UTF-8 bytes."""
        code_points = symbols - self.size
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        utf8_bytes = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, np.repeat(word_indices, widths)

    def _without_control_ids(self, encoded: Ragged) -> Ragged:
        """Drop control ids and map out-of-vocabulary ids to unknown. A UTF-8 sequence cannot span a control id."""
        ids = encoded.values
        ids = np.where(
            (ids < 0) | (ids >= self.size), int(np.argmax(self._kinds == _UNKNOWN)), ids
        )
        control_positions = np.flatnonzero((self._kinds == _CONTROL)[ids])
        next_positions = control_positions[control_positions + 1 < len(ids)] + 1
        ids[next_positions[np.isin(ids[next_positions], self._byte_ids[0x80:0xC0])]] = (
            self.size
        )
        return Ragged(
            np.delete(ids, control_positions),
            encoded.bounds - np.searchsorted(control_positions, encoded.bounds),
        )


def _separable_bytes(pieces: list[bytes]) -> np.ndarray:
    """Return a mask of byte pairs that span a character boundary and occur in no piece, so no merge can cross them."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for first, second in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        separable[first, second] = False
    return separable


def _require_supported(
    piece_types: np.ndarray,
    trainer_spec: dict,
    normaliser_spec: dict,
    denormaliser_spec: dict,
) -> None:
    checks = {
        "is not a BPE model": trainer_spec.get(_ALGORITHM) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
        "has user-defined or unused pieces": not np.isin(
            piece_types, [_NORMAL, _UNKNOWN, _CONTROL, _BYTE]
        ).all(),
        "rewrites characters": normaliser_spec.get(_CHARACTER_MAP)
        or denormaliser_spec.get(_CHARACTER_MAP),
        "collapses white space": normaliser_spec.get(_COLLAPSE_SPACES, 1),
        "does not mark spaces before words": trainer_spec.get(_SPACE_AS_SUFFIX)
        or not normaliser_spec.get(_ESCAPE_SPACES, 1),
    }
    if reasons := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {', '.join(reasons)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            value, offset = message[offset : offset + size], offset + size
            yield field_number, (
                struct.unpack("<f", value)[0] if wire_type == 5 else value
            )
