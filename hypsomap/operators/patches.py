"""Shuffle pixels between tasks as rectangular patches.

A task splits its patch into one piece per destination block, Spark shuffles the pieces by block key, and
the receiving task pastes them onto a canvas. The pieces of a block never overlap, so group size is bounded
by the block's area regardless of input skew.
"""

import functools
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hypsomap.formats.samples import decode_raster, resample
from hypsomap.grid import ABSENT, Grid
from hypsomap.runtime.tasks import Record

PIECE_FIELDS = "top int, left int, width int, packed_rows int, data binary"
RASTER_COLUMNS = ("lat", "lon", "side", "content")

# Compression is not worthwhile when more than this fraction of a piece's rows differ from the previous row.
_MAX_DISTINCT_ROW_RATIO = 0.875


class Patch(NamedTuple):
    """A 2D array of values and the position of its top-left pixel."""

    top: int
    left: int
    values: np.ndarray

    def thin(self, factor: int) -> "Patch":
        """Downsample to the centre pixel of each ``factor`` x ``factor`` block, scaling the position to match."""
        row = (factor // 2 - self.top) % factor
        column = (factor // 2 - self.left) % factor
        values = self.values[row::factor, column::factor]
        return Patch((self.top + row) // factor, (self.left + column) // factor, values)

    def within(self, top: int, left: int, height: int, width: int) -> "Patch":
        """Clip the patch to a rectangle. The result is positioned relative to the rectangle and may be empty."""
        rows = slice(max(top - self.top, 0), max(top + height - self.top, 0))
        columns = slice(max(left - self.left, 0), max(left + width - self.left, 0))
        return Patch(
            max(self.top - top, 0), max(self.left - left, 0), self.values[rows, columns]
        )

    def cut(self, size: int, halo: int = 0) -> Iterator[tuple[int, int, "Patch"]]:
        """Yield the row, column and piece for each block of ``size``, padded by ``halo``, that the patch overlaps."""
        if not self.values.size:
            return
        height, width = self.values.shape
        padded_size = size + 2 * halo
        for y in range(
            (self.top - halo) // size, (self.top + height - 1 + halo) // size + 1
        ):
            for x in range(
                (self.left - halo) // size, (self.left + width - 1 + halo) // size + 1
            ):
                yield y, x, self.within(
                    y * size - halo, x * size - halo, padded_size, padded_size
                )

    def record(self, **shuffle_key) -> Record:
        """Serialise the patch as a row keyed by ``shuffle_key``. If ``packed_rows`` is 0, ``data`` is uncompressed."""
        (height, width), compressed = self.values.shape, _compress_altitudes(
            self.values
        )
        content = {
            "packed_rows": height if compressed else 0,
            "data": compressed or self.values.tobytes(),
        }
        return {
            **shuffle_key,
            "top": self.top,
            "left": self.left,
            "width": width,
            **content,
        }

    def tile_pieces(self, z: int, tile_size: int) -> Iterator[Record]:
        """Split the patch into one serialised row per overlapping tile at zoom level ``z``."""
        return (
            piece.record(z=z, tile_y=y, tile_x=x) for y, x, piece in self.cut(tile_size)
        )


def extract_world_patch(raster: Record, grid: Grid) -> Patch:
    """Return the world pixels that belong to a cell, downcast to 16 bits."""
    samples = resample(decode_raster(raster), grid.side)[: grid.step, : grid.step]
    return Patch(*grid.origin(raster["lat"], raster["lon"]), samples.astype(np.int16))


def paste(pieces: pa.Table, canvas: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Deserialise pieces with values of ``dtype`` and write them to ``canvas`` in place."""
    columns = (
        pieces[name].to_pylist()
        for name in ("top", "left", "width", "packed_rows", "data")
    )
    for top, left, width, packed_rows, data in zip(*columns):
        if data:
            values = (
                _decompress_altitudes(data, packed_rows, width)
                if packed_rows
                else np.frombuffer(data, dtype).reshape(-1, width)
            )
            canvas[top : top + len(values), left : left + width] = values
    return canvas


def paste_altitudes(pieces: pa.Table, side: int) -> np.ndarray:
    """Assemble pieces into a square altitude array, with ``ABSENT`` for uncovered pixels."""
    return paste(pieces, np.full((side, side), ABSENT, np.int32), np.int16)


def block_reduce(values: np.ndarray, factor: int, reducer: np.ufunc) -> np.ndarray:
    """Reduce each ``factor`` x ``factor`` block to a single value."""
    rows = functools.reduce(
        reducer, (values[offset::factor] for offset in range(factor))
    )
    return functools.reduce(
        reducer, (rows[:, offset::factor] for offset in range(factor))
    )


def _compress_altitudes(values: np.ndarray) -> bytes | None:
    """Drop consecutive duplicate rows and columns and compress the rest. Return None if too few rows repeat.

    A raster upsampled to a finer grid would otherwise be shuffled at up to 100 times its original size. The
    remaining values are delta-encoded along both axes, then zigzag-encoded so that most high bytes are 0.
    """
    if values.dtype != np.int16 or not values.size:
        return None
    is_new_row = np.append(True, (values[1:] != values[:-1]).any(axis=1))
    if np.count_nonzero(is_new_row) > _MAX_DISTINCT_ROW_RATIO * len(values):
        return None
    rows = values[is_new_row]
    is_new_column = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))
    deltas = rows[:, is_new_column]
    deltas[1:] -= deltas[:-1]
    deltas[:, 1:] -= deltas[:, :-1]
    byte_planes = (
        (deltas << 1 ^ deltas >> 15)
        .ravel()
        .astype("<i2")
        .view(np.uint8)
        .reshape(-1, 2)
        .T
    )
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return (
        compressor.compress(
            is_new_row.tobytes() + is_new_column.tobytes() + byte_planes.tobytes()
        )
        + compressor.flush()
    )


def _decompress_altitudes(data: bytes, height: int, width: int) -> np.ndarray:
    content = np.frombuffer(zlib.decompress(data), np.uint8)
    is_new_row, is_new_column, byte_planes = np.split(content, [height, height + width])
    rows, columns = (
        flags.cumsum(dtype=np.intp) - 1 for flags in (is_new_row, is_new_column)
    )
    low_bytes, high_bytes = byte_planes.reshape(2, rows[-1] + 1, -1).astype(np.int32)
    deltas = (high_bytes << 7 | low_bytes >> 1) ^ -(low_bytes & 1)
    return (
        deltas.cumsum(axis=0)
        .cumsum(axis=1)
        .astype(np.int16)
        .take(columns, axis=1)
        .take(rows, axis=0)
    )
