"""Partition the world raster into overlapping square windows for neighbourhood operations.

Each pixel is owned by one window and replicated into the margin, or *halo*, of adjacent windows. A task can
then process its window without handling cell boundaries, at the cost of one shuffle of the terrain.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.functions.cells import cell_name_for_pixel
from hypsomap.grid import ABSENT, Grid
from hypsomap.operators.patches import (
    PIECE_FIELDS,
    RASTER_COLUMNS,
    paste_altitudes,
    extract_world_patch,
)
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import (
    Columns,
    Record,
    to_numpy_columns,
    map_cogroups,
    map_groups,
    map_rows,
)

BLOCK = ("block_y", "block_x")
BLOCK_FIELDS = "block_y int, block_x int"

# (dy, dx) offsets of a pixel's neighbours, in row-major order.
NEIGHBOUR_OFFSETS_4 = ((-1, 0), (0, -1), (0, 1), (1, 0))
NEIGHBOUR_OFFSETS_8 = (
    (-1, -1),
    (-1, 0),
    (-1, 1),
    (0, -1),
    (0, 1),
    (1, -1),
    (1, 0),
    (1, 1),
)

# Large enough for efficient NumPy vectorisation, small enough to fit in the CPU cache.
_BLOCK_PIXELS = 480


def get_default_block_size(grid: Grid) -> int:
    """Return the default window size in pixels, aligned to a whole number of cells."""
    return max(1, _BLOCK_PIXELS // grid.step) * grid.step


@dataclass(frozen=True)
class Window:
    """The ``altitude`` array for one block of the world raster, padded by ``halo`` pixels on each side."""

    block_y: int
    block_x: int
    size: int
    halo: int
    grid: Grid
    altitude: np.ndarray

    @property
    def top(self) -> int:
        return self.block_y * self.size

    @property
    def left(self) -> int:
        return self.block_x * self.size

    @property
    def block(self) -> Record:
        return {"block_y": self.block_y, "block_x": self.block_x}

    @property
    def tile(self) -> Record:
        """The matching full-resolution tile position. Valid only if the window size equals the tile size."""
        return {"z": 0, "tile_y": self.block_y, "tile_x": self.block_x}

    @property
    def own(self) -> np.ndarray:
        return self.shifted(0, 0)

    @property
    def closed(self) -> np.ndarray:
        """The owned pixels plus the next row and column, shared with the blocks to the south and east."""
        return self.altitude[
            self.halo : self.halo + self.size + 1, self.halo : self.halo + self.size + 1
        ]

    def shifted(self, dy: int, dx: int, values: np.ndarray | None = None) -> np.ndarray:
        """Return the altitude (or same-shaped ``values``) at offset ``(dy, dx)`` from each owned pixel."""
        values = self.altitude if values is None else values
        top, left = self.halo + dy, self.halo + dx
        return values[top : top + self.size, left : left + self.size]

    def positions(self, mask: np.ndarray) -> Columns:
        """Return ``gy`` and ``gx`` of the owned pixels selected by ``mask``, in row-major order."""
        rows, columns = np.nonzero(mask)
        return {"gy": rows + self.top, "gx": columns + self.left}

    def cells(self) -> Iterator[tuple[Record, tuple[slice, slice]]]:
        """Yield the top-left pixel of each cell present in the window, with its slice of the owned pixels."""
        step = self.grid.step
        for row, column in (
            np.argwhere(self.own[::step, ::step] != ABSENT) * step
        ).tolist():
            yield {"gy": self.top + row, "gx": self.left + column}, np.s_[
                row : row + step, column : column + step
            ]


@dataclass(frozen=True)
class Windows:
    """Terrain split into pieces, each keyed by the block of its target window."""

    pieces: DataFrame
    grid: Grid
    size: int
    halo: int

    @classmethod
    def of(
        cls,
        rasters: DataFrame,
        grid: Grid = Grid(),
        size: int | None = None,
        halo: int = 0,
    ) -> "Windows":
        """Split rasters (one per cell) into windows of ``size`` world pixels, without wrapping around the globe."""
        size = size or get_default_block_size(grid)

        def split_raster(raster):
            for y, x, piece in extract_world_patch(raster, grid).cut(size, halo):
                if 0 <= y * size < grid.height and 0 <= x * size < grid.width:
                    yield piece.record(block_y=y, block_x=x)

        return cls(
            map_rows(
                rasters.select(*RASTER_COLUMNS),
                split_raster,
                f"{BLOCK_FIELDS}, {PIECE_FIELDS}",
            ),
            grid,
            size,
            halo,
        )

    def map(self, func: Callable[[Window], Iterable[Record]], schema: str) -> DataFrame:
        """Apply ``func`` to each window that contains terrain, even if only in its halo."""
        assemble = self._assembler()
        return map_groups(
            self.pieces,
            BLOCK,
            lambda block, pieces: func(assemble(block, pieces)),
            schema,
        )

    def map_with(
        self,
        df: DataFrame,
        func: Callable[[Window, Columns], Iterable[Record]],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but cogroup each window with the rows of ``df`` that share its block key."""
        assemble = self._assembler()

        def process_block(block, pieces, block_rows):
            return func(assemble(block, pieces), to_numpy_columns(block_rows))

        return map_cogroups(self.pieces, df, BLOCK, process_block, schema)

    def only(self, blocks: DataFrame) -> "Windows":
        """Filter to the windows whose block key appears in ``blocks``."""
        return replace(self, pieces=filter_by_blocks(self.pieces, blocks))

    def checkpoint(self) -> "Windows":
        """Checkpoint the pieces so that multi-pass jobs split the rasters only once."""
        return replace(self, pieces=checkpoint(self.pieces))

    def _assembler(self) -> Callable[[Record, pa.Table], Window]:
        grid, size, halo = self.grid, self.size, self.halo

        def assemble(block, pieces):
            return Window(
                **block,
                size=size,
                halo=halo,
                grid=grid,
                altitude=paste_altitudes(pieces, size + 2 * halo),
            )

        return assemble


def filter_by_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter rows to the given blocks. The broadcast is bounded, as the globe has no more blocks than cells."""
    return df.join(
        F.broadcast(blocks.select(*BLOCK).distinct()), list(BLOCK), "left_semi"
    )


def with_cell_name(df: DataFrame, grid: Grid) -> DataFrame:
    """Replace the ``gy`` and ``gx`` columns from ``Window.cells`` with the ``cell`` name."""
    return df.select(cell_name_for_pixel(grid).alias("cell"), "*").drop("gy", "gx")
