"""Reproject world pixels into Web Mercator tiles.

Resampling is nearest-neighbour. The projection is separable, so each zoom level is defined by the world rows
and world columns that it samples. Only those are shuffled, and each only once: where the map upsamples the
terrain, pixels are repeated in the task that renders the tile.
"""

import functools
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.functions import colours
from hypsomap.grid import MERCATOR_LEVELS, TILE_POSITION, Grid
from hypsomap.operators.patches import (
    RASTER_COLUMNS,
    Patch,
    paste_altitudes,
    extract_world_patch,
)
from hypsomap.operators.rasters import rebalance_rasters
from hypsomap.operators.tiling import (
    IMAGE_FIELDS,
    POSITION_FIELDS,
    TILE_PIECE_SCHEMA,
    with_layer_key,
    filter_by_positions,
    to_image_record,
)
from hypsomap.runtime.tasks import map_groups, map_rows, derive_schema


class _AxisMapping(NamedTuple):
    """Mapping from tile pixels to world lines (rows or columns) along one axis.

    ``shown`` lists the sampled world lines, and ``by_tile`` holds an index into it for each pixel of each tile.
    """

    shown: np.ndarray
    by_tile: np.ndarray

    def select(self, start: int, count: int) -> tuple[int, np.ndarray]:
        """Find the sampled lines in ``[start, start + count)``; return the first index and their offsets from ``start``."""
        first, stop = np.searchsorted(self.shown, (start, start + count))
        return int(first), self.shown[first:stop] - start

    def tiles(self, first: int, count: int) -> Iterator[tuple[int, int, int]]:
        """Yield the tile index, first line and line count of each tile that overlaps this range of sampled lines."""
        start, stop = np.searchsorted(
            self.by_tile.ravel(), (first, first + count)
        ).tolist()
        tile_size = self.by_tile.shape[1]
        for tile in range(start // tile_size, (stop - 1) // tile_size + 1):
            lines = self.by_tile[tile]
            yield tile, int(lines[0]), int(lines[-1] - lines[0]) + 1


@functools.lru_cache(maxsize=32)
def _build_axis_mappings(z: int, grid: Grid) -> tuple[_AxisMapping, _AxisMapping]:
    fraction = (np.arange(grid.tile_size << z) + 0.5) / (grid.tile_size << z)
    latitude = np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * fraction))))

    def build_mapping(degrees: np.ndarray) -> _AxisMapping:
        sampled_lines, inverse_indices = np.unique(
            np.floor(degrees * grid.step + 0.5).astype(np.int64), return_inverse=True
        )
        return _AxisMapping(sampled_lines, inverse_indices.reshape(-1, grid.tile_size))

    return build_mapping(90 - latitude), build_mapping(fraction * 360)


def explode_cells_to_mercator_tiles(
    cells: DataFrame, levels: Sequence[int] = MERCATOR_LEVELS, grid: Grid = Grid()
) -> DataFrame:
    """Explode each cell into one row per Mercator tile that samples its pixels. Raster content is not required."""

    def get_tile_indices(axis: _AxisMapping, start: int) -> list[int]:
        first, lines = axis.select(start, grid.step)
        return (
            [tile for tile, _, _ in axis.tiles(first, len(lines))] if len(lines) else []
        )

    def explode_cell(cell):
        for z in levels:
            for y, x in itertools.product(
                *map(
                    get_tile_indices,
                    _build_axis_mappings(z, grid),
                    grid.origin(cell["lat"], cell["lon"]),
                )
            ):
                yield {**cell, "z": z, "tile_y": y, "tile_x": x}

    return map_rows(cells, explode_cell, derive_schema(cells, plus=POSITION_FIELDS))


def render_mercator_tiles(
    rasters: DataFrame,
    levels: Sequence[int] = MERCATOR_LEVELS,
    grid: Grid = Grid(),
    only: DataFrame | None = None,
) -> DataFrame:
    """Render the ``mercator`` tiles that contain terrain, for all ``levels`` in one shuffle.

    If ``only`` is given, rendering is restricted to those tile positions.
    """

    def split_raster(raster):
        top, left, values = extract_world_patch(raster, grid)
        for z in levels:
            y_axis, x_axis = _build_axis_mappings(z, grid)
            (first_row, rows), (first_column, columns) = y_axis.select(
                top, grid.step
            ), x_axis.select(left, grid.step)
            if not len(rows) or not len(columns):
                continue
            sampled_patch = Patch(first_row, first_column, values[rows][:, columns])
            for y, tile_top, height in y_axis.tiles(first_row, len(rows)):
                for x, tile_left, width in x_axis.tiles(first_column, len(columns)):
                    yield sampled_patch.within(
                        tile_top, tile_left, height, width
                    ).record(z=z, tile_y=y, tile_x=x)

    def render_tile(tile, pieces):
        y_axis, x_axis = _build_axis_mappings(tile["z"], grid)
        rows, columns = (
            lines - lines[0]
            for lines in (
                y_axis.by_tile[tile["tile_y"]],
                x_axis.by_tile[tile["tile_x"]],
            )
        )
        sampled_colours = colours.colourise_altitudes(
            paste_altitudes(pieces, max(rows[-1], columns[-1]) + 1)
        )
        yield {
            **tile,
            **to_image_record(sampled_colours.take(columns, axis=1).take(rows, axis=0)),
        }

    pieces = filter_by_positions(
        map_rows(
            rebalance_rasters(rasters).select(*RASTER_COLUMNS),
            split_raster,
            TILE_PIECE_SCHEMA,
        ),
        only,
    )
    return with_layer_key(
        map_groups(
            pieces, TILE_POSITION, render_tile, f"{POSITION_FIELDS}, {IMAGE_FIELDS}"
        ),
        "mercator",
    )
