"""Terrain analysis on each pixel's 3x3 neighbourhood: spikes, summits, slopes and hillshade."""

import functools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats.png import OPAQUE
from hypsomap.functions.cells import cell_name_for_pixel
from hypsomap.grid import MAX_ALTITUDE, MOSAIC_LEVELS, VOID, Grid
from hypsomap.operators.pixels import assign_tiles, expand_levels
from hypsomap.operators.tiling import (
    IMAGE_FIELDS,
    POSITION_FIELDS,
    with_layer_key,
    to_image_record,
)
from hypsomap.operators.windows import (
    NEIGHBOUR_OFFSETS_8,
    NEIGHBOUR_OFFSETS_4,
    Window,
    Windows,
    with_cell_name,
)

# Distance in metres between a pixel's northern and southern neighbours at 120 pixels per degree.
NEIGHBOUR_SPAN_M = 1853.2

_ALTITUDE_SENTINEL = 1 << 15


def find_spikes(
    rasters: DataFrame,
    threshold_m: int = 500,
    min_neighbours: int = 3,
    grid: Grid = Grid(),
) -> DataFrame:
    """Find valid pixels more than ``threshold_m`` above or below all their valid neighbours.

    ``replacement`` is the lower median of those neighbours.
    """

    def detect_spikes(window):
        nodata_last = np.where(
            window.altitude > VOID, window.altitude, _ALTITUDE_SENTINEL
        )
        highest = functools.reduce(
            np.maximum, (window.shifted(*offset) for offset in NEIGHBOUR_OFFSETS_8)
        )
        lowest = functools.reduce(
            np.minimum,
            (window.shifted(*offset, nodata_last) for offset in NEIGHBOUR_OFFSETS_8),
        )
        excess = np.maximum(window.own - highest, lowest - window.own)
        is_outlier = (excess > threshold_m) & (window.own > VOID)
        neighbours = np.sort(
            [
                window.shifted(*offset, nodata_last)[is_outlier]
                for offset in NEIGHBOUR_OFFSETS_8
            ],
            axis=0,
        )
        n_known = (neighbours < _ALTITUDE_SENTINEL).sum(axis=0)
        yield {
            **window.positions(is_outlier),
            "altitude": window.own[is_outlier],
            "excess": excess[is_outlier],
            "replacement": neighbours[(n_known - 1) // 2, np.arange(len(n_known))],
            "n_known": n_known,
        }

    return (
        Windows.of(rasters, grid, halo=1)
        .map(
            detect_spikes,
            "gy int, gx int, altitude int, excess int, replacement int, n_known int",
        )
        .filter(f"n_known >= {min_neighbours}")
        .withColumns(
            {
                "cell": cell_name_for_pixel(grid),
                "kind": F.expr("if(altitude > replacement, 'spike', 'pit')"),
            }
        )
        .selectExpr("gy", "gx", "cell", "altitude", "kind", "excess", "replacement")
    )


def find_highest_summits(
    rasters: DataFrame,
    per_tile: int = 10,
    levels: Sequence[int] = MOSAIC_LEVELS,
    grid: Grid = Grid(),
) -> DataFrame:
    """Return the top ``per_tile`` summits of each mosaic tile by altitude, with their rank in ``place``.

    A summit is a pixel whose eight neighbours are all valid and lower. A coarse tile's top summits are a subset
    of the top summits of its full-resolution tiles, so only those are ranked.
    """

    def select_top_summits(window):
        neighbours = [window.shifted(*offset) for offset in NEIGHBOUR_OFFSETS_8]
        highest = functools.reduce(np.maximum, neighbours)
        lowest = functools.reduce(np.minimum, neighbours)
        is_summit = (
            (window.own > np.maximum(highest, 0))
            & (window.own <= MAX_ALTITUDE)
            & (lowest > VOID)
        )
        summits = {**window.positions(is_summit), "altitude": window.own[is_summit]}
        top_indices = np.argsort(-summits["altitude"], kind="stable")[:per_tile]
        yield {name: values[top_indices] for name, values in summits.items()}

    candidates = Windows.of(rasters, grid, grid.tile_size, halo=1).map(
        select_top_summits, "gy int, gx int, altitude int"
    )
    rank_sql = "row_number() OVER (PARTITION BY z, tile_y, tile_x ORDER BY altitude DESC, gy, gx) AS place"
    return (
        assign_tiles(expand_levels(candidates, levels), grid.tile_size)
        .selectExpr("z", "tile_y", "tile_x", rank_sql, "gy", "gx", "altitude")
        .filter(f"place <= {per_tile}")
    )


def summarise_slopes(
    rasters: DataFrame, steep_degrees: float = 15, grid: Grid = Grid()
) -> DataFrame:
    """Compute slope (in degrees) and aspect statistics for the land pixels of each cell."""

    def summarise_window(window):
        has_gradient, east_gradient, north_gradient = _compute_gradient(window)
        for origin, cell in window.cells():
            is_measured = has_gradient[cell] & (window.own[cell] > 0)
            if is_measured.any():
                p = east_gradient[cell][is_measured]
                q = north_gradient[cell][is_measured]
                slope = np.degrees(np.arctan(np.sqrt(p * p + q * q)))
                yield {
                    **origin,
                    "n_measured": len(slope),
                    "mean_slope": slope.mean(),
                    "max_slope": slope.max(),
                    "n_steep": np.count_nonzero(slope >= steep_degrees),
                    "n_north_facing": np.count_nonzero(q < 0),
                    "n_south_facing": np.count_nonzero(q > 0),
                }

    schema = (
        "gy int, gx int, n_measured bigint, mean_slope double, max_slope double,"
        " n_steep bigint, n_north_facing bigint, n_south_facing bigint"
    )
    return with_cell_name(
        Windows.of(rasters, grid, halo=1).map(summarise_window, schema), grid
    )


def render_hillshade(rasters: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Render full-resolution greyscale hillshade tiles, lit from the north-west at an elevation of 45 degrees."""

    def render_tile(window):
        has_gradient, p, q = _compute_gradient(window)
        if has_gradient.any():
            shade = np.maximum(
                0, (np.sqrt(0.5) + p / 2 - q / 2) / np.sqrt(1 + p * p + q * q)
            )
            grey = (255 * shade + 0.5).astype(np.uint32)
            yield {
                **window.tile,
                **to_image_record((grey * 0x01010100 | OPAQUE) * has_gradient),
            }

    tiles = Windows.of(rasters, grid, grid.tile_size, halo=1).map(
        render_tile, f"{POSITION_FIELDS}, {IMAGE_FIELDS}"
    )
    return with_layer_key(tiles, "hillshade")


def _compute_gradient(window: Window) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a validity mask and the eastward and northward gradients, as rise per metre.

    The gradient is valid where a pixel and its 4-connected neighbours all have data.
    """
    north, west, east, south = (
        window.shifted(*offset) for offset in NEIGHBOUR_OFFSETS_4
    )
    is_valid = (
        functools.reduce(np.minimum, (window.own, north, west, east, south)) > VOID
    )
    latitude = 90 - (window.top + np.arange(window.size)[:, None]) / window.grid.step
    span_m = NEIGHBOUR_SPAN_M * (120 / window.grid.step)
    return (
        is_valid,
        (east - west) / (span_m * np.cos(np.radians(latitude))),
        (north - south) / span_m,
    )
