"""Contour line tracing with marching squares.

A *square* is a 2x2 group of non-void pixels. Its corners are numbered clockwise from the north-west, and
side ``n`` runs from corner ``n`` to the next.
"""

import functools

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.grid import MAX_ALTITUDE, VOID, Grid
from hypsomap.operators.windows import Window, Windows

CORNER_OFFSETS = np.array([(0, 0), (0, 1), (1, 1), (1, 0)])

_SEGMENT_SCHEMA = (
    "tile_y int, tile_x int, contour_m int, n_segments bigint, length_px double,"
    " from_y array<float>, from_x array<float>, to_y array<float>, to_x array<float>"
)


def get_square_corners(
    window: Window,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the four corner altitudes of each non-halo pixel's square, with their minimum and maximum."""
    corners = [window.shifted(*offset) for offset in CORNER_OFFSETS]
    return (
        corners,
        functools.reduce(np.minimum, corners),
        functools.reduce(np.maximum, corners),
    )


def run_marching_squares(
    is_high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's square index, start side and end side, given one row of four corners per square.

    A segment cuts off one run of consecutive high corners and keeps them on its left, so the segments of a line
    connect end to start.
    """
    square_idx, start_side = np.nonzero(~is_high & np.roll(is_high, -1, axis=1))
    is_second_high = is_high[square_idx, (start_side + 2) % 4]
    is_third_high = is_high[square_idx, (start_side + 3) % 4]
    return (
        square_idx,
        start_side,
        (start_side + 1 + is_second_high + (is_second_high & is_third_high)) % 4,
    )


def trace_contours(
    rasters: DataFrame, interval_m: int = 500, grid: Grid = Grid()
) -> DataFrame:
    """Return one row per full-resolution tile and contour level, with segment endpoints in tile pixel coordinates.

    Lines are traced half a metre below their contour level so that they never pass exactly through a pixel.
    """

    def trace_tile(window):
        corners, min_altitude, max_altitude = get_square_corners(window)
        rows, columns = np.nonzero(
            (min_altitude > VOID)
            & (min_altitude // interval_m < max_altitude // interval_m)
        )
        altitudes = np.stack([corner[rows, columns] for corner in corners], axis=1)
        min_altitude = min_altitude[rows, columns]
        max_altitude = max_altitude[rows, columns]
        origins = np.stack([rows, columns], axis=1)
        for level in range(
            interval_m, min(MAX_ALTITUDE, max_altitude.max(initial=0)) + 1, interval_m
        ):
            crossed_idx = np.flatnonzero(
                (min_altitude < level) & (max_altitude >= level)
            )
            if len(crossed_idx):
                square_idx, *sides = run_marching_squares(
                    altitudes[crossed_idx] >= level
                )
                square_idx = crossed_idx[square_idx]
                start, end = (
                    origins[square_idx]
                    + _interpolate_crossing(altitudes, square_idx, side, level - 0.5)
                    for side in sides
                )
                yield {
                    **window.tile,
                    "contour_m": level,
                    "n_segments": len(square_idx),
                    "length_px": np.hypot(*(end - start).T).sum(),
                    **dict(
                        zip(
                            ("from_y", "from_x", "to_y", "to_x"),
                            np.vstack([start.T, end.T]).astype("f4", "C"),
                        )
                    ),
                }

    return Windows.of(rasters, grid, grid.tile_size, halo=1).map(
        trace_tile, _SEGMENT_SCHEMA
    )


def _interpolate_crossing(
    altitudes: np.ndarray, square_idx: np.ndarray, side: np.ndarray, level: float
) -> np.ndarray:
    next_corner = (side + 1) % 4
    fraction = (level - altitudes[square_idx, side]) / (
        altitudes[square_idx, next_corner] - altitudes[square_idx, side]
    )
    return CORNER_OFFSETS[side] + fraction[:, None] * (
        CORNER_OFFSETS[next_corner] - CORNER_OFFSETS[side]
    )
