"""Compute the viewshed of a mast on each cell's highest point."""

import functools
import math

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.grid import MAX_ALTITUDE, VOID, Grid
from hypsomap.operators.windows import Windows
from hypsomap.runtime.session import get_shuffle_partitions
from hypsomap.runtime.tasks import Record

# Drop in metres due to the Earth's curvature at a distance of 1/120 degree; it grows quadratically with distance.
_CURVATURE_DROP_M = 0.0674
_CURVATURE_DROP_STEP = 120


def compute_summit_viewsheds(
    rasters: DataFrame, mast_m: float, reach: int, grid: Grid = Grid()
) -> DataFrame:
    """Return one row per cell with land: its summit, and ``n_targets`` and ``n_visible`` within ``reach`` pixels.

    Visible pixels are run-length encoded from west to east as ``starts`` and ``lengths``, where ``starts`` are
    row-major indices into the square centred on the summit. Windows have a halo of ``reach``, so a single
    shuffle provides all the terrain in range of each mast.
    """
    curvature_drop = _CURVATURE_DROP_M * (_CURVATURE_DROP_STEP / grid.step) ** 2

    def compute_viewsheds(window):
        for origin, cell in window.cells():
            valid_altitudes = np.where(
                window.own[cell] <= MAX_ALTITUDE, window.own[cell], 0
            )
            if (altitude := int(valid_altitudes.max())) <= 0:
                continue
            row, column = np.unravel_index(
                valid_altitudes.argmax(), valid_altitudes.shape
            )
            gy = origin["gy"] + int(row)
            gx = origin["gx"] + int(column)
            terrain = window.altitude[gy - window.top :, gx - window.left :][
                : 2 * reach + 1, : 2 * reach + 1
            ]
            dy, dx = np.ogrid[-reach : reach + 1, -reach : reach + 1]
            corrected = terrain - curvature_drop * (
                dy**2 + (dx * math.cos(math.radians(90 - gy / grid.step))) ** 2
            )
            n_targets, visible = _compute_visibility(
                np.where(terrain > VOID, corrected, np.nan).ravel(),
                altitude + mast_m,
                reach,
            )
            yield {
                "gy": gy,
                "gx": gx,
                "altitude": altitude,
                "n_targets": n_targets,
                **_run_length_encode(visible, 2 * reach + 1),
            }

    schema = "gy int, gx int, altitude int, n_targets bigint, n_visible bigint, starts array<int>, lengths array<int>"
    return Windows.of(rasters, grid, halo=reach).map(compute_viewsheds, schema)


def visible_pixels(viewsheds: DataFrame, reach: int) -> DataFrame:
    """Return every pixel visible from at least one mast, with the number of such masts in ``n_masts``.

    Only runs are shuffled. The count is a running sum along each pixel row: +1 at the start of a run and -1
    just past its end. The world width bounds the size of each group. Each run explodes into many pixels, so
    the partition count is fixed to prevent coalescing by byte size.
    """
    side = 2 * reach + 1
    window_spec = "OVER (PARTITION BY gy ORDER BY edge)"
    runs = viewsheds.selectExpr(
        "gy", "gx", "inline(arrays_zip(starts, lengths)) AS (place, length)"
    )
    return (
        runs.selectExpr(
            f"int(gy + place div {side} - {reach}) AS gy",
            f"gx + place % {side} - {reach} AS gx",
            "length",
        )
        .repartition(get_shuffle_partitions(viewsheds.sparkSession), "gy")
        .selectExpr("gy", "stack(2, gx, 1, gx + length, -1) AS (edge, rise)")
        .selectExpr(
            "gy",
            "edge",
            f"lead(edge) {window_spec} AS next_edge",
            f"int(sum(rise) {window_spec}) AS n_masts",
        )
        .filter("n_masts > 0 AND edge < next_edge")
        .selectExpr("gy", "explode(sequence(edge, next_edge - 1)) AS gx", "n_masts")
    )


def _run_length_encode(visible: np.ndarray, side: int) -> Record:
    indices = np.sort(visible)
    run_starts = np.flatnonzero(
        (np.diff(indices, prepend=-1) != 1) | (indices % side == 0)
    )
    lengths = np.diff(run_starts, append=len(indices)).astype(np.int32)
    return {
        "n_visible": len(indices),
        "starts": indices[run_starts],
        "lengths": lengths,
    }


def _compute_visibility(
    heights: np.ndarray, observer_height: float, reach: int
) -> tuple[int, np.ndarray]:
    """Return the number of targets and the indices of the visible ones.

    Missing heights are NaN; they neither count as targets nor block the line of sight.
    """
    n_targets, visible = 0, [np.empty(0, np.int32)]
    for n, (targets, intermediates) in enumerate(_build_sight_lines(reach), start=1):
        line_of_sight = (
            observer_height
            + (heights[targets, None] - observer_height) * np.arange(1, n) / n
        )
        is_valid = ~np.isnan(heights[targets])
        n_targets += np.count_nonzero(is_valid)
        visible.append(
            targets[is_valid & ~(heights[intermediates] > line_of_sight).any(axis=1)]
        )
    return n_targets, np.concatenate(visible)


@functools.lru_cache(maxsize=1)
def _build_sight_lines(reach: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each Chebyshev distance from the centre, return the target pixels and the pixels along each sight line."""
    side = 2 * reach + 1
    dy, dx = (
        offsets.ravel().astype(np.int32)
        for offsets in np.mgrid[-reach : reach + 1, -reach : reach + 1]
    )
    distance = np.where(dy**2 + dx**2 <= reach**2, np.maximum(abs(dy), abs(dx)), 0)
    lines = []
    for n in range(1, reach + 1):
        targets, k = np.flatnonzero(distance == n).astype(np.int32), np.arange(
            1, n, dtype=np.int32
        )
        rows, columns = (
            (2 * k * offsets[targets, None] + n) // (2 * n) + reach
            for offsets in (dy, dx)
        )
        lines.append((targets, rows * side + columns))
    return lines
