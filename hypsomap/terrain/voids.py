"""Fill voids iteratively from their boundaries inwards.

In each round, every unfilled void pixel with a valid neighbour takes the mean of its valid neighbours. Values
propagate at most one pixel per round, so a block with a halo of ``rounds_per_pass`` pixels can run that many
rounds independently. Only the unfilled voids and the pixels filled in the last round carry over to the next
pass; the rest of the terrain is not needed.
"""

import functools
import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsomap.formats.samples import rounded_mean
from hypsomap.functions.cells import cell_name_for_pixel
from hypsomap.grid import ABSENT, VOID, Grid
from hypsomap.operators.windows import (
    NEIGHBOUR_OFFSETS_8,
    BLOCK,
    Windows,
    get_default_block_size,
)
from hypsomap.runtime.storage import checkpoint_and_aggregate
from hypsomap.runtime.tasks import to_numpy_columns, map_groups


def fill_voids(
    rasters: DataFrame,
    grid: Grid = Grid(),
    size: int | None = None,
    rounds_per_pass: int = 128,
) -> DataFrame:
    """Return one row per void pixel with its new ``altitude`` and ``fill_round``, both null if it is never filled."""
    size = size or get_default_block_size(grid)

    def select_voids_and_neighbours(window):
        is_void = window.altitude == VOID
        near_void = functools.reduce(
            np.logical_or,
            (
                window.shifted(*offset, is_void)
                for offset in ((0, 0), *NEIGHBOUR_OFFSETS_8)
            ),
        )
        is_selected = near_void & (window.own != ABSENT)
        yield {**window.positions(is_selected), "altitude": window.own[is_selected]}

    active_pixels = Windows.of(rasters, grid, size, halo=1).map(
        select_voids_and_neighbours, "gy int, gx int, altitude int"
    )
    filled_dfs = []
    for rounds_done in itertools.count(0, rounds_per_pass):
        in_last_round = f"fill_round = {rounds_done + rounds_per_pass}"
        voids, metrics = checkpoint_and_aggregate(
            _run_fill_rounds(active_pixels, size, rounds_per_pass, rounds_done),
            n_last=F.expr(f"count_if({in_last_round})"),
        )
        if not metrics["n_last"]:
            break
        filled_dfs.append(voids.filter("fill_round > 0"))
        active_pixels = voids.filter(f"fill_round = 0 OR {in_last_round}").drop(
            "fill_round"
        )

    return (
        functools.reduce(DataFrame.unionByName, filled_dfs, voids)
        .withColumn("cell", cell_name_for_pixel(grid))
        .selectExpr(
            "gy",
            "gx",
            "cell",
            f"nullif(altitude, {VOID}) AS altitude",
            "nullif(fill_round, 0) AS fill_round",
        )
    )


def _run_fill_rounds(
    active_pixels: DataFrame, size: int, n_rounds: int, rounds_done: int
) -> DataFrame:
    """Return the voids in ``active_pixels`` after ``n_rounds`` more rounds; unfilled ones have a ``fill_round`` of 0."""
    padding = n_rounds + 1
    width = size + 2 * padding
    flat_offsets = np.array([dy * width + dx for dy, dx in NEIGHBOUR_OFFSETS_8])[
        :, None
    ]

    def fill_block(block, rows):
        pixels = to_numpy_columns(rows)
        y = pixels["gy"] - block["block_y"] * size
        x = pixels["gx"] - block["block_x"] * size
        flat_index = (y + padding) * width + x + padding
        is_void = pixels["altitude"] == VOID
        is_block_void = is_void & (y // size == 0) & (x // size == 0)
        if not is_block_void.any():
            return
        altitude = np.full(width * width, ABSENT, np.int32)
        fill_round = np.zeros(width * width, np.int32)
        altitude[flat_index] = pixels["altitude"]
        candidates = flat_index[is_void]
        for round_number in range(rounds_done + 1, rounds_done + n_rounds + 1):
            candidates = candidates[
                (altitude[candidates + flat_offsets] > VOID).any(axis=0)
            ]
            if not len(candidates):
                break
            neighbours = candidates + flat_offsets
            has_value = altitude[neighbours] > VOID
            altitude[candidates] = rounded_mean(
                (altitude[neighbours] * has_value).sum(axis=0), has_value.sum(axis=0)
            )
            fill_round[candidates] = round_number
            candidates = np.unique(neighbours[altitude[neighbours] == VOID])
        yield {
            "gy": pixels["gy"][is_block_void],
            "gx": pixels["gx"][is_block_void],
            "altitude": altitude[flat_index[is_block_void]],
            "fill_round": fill_round[flat_index[is_block_void]],
        }

    def explode_blocks(axis: str) -> Column:
        first = f"greatest({axis} - {n_rounds}, 0) div {size}"
        last = f"({axis} + {n_rounds}) div {size}"
        return F.expr(f"explode(sequence(int({first}), int({last})))")

    replicated = active_pixels.withColumn("block_y", explode_blocks("gy")).withColumn(
        "block_x", explode_blocks("gx")
    )
    return map_groups(
        replicated, BLOCK, fill_block, "gy int, gx int, altitude int, fill_round int"
    )
