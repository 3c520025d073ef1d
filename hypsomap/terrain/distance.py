"""Shortest overland distance to water, in steps between 4-connected pixels.

Each block computes distances from its own water pixels and the current distances of its seam pixels. Blocks
that receive a shorter distance from a neighbour are recomputed until convergence. Each iteration rewrites
only the seam pixels and recomputes only the blocks that received an update.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import VOID
from hypsomap.operators.windows import (
    BLOCK,
    BLOCK_FIELDS,
    NEIGHBOUR_OFFSETS_4,
    Window,
    filter_by_blocks,
    with_cell_name,
)
from hypsomap.runtime.storage import checkpoint_and_aggregate
from hypsomap.runtime.tasks import Columns, Record
from hypsomap.terrain.seams import BlockGrid, outline

NO_DISTANCE = -1

_INFINITE_DISTANCE = np.iinfo(np.int32).max
_SEAM_DISTANCE_SCHEMA = f"{BLOCK_FIELDS}, gy int, gx int, steps int"
_CELL_SUMMARY_SCHEMA = "gy int, gx int, n_land bigint, n_reached bigint, max_steps int, sum_steps bigint, side int, content binary"


def compute_water_distances(
    rasters: DataFrame, blocks: BlockGrid = BlockGrid()
) -> DataFrame:
    """Return one row per cell that contains land, with distance statistics for its land pixels.

    ``content`` holds the distance of each of the cell's world pixels as a big-endian 32-bit integer: 0 for
    water, and ``NO_DISTANCE`` for voids and unreachable land.
    """
    windows = blocks.windows(rasters).checkpoint()
    candidates = _replicate_to_blocks(
        windows.map(_find_distance_updates, _SEAM_DISTANCE_SCHEMA), blocks.size
    )
    while True:
        seams, stats = checkpoint_and_aggregate(
            _select_min_distances(candidates), n_news=F.expr("count_if(is_news)")
        )
        if not stats["n_news"]:
            break
        changed_seams = seams.filter("is_news")
        updates = windows.only(changed_seams).map_with(
            filter_by_blocks(seams, changed_seams),
            _find_distance_updates,
            _SEAM_DISTANCE_SCHEMA,
        )
        candidates = seams.withColumn("is_news", F.lit(False)).unionByName(
            _replicate_to_blocks(updates, blocks.size)
        )

    return with_cell_name(
        windows.map_with(seams, _summarise_cells, _CELL_SUMMARY_SCHEMA), blocks.grid
    )


def _replicate_to_blocks(updates: DataFrame, block_size: int) -> DataFrame:
    """Copy each update to every block that shares its pixel, setting ``is_news`` for all but the source block."""

    def explode_block_indices(axis: str) -> str:
        return f"explode(sequence(int(greatest({axis} - 1, 0) div {block_size}), int({axis} div {block_size})))"

    is_other_block = "to_y != block_y OR to_x != block_x"
    return (
        updates.selectExpr("*", f"{explode_block_indices('gy')} AS to_y")
        .selectExpr("*", f"{explode_block_indices('gx')} AS to_x")
        .selectExpr(
            "to_y AS block_y",
            "to_x AS block_x",
            "gy",
            "gx",
            "steps",
            f"{is_other_block} AS is_news",
        )
    )


def _select_min_distances(candidates: DataFrame) -> DataFrame:
    """Return the minimum distance per block and pixel, with ``is_news`` set only if it improves on the block's own."""
    return candidates.groupBy(*BLOCK, "gy", "gx").agg(
        F.expr("min(steps) AS steps"),
        F.expr("min(2L * steps + int(is_news)) % 2 = 1 AS is_news"),
    )


def _find_distance_updates(
    window: Window, seams: Columns | None = None
) -> Iterator[Record]:
    """Yield the seam pixels for which this block finds a shorter distance than the current one."""
    initial = _init_distances(window, seams)
    relaxed = _relax_distances(initial, window.closed > VOID)
    is_improved = outline(relaxed < initial)
    yield {
        **window.block,
        **window.positions(is_improved),
        "steps": relaxed[is_improved],
    }


def _summarise_cells(window: Window, seams: Columns) -> Iterator[Record]:
    distance = _relax_distances(_init_distances(window, seams), window.closed > VOID)
    distance[distance == _INFINITE_DISTANCE] = NO_DISTANCE
    for origin, cell in window.cells():
        if n_land := np.count_nonzero(window.own[cell] > 0):
            land_distances = distance[cell][distance[cell] > 0]
            yield {
                **origin,
                "n_land": n_land,
                "n_reached": len(land_distances),
                "max_steps": land_distances.max() if len(land_distances) else None,
                "sum_steps": land_distances.sum() if len(land_distances) else None,
                "side": window.grid.step,
                "content": distance[cell].astype(">i4").tobytes(),
            }


def _init_distances(window: Window, seams: Columns | None) -> np.ndarray:
    distance = np.where(
        (window.closed > VOID) & (window.closed <= 0), 0, _INFINITE_DISTANCE
    ).astype(np.int32)
    if seams is not None:
        distance[seams["gy"] - window.top, seams["gx"] - window.left] = seams["steps"]
    return distance


def _relax_distances(initial: np.ndarray, passable: np.ndarray) -> np.ndarray:
    """Run a multi-source breadth-first search in which each source joins the frontier at its initial distance."""
    distance = np.pad(np.where(passable, initial, -1), 1, constant_values=-1)
    flat = distance.ravel()
    neighbour_offsets = [dy * len(distance) + dx for dy, dx in NEIGHBOUR_OFFSETS_4]
    sources = np.flatnonzero((flat >= 0) & (flat < _INFINITE_DISTANCE))
    sources = sources[np.argsort(flat[sources], kind="stable")]
    source_distances, group_starts = np.unique(flat[sources], return_index=True)
    pending_sources = dict(
        zip(source_distances.tolist(), np.split(sources, group_starts[1:]))
    )
    frontier = empty = sources[:0]
    while len(frontier) or pending_sources:
        steps = int(flat[frontier[0]]) if len(frontier) else min(pending_sources)
        frontier = np.concatenate([frontier, pending_sources.pop(steps, empty)])
        next_frontier = []
        for offset in neighbour_offsets:
            neighbours = frontier + offset
            next_frontier.append(neighbours[flat[neighbours] > steps + 1])
            flat[next_frontier[-1]] = steps + 1
        frontier = np.concatenate(next_frontier)
    return np.where(passable, distance[1:-1, 1:-1], _INFINITE_DISTANCE)
