"""Coastline extraction: chain the segments between land and water into complete lines and rings.

A *crossing* lies between two adjacent pixels, exactly one of which is land. Its ID is twice the ID of its north
or west pixel, plus 1 if the other pixel is to the south rather than the east.
"""

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.grid import VOID
from hypsomap.operators.windows import Window
from hypsomap.runtime.tasks import Columns
from hypsomap.terrain import graphs
from hypsomap.terrain.contours import run_marching_squares, get_square_corners
from hypsomap.terrain.seams import BlockGrid, take

# For each side of a square: the row and column offset of its north or west end, and whether it runs southwards.
_SIDE_DOWN, _SIDE_RIGHT, _SIDE_SOUTH = np.array(
    [(0, 0, 0), (0, 1, 1), (1, 0, 0), (0, 0, 1)]
).T


class _SegmentChains:
    """Links coastline segments into chains across blocks.

    Each row covers ``length`` segments from crossing ``start`` to ``end``; ``line`` is its minimum crossing ID.
    """

    summary = ("start", "end", "length", "line")
    answer = ("start", "line", "offset", "n_segments", "is_ring")

    def condense(self, rows: Columns, span: int) -> Columns:
        chain, _, tail = self._chained(rows)
        merged = {
            "start": rows["start"],
            "end": rows["end"][tail],
            "length": chain["n_segments"],
            "line": chain["line"],
        }
        ends_on_seam = _crosses_seam(merged["start"], span) | _crosses_seam(
            merged["end"], span
        )
        return take(
            merged, (chain["offset"] == 0) & (chain["is_ring"] == 0) & ends_on_seam
        )

    def solve(self, rows: Columns, boundary: Columns) -> Columns:
        chain, head, _ = self._chained(rows)
        boundary_idx = graphs.find(boundary["start"], rows["start"][head])
        has_match = boundary_idx >= 0
        boundary_idx = boundary_idx[boundary_idx >= 0]
        for name in ("line", "n_segments", "is_ring"):
            chain[name][has_match] = boundary[name][boundary_idx]
        chain["offset"][has_match] += boundary["offset"][boundary_idx]
        return chain

    @staticmethod
    def _chained(rows: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
        """Return the solution for these rows in isolation, and the head and tail index of each row's chain."""
        nodes = np.arange(len(rows["start"]))
        predecessor = graphs.find(rows["end"], rows["start"])
        component = graphs.connected_components(
            len(nodes), nodes[predecessor >= 0], predecessor[predecessor >= 0]
        )
        is_ring = ~np.isin(component, component[predecessor < 0])
        predecessor = np.where(
            (predecessor < 0) | (is_ring & (component == nodes)), nodes, predecessor
        )
        head, offset = graphs.find_roots_and_distances(
            predecessor, rows["length"][predecessor]
        )
        total_length = np.zeros_like(offset)
        line = rows["line"].copy()
        tail = nodes.copy()
        np.add.at(total_length, head, rows["length"])
        np.minimum.at(line, head, rows["line"])
        is_tail = offset + rows["length"] == total_length[head]
        tail[head[is_tail]] = nodes[is_tail]
        values = (
            rows["start"],
            line[head],
            offset,
            total_length[head],
            is_ring.astype(np.int64),
        )
        return dict(zip(_SegmentChains.answer, values)), head, tail[head]


def compute_coastline_points(
    rasters: DataFrame, blocks: BlockGrid = BlockGrid()
) -> DataFrame:
    """Return one row per coastline point, with its line, its ``point_no`` and its world position ``y``, ``x``.

    A line is identified by its minimum crossing ID and oriented with the land on its left; a ring repeats its
    first point at the end. No task has to hold a whole line in memory.
    """
    problem = _SegmentChains()

    def emit_points(window, boundary):
        segments = _extract_segments(window)
        solution = problem.solve(segments, boundary)
        yield {**solution, "crossing": segments["start"]}
        end_points = {
            **solution,
            "crossing": segments["end"],
            "offset": solution["offset"] + 1,
        }
        yield take(end_points, end_points["offset"] == end_points["n_segments"])

    def summarise_block(window):
        return problem.condense(_extract_segments(window), window.size)

    schema = (
        "line bigint, n_segments bigint, is_ring bigint, offset bigint, crossing bigint"
    )
    (line_y, line_x), (y, x) = (
        graphs.decode_pixel_id_sql(f"shiftright({name}, 1)")
        for name in ("line", "crossing")
    )
    return blocks.solve(
        rasters, problem, summarise_block, emit_points, schema
    ).selectExpr(
        f"{line_y} AS gy",
        f"{line_x} AS gx",
        "if(line % 2 = 0, 'east', 'south') AS heading",
        "n_segments",
        "is_ring = 1 AS is_ring",
        "offset AS point_no",
        f"{y} + crossing % 2 / 2 AS y",
        f"{x} + (1 - crossing % 2) / 2 AS x",
    )


def _extract_segments(window: Window) -> Columns:
    corners, min_altitude, max_altitude = get_square_corners(window)
    is_coastal = (min_altitude > VOID) & (min_altitude <= 0) & (max_altitude > 0)
    square_idx, *sides = run_marching_squares(
        np.stack([corner[is_coastal] > 0 for corner in corners], axis=1)
    )
    positions = take(window.positions(is_coastal), square_idx)
    start, end = (
        2
        * graphs.encode_pixel_id(
            positions["gy"] + _SIDE_DOWN[side], positions["gx"] + _SIDE_RIGHT[side]
        )
        + _SIDE_SOUTH[side]
        for side in sides
    )
    return {
        "start": start,
        "end": end,
        "length": np.ones_like(start),
        "line": np.minimum(start, end),
    }


def _crosses_seam(crossings: np.ndarray, span: int) -> np.ndarray:
    gy, gx = graphs.decode_pixel_id(crossings >> 1)
    return np.where(crossings & 1, gx, gy) % span == 0
