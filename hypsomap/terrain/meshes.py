"""Build crack-free triangle meshes for mosaic tiles within a vertical error tolerance.

The terrain is subdivided into the largest quadtree squares that four triangles around their centre
approximate within the error limit. Each square is triangulated as a fan from its centre to every vertex on
its boundary, including those added by neighbouring squares, so there are no T-junctions.

The same holds between tiles: full-resolution vertices on a tile border are replicated to every tile, at any
level, whose boundary contains them. Coarser levels only ever drop vertices, so all tiles that share a border
use the same vertices along it and levels can be mixed freely.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hypsomap.grid import MOSAIC_LEVELS, TILE_POSITION, VOID, Grid
from hypsomap.operators.tiling import POSITION_FIELDS
from hypsomap.operators.windows import Window, Windows
from hypsomap.runtime.tasks import Record, map_groups
from hypsomap.terrain.contours import CORNER_OFFSETS

_MESH_PARTS_SCHEMA = f"{POSITION_FIELDS}, squares binary, points binary"
_MESH_SCHEMA = f"{POSITION_FIELDS}, tolerance_m double, n_vertices int, n_triangles int, vertices binary, triangles binary"


def build_meshes(
    rasters: DataFrame,
    tolerance_m: float = 100,
    levels: Sequence[int] = MOSAIC_LEVELS,
    grid: Grid = Grid(),
) -> DataFrame:
    """Build one mesh per tile, with a vertical error of at most ``tolerance_m * 2**z`` per valid pixel at level z.

    ``vertices`` holds little-endian 32-bit (row, column, altitude) triples, with row and column in world pixels
    from the tile origin. ``triangles`` holds triples of vertex indices. Voids and missing terrain become holes.
    """
    size = grid.tile_size
    if size & (size - 1):
        raise ValueError("meshes need a tile size that is a power of two")

    def simplify_window(window):
        errors = _compute_fan_errors(window.closed)
        for z in sorted({0, *levels}):
            squares = _select_largest_squares(errors, tolerance_m * 2**z / 2)
            points = _points(squares, window)
            if z == 0:
                yield from _emit_border_parts(points, window, levels)
            if z in levels and len(squares):
                tile = {
                    "z": z,
                    "tile_y": window.block_y >> z,
                    "tile_x": window.block_x >> z,
                }
                world_squares = squares + (window.top, window.left, 0)
                yield {
                    **tile,
                    "squares": _pack_triples(world_squares),
                    "points": _pack_triples(points),
                }

    def triangulate_tile(tile, parts):
        origin = (
            tile["tile_y"] * size << tile["z"],
            tile["tile_x"] * size << tile["z"],
            0,
        )
        squares, points = (
            np.frombuffer(b"".join(parts[name].to_pylist()), "<i4").reshape(-1, 3)
            - np.array(origin)
            for name in ("squares", "points")
        )
        if len(squares):
            vertices, triangles = _triangulate_fans(
                squares, points, (size << tile["z"]) + 1
            )
            yield {
                **tile,
                "tolerance_m": tolerance_m * 2 ** tile["z"],
                "n_vertices": len(vertices),
                "n_triangles": len(triangles),
                "vertices": _pack_triples(vertices),
                "triangles": _pack_triples(triangles),
            }

    parts = Windows.of(rasters, grid, size, halo=1).map(
        simplify_window, _MESH_PARTS_SCHEMA
    )
    return map_groups(parts, TILE_POSITION, triangulate_tile, _MESH_SCHEMA)


def _pack_triples(triples: np.ndarray) -> bytes:
    return triples.astype("<i4").tobytes()


def _compute_fan_errors(altitude: np.ndarray) -> dict[int, np.ndarray]:
    """Return the maximum vertical error of each square's four-triangle fan, keyed by square size.

    The error is NaN if any pixel in the square is missing. The interpolated height at a pixel is a weighted
    sum of the heights at the four corners and the centre.
    """
    height = np.where(altitude > VOID, altitude, np.nan).astype(np.float32)
    errors = {
        1: 0 * (height[:-1, :-1] + height[:-1, 1:] + height[1:, :-1] + height[1:, 1:])
    }
    for size in (1 << power for power in range(1, (len(height) - 1).bit_length())):
        squares = sliding_window_view(height, (size + 1, size + 1))[::size, ::size]
        dy, dx = np.meshgrid(
            *[np.linspace(-1, 1, size + 1, dtype=np.float32)] * 2, indexing="ij"
        )
        weights = [
            np.maximum((2 * y - 1) * dy + (2 * x - 1) * dx, 0) / 2
            for y, x in CORNER_OFFSETS.tolist()
        ]
        weights = np.stack([*weights, 1 - sum(weights)]).reshape(5, -1)
        pixels = squares.transpose(2, 3, 0, 1).reshape(weights.shape[1], -1)
        vertex_heights = pixels[weights.argmax(axis=1)]
        errors[size] = (
            abs(pixels - weights.T @ vertex_heights)
            .max(axis=0)
            .reshape(squares.shape[:2])
        )
    return errors


def _select_largest_squares(
    errors: dict[int, np.ndarray], max_error: float
) -> np.ndarray:
    """Return the row, column and size of each square within ``max_error`` that no larger such square contains.

    An extra boundary vertex is itself within ``max_error``, so adding it can at most double a square's error.
    """
    selected, pending = [], np.ones((1, 1), bool)
    for size in sorted(errors, reverse=True):
        accepted = pending & (errors[size] <= max_error)
        selected.append(
            np.pad(np.argwhere(accepted), ((0, 0), (0, 1)), constant_values=1) * size
        )
        pending = (pending & ~accepted).repeat(2, axis=0).repeat(2, axis=1)
    return np.concatenate(selected)


def _points(squares: np.ndarray, window: Window) -> np.ndarray:
    """Return the world position and altitude of the squares' corners and centres."""
    top, left, size = squares.T
    is_vertex = np.zeros(window.closed.shape, bool)
    is_vertex[top + size // 2, left + size // 2] = True
    for dy, dx in CORNER_OFFSETS:
        is_vertex[top + dy * size, left + dx * size] = True
    return np.stack(
        [*window.positions(is_vertex).values(), window.closed[is_vertex]], axis=1
    )


def _emit_border_parts(
    points: np.ndarray, window: Window, levels: Sequence[int]
) -> Iterator[Record]:
    """Replicate the window's border points to every tile whose boundary contains them."""
    points = points[(points[:, :2] % window.size == 0).any(axis=1)]
    for z in levels:
        span = window.size << z
        for y in {max(window.block_y + offset, 0) >> z for offset in (-1, 0, 1)}:
            for x in {max(window.block_x + offset, 0) >> z for offset in (-1, 0, 1)}:
                doubled_distance = abs(
                    2 * points[:, :2] - ((2 * y + 1) * span, (2 * x + 1) * span)
                ).max(axis=1)
                if len(border_points := points[doubled_distance == span]):
                    yield {
                        "z": z,
                        "tile_y": y,
                        "tile_x": x,
                        "squares": b"",
                        "points": _pack_triples(border_points),
                    }


def _triangulate_fans(
    squares: np.ndarray, points: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Triangulate each square as a clockwise fan from its centre to consecutive points on its boundary.

    Points are sorted in both row-major and column-major order, so those on one side of a square form a
    contiguous range. Squares of size 1 have no centre and are split into two triangles.
    """
    row_keys, first_index = np.unique(
        points[:, 0] * width + points[:, 1], return_index=True
    )
    points = points[first_index]
    column_order = np.argsort(points[:, 1], kind="stable")
    column_keys = (points[:, 1] * width + points[:, 0])[column_order]
    squares = squares[np.argsort(squares[:, 0] * width + squares[:, 1])]

    top, left, _ = squares[squares[:, 2] == 1].T
    corners = np.stack(
        [
            np.searchsorted(row_keys, (top + y) * width + left + x)
            for y, x in CORNER_OFFSETS
        ],
        axis=1,
    )
    triangles = [corners[:, [0, 1, 2]], corners[:, [0, 2, 3]]]

    top, left, size = squares[squares[:, 2] > 1].T
    centre = np.searchsorted(row_keys, (top + size // 2) * width + left + size // 2)
    sides = (
        (row_keys, top * width + left, False),
        (column_keys, (left + size) * width + top, False),
        (row_keys, (top + size) * width + left, True),
        (column_keys, left * width + top, True),
    )
    for keys, start_key, reverse in sides:
        first_index = np.searchsorted(keys, start_key)
        count = np.searchsorted(keys, start_key + size) - first_index
        edge_start = np.repeat(first_index + count - count.cumsum(), count) + np.arange(
            count.sum()
        )
        edge = np.stack([edge_start + reverse, edge_start + (not reverse)], axis=1)
        triangles.append(
            np.column_stack(
                [
                    np.repeat(centre, count),
                    edge if keys is row_keys else column_order[edge],
                ]
            )
        )

    triangles = np.concatenate(triangles)
    is_used = np.bincount(triangles.ravel(), minlength=len(points)) > 0
    return points[is_used], (is_used.cumsum() - 1)[triangles]
