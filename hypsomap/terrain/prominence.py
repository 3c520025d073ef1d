"""Compute topographic prominence: the minimum descent from a summit needed to reach a higher one.

Saddles are processed in descending altitude order with union-find, and each merge determines the key saddle
of the lower summit. Within a block this result is final unless the lower component touches a seam, since a
higher saddle may lie in another block. Only these unresolved ("open") summits go on to the cross-block merge.
"""

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.grid import MAX_ALTITUDE
from hypsomap.operators.windows import NEIGHBOUR_OFFSETS_8, Window
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import Columns
from hypsomap.terrain import graphs
from hypsomap.terrain.graphs import PIXEL_ID_BITS
from hypsomap.terrain.seams import (
    BlockGrid,
    block_keyed_schema,
    is_on_seam,
    outline,
    take,
)


class _SaddleProblem:
    """Seam problem for key saddles. Each row is an edge from ``summit`` to ``other`` at altitude ``saddle``.

    Summit IDs are ordered by descending altitude and then by position, so a smaller ID ranks higher.
    """

    summary = ("summit", "other", "saddle")
    answer = ("summit", "saddle")

    def condense(self, rows: Columns, span: int) -> Columns:
        summits, u, v = graphs.factorize_node_ids(rows["summit"], rows["other"])
        merges, is_open = _merge_summits(
            summits, u, v, rows["saddle"], is_on_seam(summits, span)
        )
        return take(merges, is_open)

    def solve(self, rows: Columns, parent_results: Columns) -> Columns:
        summits, u, v = graphs.factorize_node_ids(rows["summit"], rows["other"])
        saddle = _merge_summits(
            summits, u, v, rows["saddle"], np.zeros(len(summits), bool)
        )[0]["saddle"]
        saddle[np.searchsorted(summits, parent_results["summit"])] = parent_results[
            "saddle"
        ]
        return {"summit": rows["summit"], "saddle": saddle[u]}


def find_prominent_peaks(
    rasters: DataFrame, min_prominence: int = 300, blocks: BlockGrid = BlockGrid()
) -> DataFrame:
    """Find peaks at least ``min_prominence`` metres above their key saddle, using only land with valid altitudes."""
    if min_prominence < 1:
        raise ValueError("min_prominence must be positive")
    problem = _SaddleProblem()

    def merge_local_summits(window):
        merges, is_open = _merge_summits(*_build_saddle_graph(window))
        prominence = (
            MAX_ALTITUDE - (merges["summit"] >> PIXEL_ID_BITS) - merges["saddle"]
        )
        yield {
            **window.block,
            **take(
                {**merges, "is_open": is_open}, is_open | (prominence >= min_prominence)
            ),
        }

    local_merges = checkpoint(
        blocks.windows(rasters).map(
            merge_local_summits,
            f"{block_keyed_schema(problem.summary)}, is_open boolean",
        )
    )
    resolved = blocks.settle(local_merges.filter("is_open"), problem).select(
        *problem.answer
    )
    gy, gx = graphs.decode_pixel_id_sql("summit")
    return (
        resolved.unionByName(local_merges.filter("NOT is_open").select(*problem.answer))
        .selectExpr(
            f"{gy} AS gy",
            f"{gx} AS gx",
            f"int({MAX_ALTITUDE} - shiftright(summit, {PIXEL_ID_BITS})) AS altitude",
            "int(saddle) AS saddle_altitude",
        )
        .selectExpr("*", "altitude - saddle_altitude AS prominence")
        .filter(f"prominence >= {min_prominence}")
        .distinct()
    )


def _build_saddle_graph(window: Window) -> tuple[np.ndarray, ...]:
    """Build the saddle graph by following each pixel uphill to a summit or seam pixel.

    Returns the node IDs, the two endpoints and saddle altitude of each edge, and a mask of the seam nodes.
    """
    passable = (window.closed > 0) & (window.closed <= MAX_ALTITUDE)
    depth = np.where(passable, MAX_ALTITUDE - window.closed, MAX_ALTITUDE).astype(
        np.int16
    )
    index = np.arange(depth.size).reshape(depth.shape)
    uphill = np.where(
        outline(passable) | ~passable,
        index,
        graphs.find_lowest_neighbours(depth, NEIGHBOUR_OFFSETS_8),
    )
    is_node = passable & (uphill == index)
    node_ids = depth[is_node].astype(
        np.int64
    ) << PIXEL_ID_BITS | graphs.encode_pixel_id(**window.positions(is_node))
    node_index = np.full(depth.shape, -1, np.int32)
    summits, node_index[is_node] = np.unique(node_ids, return_inverse=True)
    labels = node_index.ravel()[graphs.find_roots(uphill.ravel())].reshape(depth.shape)
    u, v, saddle_depth = graphs.find_border_edges(labels, depth, NEIGHBOUR_OFFSETS_8)
    return summits, u, v, MAX_ALTITUDE - saddle_depth, is_on_seam(summits, window.size)


def _merge_summits(
    summits: np.ndarray,
    u: np.ndarray,
    v: np.ndarray,
    saddles: np.ndarray,
    on_seam: np.ndarray,
) -> tuple[Columns, np.ndarray]:
    """Return each summit's merge target and saddle altitude, and whether its component touches a seam.

    The union-find loop uses memoryviews, since lists would allocate a Python object per summit and saddle.
    """
    parent = memoryview(np.arange(len(summits)))
    merged_into = np.arange(len(summits))
    merge_altitude = np.zeros(len(summits), np.int64)
    is_open = memoryview(on_seam.copy())
    for a, b, depth in zip(
        *map(memoryview, graphs.min_weight_edges(u, v, MAX_ALTITUDE - saddles))
    ):
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if a != b:
            higher, lower = (a, b) if a < b else (b, a)
            parent[lower] = merged_into[lower] = higher
            merge_altitude[lower] = MAX_ALTITUDE - depth
            is_open[higher] |= is_open[lower]
    return {
        "summit": summits,
        "other": summits[merged_into],
        "saddle": merge_altitude,
    }, np.asarray(is_open)
