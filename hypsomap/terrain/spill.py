"""Compute spill levels: the lowest water level that connects a pixel to an outlet.

This is a minimax path problem: the minimum, over all paths to an outlet, of the maximum altitude on the path.
It gives both the fill depth of a depression and the sea level rise needed to flood a pixel. Contracting a
node along its lowest edge preserves spill levels, so a few contraction rounds reduce a graph to its seam pixels.
"""

import functools
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.grid import VOID
from hypsomap.operators.windows import (
    NEIGHBOUR_OFFSETS_8,
    NEIGHBOUR_OFFSETS_4,
    Window,
    with_cell_name,
)
from hypsomap.runtime.tasks import Columns, Record
from hypsomap.terrain import graphs
from hypsomap.terrain.seams import BlockGrid, is_on_seam, outline

_OUTLET = -1
_UNREACHED_LEVEL = 1 << 20

# Maps a window to two masks over its closed square: the passable pixels, and the outlets among them.
SpillRules = Callable[[Window], tuple[np.ndarray, np.ndarray]]


class _ContractedPassGraph:
    """A graph over ``ids``, contracted to the nodes in the ``kept`` mask.

    A node's spill level is the maximum of its lower bound (``floor``) and the level of its representative (``anchor``).
    """

    def __init__(
        self,
        ids: np.ndarray,
        kept: np.ndarray,
        u: np.ndarray,
        v: np.ndarray,
        height: np.ndarray,
    ):
        self.ids, self.kept = ids, kept
        self.anchor = np.arange(len(ids))
        self.floor = np.zeros(len(ids), np.int64)
        u, v, height = graphs.min_weight_edges(u, v, height)
        while not (kept[u] & kept[v]).all():
            merged_into = self._merge_along_lowest(u, v, height)
            u, v, height = graphs.min_weight_edges(
                merged_into[u], merged_into[v], height
            )
        self.edges = ids[u], ids[v], height

    def _merge_along_lowest(
        self, u: np.ndarray, v: np.ndarray, height: np.ndarray
    ) -> np.ndarray:
        """Contract each node not in ``kept`` along its first (lowest) edge and return every node's root.

        If two nodes select each other, the one with the smaller index becomes the root.
        """
        nodes = np.arange(len(self.ids))
        n_edges = len(height)
        lowest_edge = np.full(len(nodes), n_edges)
        for endpoints in (u, v):
            np.minimum.at(lowest_edge, endpoints, np.arange(n_edges))
        to_merge = np.flatnonzero((lowest_edge < n_edges) & ~self.kept)
        parent = nodes.copy()
        merge_height = np.zeros(len(nodes), np.int64)
        parent[to_merge], merge_height[to_merge] = (u + v)[
            lowest_edge[to_merge]
        ] - to_merge, height[lowest_edge[to_merge]]
        parent = graphs.find_roots(
            np.where(parent[parent] == nodes, np.minimum(parent, nodes), parent)
        )
        self.anchor, self.floor = parent[self.anchor], np.maximum(
            self.floor, merge_height[self.anchor]
        )
        return parent

    def summary(self) -> Columns:
        """Return the remaining edges, plus a self-loop on each kept node so that it receives a result."""
        self_loops = (
            self.ids[self.kept],
            self.ids[self.kept],
            np.zeros(np.count_nonzero(self.kept), np.int64),
        )
        return {
            name: np.concatenate(parts)
            for name, *parts in zip(_SpillProblem.summary, self.edges, self_loops)
        }

    def levels(self, kept_levels: Columns) -> np.ndarray:
        """Return the spill level of every node, given the levels of the kept nodes."""
        known_levels = np.append(kept_levels["level"], _UNREACHED_LEVEL)[
            graphs.find(kept_levels["pixel"], self.ids)
        ]
        return np.maximum(
            self.floor, np.where(self.ids == _OUTLET, 0, known_levels)[self.anchor]
        )


class _SpillProblem:
    """Seam problem for spill levels. Each row is the lowest pass from a seam pixel to another one or to an outlet."""

    summary = ("pixel", "other", "height")
    answer = ("pixel", "level")

    def condense(self, rows: Columns, span: int) -> Columns:
        ids, u, v = graphs.factorize_node_ids(rows["pixel"], rows["other"])
        return _ContractedPassGraph(
            ids, is_on_seam(ids, span) | (ids == _OUTLET), u, v, rows["height"]
        ).summary()

    def solve(self, rows: Columns, parent_results: Columns) -> Columns:
        ids, u, v = graphs.factorize_node_ids(rows["pixel"], rows["other"])
        graph = _ContractedPassGraph(
            ids,
            np.isin(ids, parent_results["pixel"]) | (ids == _OUTLET),
            u,
            v,
            rows["height"],
        )
        return {"pixel": rows["pixel"], "level": graph.levels(parent_results)[u]}


def fill_depressions(rasters: DataFrame, blocks: BlockGrid = BlockGrid()) -> DataFrame:
    """Fill depressions to their spill level, returning each cell's filled world pixels and fill statistics.

    Water drains at the sea and at the edge of the valid terrain, using 8-connectivity.
    ``content`` holds the filled pixels as big-endian 16-bit altitudes.
    """

    def build_masks(window):
        borders_nodata = (
            functools.reduce(
                np.minimum, (window.shifted(*offset) for offset in NEIGHBOUR_OFFSETS_8)
            )
            <= VOID
        )
        is_valid = window.closed > VOID
        return is_valid, is_valid & (
            (window.closed <= 0) | np.pad(borders_nodata, (0, 1))
        )

    def build_records(altitude, level):
        depth = np.where(altitude > 0, level - altitude, 0)
        yield {
            "n_land": np.count_nonzero(altitude > 0),
            "n_raised": np.count_nonzero(depth),
            "max_depth": depth.max(),
            "sum_depth": depth.sum(),
            "side": len(altitude),
            "content": (altitude + depth).astype(">i2").tobytes(),
        }

    fields = "n_land bigint, n_raised bigint, max_depth int, sum_depth bigint, side int, content binary"
    return _map_spill_levels(
        rasters, blocks, build_masks, NEIGHBOUR_OFFSETS_8, build_records, fields
    )


def simulate_flood(
    rasters: DataFrame,
    rises: Sequence[int] = (10, 50, 200),
    blocks: BlockGrid = BlockGrid(),
) -> DataFrame:
    """Count low-lying and flooded land pixels for each cell and sea level rise, using 4-connectivity.

    ``flooded`` is a bitmap of the cell's world pixels in row-major order, most significant bit first.
    """

    def build_masks(window):
        passable = (window.closed > VOID) & (window.closed <= max(rises))
        return passable, passable & (window.closed <= 0)

    def build_records(altitude, level):
        for rise in rises:
            is_low = (altitude > 0) & (altitude <= rise)
            is_flooded = is_low & (level <= rise)
            yield {
                "rise_m": rise,
                "n_low": np.count_nonzero(is_low),
                "n_flooded": np.count_nonzero(is_flooded),
                "flooded": np.packbits(is_flooded).tobytes(),
            }

    fields = "rise_m int, n_low bigint, n_flooded bigint, flooded binary"
    return _map_spill_levels(
        rasters, blocks, build_masks, NEIGHBOUR_OFFSETS_4, build_records, fields
    )


def _map_spill_levels(
    rasters: DataFrame,
    blocks: BlockGrid,
    build_masks: SpillRules,
    offsets: graphs.NeighbourOffsets,
    build_records: Callable[[np.ndarray, np.ndarray], Iterable[Record]],
    fields: str,
) -> DataFrame:
    """Call ``build_records`` with the altitudes and spill levels of each cell."""

    def finalise_window(window, seam_levels):
        labels, graph = _build_basin_graph(window, build_masks, offsets)
        level = np.maximum(graph.levels(seam_levels)[labels], window.closed)
        for origin, cell in window.cells():
            yield from (
                {**origin, **record}
                for record in build_records(window.own[cell], level[cell])
            )

    def summarise_window(window):
        return _build_basin_graph(window, build_masks, offsets)[1].summary()

    return with_cell_name(
        blocks.solve(
            rasters,
            _SpillProblem(),
            summarise_window,
            finalise_window,
            f"gy int, gx int, {fields}",
        ),
        blocks.grid,
    )


def _build_basin_graph(
    window: Window, build_masks: SpillRules, offsets: graphs.NeighbourOffsets
) -> tuple[np.ndarray, _ContractedPassGraph]:
    """Label basins by following each pixel downhill to a sink, seam pixel or outlet, and find the passes between them.

    Returns each pixel's basin label (0 for the outlet, -1 if impassable) and the contracted graph of passes.
    """
    passable, is_outlet = build_masks(window)
    height = np.maximum(window.closed, 0)
    on_seam = outline(passable & (height > 0))
    index = np.arange(height.size).reshape(height.shape)
    downhill = graphs.find_lowest_neighbours(
        np.where(passable, height, _UNREACHED_LEVEL), offsets
    )
    downhill = np.where(on_seam | is_outlet | ~passable, index, downhill)

    is_node = on_seam | ((downhill == index) & passable & ~is_outlet)
    ids = np.append(_OUTLET, graphs.encode_pixel_id(**window.positions(is_node)))
    node_index = np.where(is_outlet, 0, -1).astype(np.int32)
    node_index[is_node] = np.arange(1, len(ids))
    labels = node_index.ravel()[graphs.find_roots(downhill.ravel())].reshape(
        height.shape
    )

    is_seam_outlet = on_seam & is_outlet
    outlet_edges = (
        labels[is_seam_outlet],
        np.zeros_like(labels[is_seam_outlet]),
        height[is_seam_outlet],
    )
    edges = map(
        np.concatenate,
        zip(graphs.find_border_edges(labels, height, offsets), outlet_edges),
    )
    return labels, _ContractedPassGraph(ids, np.append(True, on_seam[is_node]), *edges)
