"""Flow routing: drainage basins, flow accumulation and stream order.

Every land pixel drains to at most one lower neighbour, so the flow graph is a forest. Each block, and each larger
region of blocks, is contracted to a smaller forest on its border pixels that is equivalent from the outside.
"""

import functools

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.grid import VOID
from hypsomap.operators.windows import (
    NEIGHBOUR_OFFSETS_8,
    BLOCK,
    Window,
    with_cell_name,
)
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import (
    Columns,
    ListColumn,
    to_numpy_columns,
    map_cogroups,
    map_groups,
)
from hypsomap.terrain.graphs import (
    find,
    encode_pixel_id,
    decode_pixel_id,
    find_roots,
    find_roots_and_distances,
    subtree_sums,
)
from hypsomap.terrain.seams import (
    BlockGrid,
    block_keyed_schema,
    is_on_region_border,
    take,
)

_NEIGHBOUR_ID_OFFSETS = encode_pixel_id(*np.array(NEIGHBOUR_OFFSETS_8).T)


class _FlowForest:
    """A flow graph in which each ``pixel`` drains to its ``target``: another row, an external pixel, or itself."""

    def __init__(self, rows: Columns):
        self.pixel = rows["pixel"]
        self.target = rows["target"]
        self.nodes = np.arange(len(rows["pixel"]))
        target_idx = find(self.pixel, self.target)
        self.down = np.where(target_idx >= 0, target_idx, self.nodes)

    def first_of(self, mask: np.ndarray) -> np.ndarray:
        """Return the first node in ``mask`` at or downstream of each node, or its root if there is none."""
        return find_roots(np.where(mask, self.nodes, self.down))

    def shortcuts(self, keep_mask: np.ndarray) -> Columns:
        """Contract the forest to the nodes in ``keep_mask``, each draining to the next one or out of the region."""
        next_node = self.first_of(keep_mask)[self.down]
        internal_target = np.where(
            keep_mask[next_node], self.pixel[next_node], self.pixel
        )
        return take(
            {
                "pixel": self.pixel,
                "target": np.where(
                    self.down == self.nodes, self.target, internal_target
                ),
            },
            keep_mask,
        )

    def with_known(
        self, values: np.ndarray, boundary: Columns, column: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parent pointers and values, with ``boundary`` nodes set to their known value and their inflows cut."""
        known_idx = find(self.pixel, boundary["pixel"])
        values = values.astype(np.int64)
        values[known_idx] = boundary[column]
        is_known = np.bincount(known_idx, minlength=len(values)) > 0
        return np.where(is_known[self.down], self.nodes, self.down), values


class _FlowEndpoints:
    """Resolves flow endpoints. Each row links a pixel to a ``target``, with its ``altitude`` and distance in ``steps``."""

    summary = answer = ("pixel", "target", "steps", "altitude")

    def condense(self, rows: Columns, span: int) -> Columns:
        return take(self._followed(rows), is_on_region_border(rows["pixel"], span))

    def solve(self, rows: Columns, boundary: Columns) -> Columns:
        """Propagate each ``boundary`` row's final endpoint to all rows that share its local endpoint."""
        endpoints = self._followed(rows)
        local_endpoints = take(endpoints, find(rows["pixel"], boundary["pixel"]))
        boundary_idx = find(local_endpoints["target"], endpoints["target"])
        has_match = boundary_idx >= 0
        boundary_idx = boundary_idx[boundary_idx >= 0]
        endpoints["steps"][has_match] += (boundary["steps"] - local_endpoints["steps"])[
            boundary_idx
        ]
        for name in ("target", "altitude"):
            endpoints[name][has_match] = boundary[name][boundary_idx]
        return endpoints

    @staticmethod
    def _followed(rows: Columns) -> Columns:
        roots, steps = find_roots_and_distances(_FlowForest(rows).down, rows["steps"])
        return {
            **take(rows, roots),
            "pixel": rows["pixel"],
            "steps": steps + rows["steps"][roots],
        }


class _FlowAccumulation:
    """Computes flow accumulation. A row's ``load`` counts the pixels that drain to it before any other row."""

    summary = ("pixel", "target", "load")
    answer = ("pixel", "load")

    def condense(self, rows: Columns, span: int) -> Columns:
        forest = _FlowForest(rows)
        is_border = is_on_region_border(rows["pixel"], span)
        load = np.zeros(len(is_border), np.int64)
        np.add.at(load, forest.first_of(is_border), rows["load"])
        return {**forest.shortcuts(is_border), "load": load[is_border]}

    def solve(self, rows: Columns, boundary: Columns) -> Columns:
        return {
            "pixel": rows["pixel"],
            "load": subtree_sums(
                *_FlowForest(rows).with_known(rows["load"], boundary, "load")
            ),
        }


class _StrahlerOrders:
    """Computes Strahler orders. Each row is a stream, and ``grade`` is a lower bound on its order.

    Streams that cannot receive inflow from outside the region are final and are contracted to their outlets.
    An outlet is retained only if no other inflow at that confluence is guaranteed a higher order, and each
    retained outlet raises the order. A river reach therefore retains at most as many outlets as there are orders.
    """

    summary = ("pixel", "target", "grade")
    answer = ("pixel", "grade")

    def condense(self, rows: Columns, span: int) -> Columns:
        forest = _FlowForest(rows)
        is_border = is_on_region_border(rows["pixel"], span)
        downstream = forest.down
        has_downstream = forest.down != forest.nodes
        min_order = _compute_strahler_order(downstream, rows["grade"])
        is_unresolved = subtree_sums(downstream, is_border) > 0
        max_inflow_order = np.zeros(len(downstream), np.int64)
        np.maximum.at(
            max_inflow_order, downstream[has_downstream], min_order[has_downstream]
        )
        affects_order = (
            has_downstream
            & is_unresolved[downstream]
            & (is_unresolved | (min_order == max_inflow_order[downstream]))
        )
        keep_mask = (
            is_border
            | (affects_order & ~is_unresolved)
            | (np.bincount(downstream[affects_order], minlength=len(downstream)) > 1)
        )
        return {**forest.shortcuts(keep_mask), "grade": min_order[keep_mask]}

    def solve(self, rows: Columns, boundary: Columns) -> Columns:
        return {
            "pixel": rows["pixel"],
            "grade": _compute_strahler_order(
                *_FlowForest(rows).with_known(rows["grade"], boundary, "grade")
            ),
        }


def compute_basin_parts(
    rasters: DataFrame, blocks: BlockGrid = BlockGrid()
) -> DataFrame:
    """Return one row per cell and drainage basin. A basin is identified by its endpoint ``end_gy``, ``end_gx``.

    ``pixels`` lists the cell's land pixels in the basin by their row-major index within the cell.
    """
    problem, step = _FlowEndpoints(), blocks.grid.step

    def emit_basin_parts(window, boundary):
        flow = problem.solve(_steepest_descent_neighbours(window), boundary)
        gy, gx = decode_pixel_id(flow["pixel"])
        cell_id = encode_pixel_id(gy // step * step, gx // step * step)
        sort_idx = np.lexsort((flow["target"], cell_id))
        group_starts = np.flatnonzero(
            np.diff(flow["target"][sort_idx], prepend=-1)
            | np.diff(cell_id[sort_idx], prepend=-1)
        )
        first_idx = sort_idx[group_starts]
        yield {
            **dict(zip(("gy", "gx"), decode_pixel_id(cell_id[first_idx]))),
            **dict(
                zip(("end_gy", "end_gx"), decode_pixel_id(flow["target"][first_idx]))
            ),
            "altitude": flow["altitude"][first_idx],
            "n_land": np.diff(group_starts, append=len(sort_idx)),
            "max_steps": np.maximum.reduceat(flow["steps"][sort_idx], group_starts),
            "pixels": ListColumn(
                (gy % step * step + gx % step)[sort_idx], group_starts
            ),
        }

    def summarise_block(window):
        return problem.condense(_steepest_descent_neighbours(window), window.size)

    schema = "gy int, gx int, end_gy int, end_gx int, altitude int, n_land bigint, max_steps int, pixels array<int>"
    return with_cell_name(
        blocks.solve(rasters, problem, summarise_block, emit_basin_parts, schema),
        blocks.grid,
    )


def find_rivers(
    rasters: DataFrame, min_upstream: int = 30, blocks: BlockGrid = BlockGrid()
) -> DataFrame:
    """Return land pixels that drain at least ``min_upstream`` pixels, with their stream order and downstream pixel."""
    accumulation = _FlowAccumulation()
    strahler = _StrahlerOrders()
    block_size = blocks.size

    def init_flow(window):
        flow = _steepest_descent_neighbours(window)
        return {**flow, "load": np.ones_like(flow["pixel"])}

    def emit_river_pixels(window, boundary):
        flow = init_flow(window)
        flow.update(accumulation.solve(flow, boundary))
        yield {**window.block, **take(flow, flow["load"] >= min_upstream), "grade": 1}

    def summarise_orders(block, pixels):
        yield {**block, **strahler.condense(to_numpy_columns(pixels), block_size)}

    def assign_stream_orders(_block, pixels, boundary):
        river = to_numpy_columns(pixels)
        is_sink = river["target"] == river["pixel"]
        targets = (
            np.ma.array(coords, mask=is_sink)
            for coords in decode_pixel_id(river["target"])
        )
        yield {
            **dict(
                zip(
                    ("gy", "gx", "to_gy", "to_gx"),
                    (*decode_pixel_id(river["pixel"]), *targets),
                )
            ),
            "n_upstream": river["load"],
            "stream_order": strahler.solve(river, to_numpy_columns(boundary))["grade"],
        }

    river_schema = block_keyed_schema((*accumulation.summary, "grade"))
    rivers = checkpoint(
        blocks.solve(
            rasters,
            accumulation,
            lambda window: accumulation.condense(init_flow(window), block_size),
            emit_river_pixels,
            river_schema,
        )
    )
    seam_orders = blocks.settle(
        map_groups(
            rivers, BLOCK, summarise_orders, block_keyed_schema(strahler.summary)
        ),
        strahler,
    )
    schema = "gy int, gx int, n_upstream bigint, stream_order int, to_gy int, to_gx int"
    return map_cogroups(rivers, seam_orders, BLOCK, assign_stream_orders, schema)


def _steepest_descent_neighbours(window: Window) -> Columns:
    """Return each non-halo land pixel with its steepest-descent (D8) neighbour, breaking ties in row-major order.

    The lowest cardinal and diagonal neighbours are found with their direction index packed into the low three
    bits. Comparing squared drops, doubled for the cardinal one, is equivalent to comparing slopes and stays exact.
    """
    is_land = window.own > 0
    land_altitude = window.own[window.own > 0].astype(np.int64)
    packed_altitude = (
        np.where(window.altitude > VOID, window.altitude, np.iinfo(np.int16).max) << 3
    )

    def find_lowest(directions: list[int]) -> tuple[np.ndarray, np.ndarray]:
        lowest = functools.reduce(
            np.minimum,
            (
                window.shifted(*NEIGHBOUR_OFFSETS_8[direction], packed_altitude)
                + direction
                for direction in directions
            ),
        )[is_land]
        return lowest, np.maximum(land_altitude - (lowest >> 3), 0) ** 2

    (cardinal, cardinal_drop_sq), (diagonal, diagonal_drop_sq) = find_lowest(
        [1, 3, 4, 6]
    ), find_lowest([0, 2, 5, 7])
    steepest = np.where(2 * cardinal_drop_sq > diagonal_drop_sq, cardinal, diagonal)
    has_outflow = (cardinal_drop_sq | diagonal_drop_sq) > 0
    pixel = encode_pixel_id(**window.positions(is_land))
    return {
        "pixel": pixel,
        "target": pixel + _NEIGHBOUR_ID_OFFSETS.take(steepest & 7) * has_outflow,
        "steps": has_outflow.astype(np.int64),
        "altitude": np.minimum(steepest >> 3, land_altitude),
    }


def _compute_strahler_order(
    downstream: np.ndarray, min_order: np.ndarray
) -> np.ndarray:
    """Return each node's Strahler order, at least ``min_order``.

    Order ``n + 1`` starts where two streams of order ``n`` meet and propagates downstream.
    """
    order = np.zeros(len(downstream), np.int64)
    has_downstream = downstream != np.arange(len(downstream))
    is_active = np.ones(len(downstream), bool)
    while is_active.any():
        order += is_active
        starts_next_order = (
            np.bincount(
                downstream[has_downstream & is_active], minlength=len(downstream)
            )
            > 1
        ) | (min_order > order.max())
        is_active = (
            subtree_sums(
                np.where(is_active, downstream, np.arange(len(downstream))),
                starts_next_order,
            )
            > 0
        )
    return order
