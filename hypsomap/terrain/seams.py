"""Solve problems over paths of any length in a fixed number of shuffles.

Any path between two blocks crosses their shared boundary, or seam. Each block is therefore first reduced to
a *summary* of how its seam pixels are connected. Summaries are aggregated hierarchically into larger regions,
each of which reduces them to its own boundary. Results are then propagated back down the hierarchy, and each
block is finalised independently.

A group contains only the boundaries of its children, never their interiors, so its size is bounded by the
grid geometry rather than the terrain: the cost of a continent or a river depends only on its seam crossings.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.grid import Grid
from hypsomap.operators.windows import (
    BLOCK,
    BLOCK_FIELDS,
    Window,
    Windows,
    get_default_block_size,
)
from hypsomap.runtime.tasks import (
    Columns,
    Record,
    to_numpy_columns,
    map_cogroups,
    map_groups,
)
from hypsomap.terrain.graphs import decode_pixel_id


class SeamProblem(Protocol):
    """Interface for reducing and solving one type of summary. All columns are 64-bit integers."""

    summary: tuple[str, ...]
    answer: tuple[str, ...]

    def condense(self, rows: Columns, span: int) -> Columns:
        """Reduce ``rows`` to a summary that is equivalent outside this region of ``span`` x ``span`` pixels."""

    def solve(self, rows: Columns, parent_results: Columns) -> Columns:
        """Return one result per row, given the ``parent_results`` for the condensed form of these rows."""


@dataclass(frozen=True)
class BlockGrid:
    """Partitions the world into blocks of ``cells`` x ``cells`` cells and regions of ``fan_in`` x ``fan_in`` blocks."""

    grid: Grid = Grid()
    cells: int | None = None
    fan_in: int = 10

    @property
    def size(self) -> int:
        return (
            self.cells * self.grid.step
            if self.cells
            else get_default_block_size(self.grid)
        )

    def windows(self, rasters: DataFrame) -> Windows:
        return Windows.of(rasters, self.grid, self.size, halo=1)

    def solve(
        self,
        rasters: DataFrame,
        problem: SeamProblem,
        summarise: Callable[[Window], Columns],
        finalise: Callable[[Window, Columns], Iterable[Record]],
        schema: str,
    ) -> DataFrame:
        """Run ``summarise`` on each window, resolve the seams, then run ``finalise`` on each window and its results.

        Both passes over the windows reuse the same shuffle, so the terrain is scanned and shuffled only once.
        """
        windows = self.windows(rasters)
        summaries = windows.map(
            lambda window: [{**window.block, **summarise(window)}],
            block_keyed_schema(problem.summary),
        )
        return windows.map_with(self.settle(summaries, problem), finalise, schema)

    def settle(
        self, summaries: DataFrame, problem: SeamProblem, span: int | None = None
    ) -> DataFrame:
        """Recursively solve ``summaries``, returning one result per row, keyed by its source block."""
        span = (span or self.size) * self.fan_in
        regions = summaries.selectExpr(
            *problem.summary,
            "block_y AS part_y",
            "block_x AS part_x",
            *(f"int({name} div {self.fan_in}) AS {name}" for name in BLOCK),
        )

        def condense_region(region, rows):
            yield {
                **region,
                **problem.condense(
                    to_numpy_columns(rows.select(problem.summary)), span
                ),
            }

        def solve_region(_region, rows, parent_rows=None):
            parent_results = (
                dict.fromkeys(problem.answer, np.empty(0, np.int64))
                if parent_rows is None
                else to_numpy_columns(parent_rows)
            )
            results = problem.solve(
                to_numpy_columns(rows.select(problem.summary)), parent_results
            )
            yield {
                "block_y": rows["part_y"].to_numpy(),
                "block_x": rows["part_x"].to_numpy(),
                **results,
            }

        if span >= self.grid.width:
            return map_groups(
                regions,
                BLOCK,
                lambda region, rows: solve_region(region, rows),
                block_keyed_schema(problem.answer),
            )
        region_summaries = map_groups(
            regions, BLOCK, condense_region, block_keyed_schema(problem.summary)
        )
        return map_cogroups(
            regions,
            self.settle(region_summaries, problem, span),
            BLOCK,
            solve_region,
            block_keyed_schema(problem.answer),
        )


def block_keyed_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema with the block key followed by ``columns`` as bigints."""
    return ", ".join([BLOCK_FIELDS, *(f"{name} bigint" for name in columns)])


def is_on_seam(pixel_ids: np.ndarray, span: int) -> np.ndarray:
    """Return a mask of the pixels on a boundary row or column shared by two closed regions."""
    gy, gx = decode_pixel_id(pixel_ids)
    return (gy % span == 0) | (gx % span == 0)


def is_on_region_border(pixel_ids: np.ndarray, span: int) -> np.ndarray:
    """Return a mask of the pixels that have a neighbour in another region."""
    gy, gx = decode_pixel_id(pixel_ids)
    return ((gy + 1) % span <= 1) | ((gx + 1) % span <= 1)


def outline(mask: np.ndarray) -> np.ndarray:
    """Return a copy of ``mask`` with all but the outermost rows and columns cleared."""
    border = mask.copy()
    border[1:-1, 1:-1] = False
    return border


def take(columns: Columns, indexer: np.ndarray) -> Columns:
    """Select rows from every column by boolean mask or integer indices."""
    return {name: values[indexer] for name, values in columns.items()}
