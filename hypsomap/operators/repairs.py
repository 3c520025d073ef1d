"""Reconcile a tile table with the expected tiles, and re-render those that are missing, damaged or stale."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.grid import CELL_LEVEL, TILE_KEY, TILE_POSITION, Grid
from hypsomap.operators.mercator import (
    render_mercator_tiles,
    explode_cells_to_mercator_tiles,
)
from hypsomap.operators.tiling import (
    render_cell_tiles,
    render_mosaic_tiles,
    explode_cells_to_tiles,
)


def get_expected_tiles(
    cells: DataFrame, grid: Grid = Grid(), with_mercator: bool = False
) -> DataFrame:
    """Return one row per tile and source cell in ``cells``, with the tile's expected ``side``."""
    cell_columns = ("lat", "lon", "modified_at")
    mosaic = explode_cells_to_tiles(cells, grid=grid)
    tiles = mosaic.selectExpr(
        "'mosaic' AS layer", *TILE_POSITION, f"{grid.tile_size} AS side", *cell_columns
    ).union(
        cells.selectExpr(
            "'cell'", str(CELL_LEVEL), "lat + 90", "lon + 180", "side", *cell_columns
        )
    )
    if with_mercator:
        mercator = explode_cells_to_mercator_tiles(
            cells.select(*cell_columns), grid=Grid(grid.side)
        )
        tiles = tiles.union(
            mercator.selectExpr(
                "'mercator'", *TILE_POSITION, str(Grid.tile_size), *cell_columns
            )
        )
    return tiles


def find_outdated_tiles(expected: DataFrame, versions: DataFrame) -> DataFrame:
    """Return expected tiles that are ``missing`` from ``versions`` or ``stale`` (older than a source cell)."""
    last_written = versions.groupBy(*TILE_KEY).agg(
        F.expr("max(written_at) AS written_at")
    )
    return (
        expected.join(last_written, list(TILE_KEY), "left")
        .filter("written_at IS NULL OR written_at < modified_at")
        .groupBy(
            *TILE_KEY,
            F.expr("if(written_at IS NULL, 'missing', 'stale') AS reason"),
            "written_at",
        )
        .agg(
            F.expr("max(modified_at) AS source_at"),
            F.expr("int(count(*)) AS n_newer_cells"),
        )
    )


def find_tiles_to_repair(expected: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return the keys to render, with the reason as ``outcome``. ``inspected`` describes each stored key's image."""
    expected_keys = expected.groupBy(*TILE_KEY, "side").agg(
        F.expr("max(modified_at) AS source_at")
    )
    outcome_sql = """CASE WHEN written_at IS NULL THEN 'missing'
                      WHEN NOT (width <=> side AND height <=> side) THEN 'damaged'
                      WHEN written_at < source_at THEN 'stale' END AS outcome"""
    return (
        expected_keys.join(inspected, list(TILE_KEY), "left")
        .selectExpr(*TILE_KEY, outcome_sql)
        .filter("outcome IS NOT NULL")
    )


def render_repaired_tiles(
    repairs: DataFrame, rasters: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Render only the tiles from ``find_tiles_to_repair``. The world's tile count bounds the broadcast sizes."""

    def broadcast_positions(layer: str) -> DataFrame:
        return F.broadcast(
            repairs.filter(F.col("layer") == layer).select(*TILE_POSITION)
        )

    cell_rasters = rasters.join(
        broadcast_positions("cell"),
        F.expr("tile_y = lat + 90 AND tile_x = lon + 180"),
        "left_semi",
    )
    layers = (
        render_cell_tiles(cell_rasters, keep=("path", "modified_at")),
        render_mosaic_tiles(rasters, grid=grid, only=broadcast_positions("mosaic")),
        render_mercator_tiles(
            rasters, grid=Grid(grid.side), only=broadcast_positions("mercator")
        ),
    )
    rendered = functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), layers
    )
    return rendered.join(F.broadcast(repairs), list(TILE_KEY))
