"""Represent the map as one row per pixel, for SQL queries.

These transformations run in the JVM and can be chained freely. To render whole maps, ``tiling`` produces the
same tiles while shuffling rectangular patches instead of individual pixels.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.functions import colours
from hypsomap.grid import TILE_POSITION, Grid
from hypsomap.operators.patches import RASTER_COLUMNS, extract_world_patch
from hypsomap.operators.rasters import resample_rasters, rebalance_rasters
from hypsomap.runtime.tasks import map_rows, repartition_for_compute


def explode_pixels(rasters: DataFrame) -> DataFrame:
    """Explode rasters into one row per sample, with ``row``, ``col``, ``altitude`` and the raster's other columns."""
    return rasters.selectExpr(
        "* EXCEPT (samples)", "posexplode(samples) AS (_index, _sample)"
    ).selectExpr(
        "* EXCEPT (_index, _sample)",
        "int(_index div side) AS row",
        "_index % side AS col",
        "int(_sample) AS altitude",
    )


def classify_elevation(
    pixels: DataFrame, breaks: Sequence[int] = colours.BREAKS
) -> DataFrame:
    """Add the ``band`` of each altitude: water, low, high or error. Upper bounds are inclusive."""
    return pixels.withColumn("band", colours.band(breaks=breaks))


def colorize(
    df: DataFrame, palette: colours.Stops | None = None, upper_band: str = "linear"
) -> DataFrame:
    """Add ``argb``: the colour of a pixel's ``altitude``, or the colours of a raster's ``samples``."""
    stops = palette or colours.standard_stops(upper_band)
    if "samples" in df.columns:
        return df.withColumn(
            "argb", F.expr(f"transform(samples, a -> {colours.argb_sql('a', stops)})")
        )
    return df.withColumn("argb", colours.argb(stops=stops))


def place_pixels(pixels: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Add world coordinates ``gy`` and ``gx`` to pixels from rasters at the grid's resolution, dropping the overlap."""
    cell_row_sql = "89 - lat" if grid.layout == "north_up" else "lat + 90"
    return pixels.filter(f"row < {grid.step} AND col < {grid.step}").selectExpr(
        "*",
        f"({cell_row_sql}) * {grid.step} + row AS gy",
        f"(lon + 180) * {grid.step} + col AS gx",
    )


def get_world_pixels(rasters: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Convert a delivery's current rasters to one row per pixel, with world coordinates."""
    return place_pixels(
        explode_pixels(resample_rasters(rebalance_rasters(rasters), grid.side)), grid
    )


def expand_levels(pixels: DataFrame, levels: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Repeat each row for each zoom level ``z``, where one map pixel spans ``factor`` world pixels."""
    return pixels.selectExpr(
        "*", f"explode(array({', '.join(map(str, levels))})) AS z"
    ).selectExpr("*", "shiftleft(1, z) AS factor")


def assign_tiles(pixels: DataFrame, tile_size: int = 256) -> DataFrame:
    """Add each pixel's tile and its offset ``py``, ``px`` within it, in world pixels. ``z`` defaults to 0 if missing."""
    with_level = pixels if "z" in pixels.columns else pixels.selectExpr("*", "0 AS z")
    span_sql = f"shiftleft({tile_size}, z)"
    return with_level.selectExpr(
        "*",
        f"int(gy div {span_sql}) AS tile_y",
        f"int(gx div {span_sql}) AS tile_x",
        f"gy % {span_sql} AS py",
        f"gx % {span_sql} AS px",
    )


def build_tile_fragments(pixels: DataFrame) -> DataFrame:
    """Collect pixels into a ``points`` array per tile and cell. Its size is bounded by the smaller of their areas."""
    return pixels.groupBy(*TILE_POSITION, "cell").agg(
        F.expr("collect_list(struct(py, px, altitude)) AS points")
    )


def build_raster_fragments(
    rasters: DataFrame, z: int = 0, grid: Grid = Grid()
) -> DataFrame:
    """Build the same fragments as ``build_tile_fragments`` for one level by splitting the current rasters map-side."""

    def split_raster(raster):
        for y, x, (top, left, values) in extract_world_patch(raster, grid).cut(
            grid.tile_size << z
        ):
            rows, columns = np.indices(values.shape, np.int32).reshape(2, -1)
            points = {
                "py": rows + top,
                "px": columns + left,
                "altitude": values.astype(np.int32).ravel(),
            }
            yield {"z": z, "tile_y": y, "tile_x": x, "cell": raster["cell"], **points}

    schema = "z int, tile_y int, tile_x int, cell string, py array<int>, px array<int>, altitude array<int>"
    pieces = map_rows(rasters.select("cell", *RASTER_COLUMNS), split_raster, schema)
    return pieces.selectExpr(
        *TILE_POSITION, "cell", "arrays_zip(py, px, altitude) AS points"
    )


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each tile's fragments into a single ``points`` array in row-major order."""
    return (
        repartition_for_compute(fragments, *TILE_POSITION)
        .groupBy(*TILE_POSITION)
        .agg(
            F.expr("int(count(*)) AS n_cells"),
            F.expr("sort_array(flatten(collect_list(points))) AS points"),
        )
    )
