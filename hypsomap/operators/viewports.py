"""Validate viewports, resolve the tiles they need and render their images."""

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats import png
from hypsomap.functions.keys import VALID_LEVEL_SQL, row_key
from hypsomap.functions.projection import (
    MAX_MERCATOR_LATITUDE,
    map_position,
    world_tile_counts,
)
from hypsomap.grid import TILE_KEY, Grid
from hypsomap.operators.patches import Patch
from hypsomap.operators.skew import Demand, Lookup
from hypsomap.operators.tiling import to_image_record
from hypsomap.runtime.tasks import map_groups

MAX_SCREEN_PIXELS = 8192

IS_VALID_VIEW = f"""coalesce(
    {VALID_LEVEL_SQL} AND abs(lat) <= if(layer = 'mosaic', 90, {MAX_MERCATOR_LATITUDE}) AND abs(lon) <= 180
    AND width BETWEEN 1 AND {MAX_SCREEN_PIXELS} AND height BETWEEN 1 AND {MAX_SCREEN_PIXELS}, false)"""

SCREEN_KEY = ("layer", "z", "top", "left", "height", "width")


def get_valid_views(viewports: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return distinct valid views with their centre (``cy``, ``cx``) and corner (``top``, ``left``) in map pixels."""
    return (
        viewports.filter(IS_VALID_VIEW)
        .selectExpr("viewport_id", "layer", "z", "lat", "lon", "width", "height")
        .distinct()
        .withColumns(map_position(grid))
        .selectExpr(
            "*",
            "int(floor(cy - height / 2)) AS top",
            "int(floor(cx - width / 2)) AS left",
        )
    )


def build_viewport_requests(viewports: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return one row per valid view and required tile, with the tile's ``url``. The map does not wrap around."""

    def explode_tiles_sql(centre: str, extent: str, tile_count: str) -> str:
        first = f"int(greatest(floor(({centre} - {extent} / 2) / {grid.tile_size}), 0))"
        last = f"int(least(ceil(({centre} + {extent} / 2) / {grid.tile_size}), {tile_count}) - 1)"
        return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))"

    return (
        get_valid_views(viewports, grid)
        .withColumns(world_tile_counts(grid))
        .selectExpr("*", f"{explode_tiles_sql('cy', 'height', 'n_rows')} AS tile_y")
        .selectExpr(
            "viewport_id",
            "layer",
            "z",
            "tile_y",
            f"{explode_tiles_sql('cx', 'width', 'n_columns')} AS tile_x",
        )
        .withColumn("url", F.concat(F.lit("/image/"), row_key()))
    )


def get_screen_tiles(views: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per distinct screen in ``views`` and tile it overlaps."""
    return explode_views_to_tiles(views.select(*SCREEN_KEY).distinct(), tile_size)


def explode_views_to_tiles(views: DataFrame, tile_size: int) -> DataFrame:
    """Explode each valid view into one row per tile its screen overlaps, including out-of-bounds tiles."""

    def explode_tiles_sql(start: str, extent: str) -> str:
        first, last = (
            f"int(floor(({pixel}) / {tile_size}))"
            for pixel in (start, f"{start} + {extent} - 1")
        )
        return f"explode(sequence({first}, {last}))"

    with_tile_y = views.selectExpr(
        "*", f"{explode_tiles_sql('top', 'height')} AS tile_y"
    )
    return with_tile_y.selectExpr(
        "*", f"{explode_tiles_sql('left', 'width')} AS tile_x"
    )


def render_views(views: DataFrame, tiles: DataFrame, tile_size: int = 256) -> DataFrame:
    """Stitch each valid view's image from the PNGs in ``tiles``, leaving missing or invalid tiles transparent.

    Views with the same screen are rendered once. Group size is bounded by the maximum screen size.
    """

    def render_screen(screen, group):
        canvas = np.zeros((screen["height"], screen["width"]), np.uint32)
        n_tiles_used = 0
        for y, x, content in zip(
            *(group[name].to_pylist() for name in ("tile_y", "tile_x", "png"))
        ):
            image = _decode_tile(content, tile_size) if content else None
            if image is not None:
                patch = Patch(y * tile_size, x * tile_size, image)
                top, left, visible = patch.within(
                    screen["top"], screen["left"], *canvas.shape
                )
                canvas[top : top + visible.shape[0], left : left + visible.shape[1]] = (
                    visible
                )
                n_tiles_used += 1
        yield {**screen, **to_image_record(canvas), "n_tiles_used": n_tiles_used}

    required_tiles = get_screen_tiles(views, tile_size)
    demand = Demand.of(required_tiles, TILE_KEY)
    screen_images = map_groups(
        Lookup.of(demand.only(tiles), TILE_KEY).join(
            required_tiles, ", ".join(SCREEN_KEY), demand=demand
        ),
        SCREEN_KEY,
        render_screen,
        "layer string, z int, top int, left int, height int, width int,"
        " n_tiles_used int, n_pixels bigint, checksum bigint, png binary",
    )
    return Lookup.of(screen_images, SCREEN_KEY).join(views, "viewport_id")


@functools.lru_cache(maxsize=256)
def _decode_tile(content: bytes, side: int) -> np.ndarray | None:
    return png.decode_square(content, side)
