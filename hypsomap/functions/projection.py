"""Projection of geographic coordinates onto the mosaic and Web Mercator maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsomap.grid import Grid

# Maximum latitude accepted for views, slightly below the projection's actual limit.
MAX_MERCATOR_LATITUDE = 85


def map_position(grid: Grid = Grid()) -> dict[str, Column]:
    """Project a row's ``lat`` and ``lon`` to pixel coordinates ``cy`` and ``cx`` for its ``layer`` and ``z``."""
    scale = "shiftleft(1L, z)"
    world_size = f"({grid.tile_size} * {scale})"
    return {
        "cy": F.expr(
            f"if(layer = 'mosaic', (90 - lat) * {grid.step} / {scale},"
            f" (1 - asinh(tan(radians(lat))) / pi()) / 2 * {world_size})"
        ),
        "cx": F.expr(
            f"if(layer = 'mosaic', (lon + 180) * {grid.step} / {scale}, (lon + 180) / 360 * {world_size})"
        ),
    }


def world_tile_counts(grid: Grid = Grid()) -> dict[str, Column]:
    """Return ``n_rows`` and ``n_columns`` of the world tile grid for a row's ``layer`` and ``z``."""

    def count_tiles(n_pixels: int) -> Column:
        return F.expr(
            f"if(layer = 'mosaic', ceil({n_pixels} / shiftleft({grid.tile_size}L, z)), shiftleft(1L, z))"
        )

    return {"n_rows": count_tiles(grid.height), "n_columns": count_tiles(grid.width)}
