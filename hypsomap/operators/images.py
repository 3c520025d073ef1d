"""Images as SQL arrays: a ``side`` length and ``argb`` pixel values in row-major order, where 0 is transparent."""

import numpy as np
from pyspark.sql import DataFrame

from hypsomap.functions import colours
from hypsomap.grid import CELL_LEVEL, TILE_POSITION, require_choice
from hypsomap.operators.tiling import (
    IMAGE_FIELDS,
    POSITION_FIELDS,
    with_layer_key,
    to_image_record,
    fill_canvas,
)
from hypsomap.runtime.tasks import map_rows

_IMAGE_SCHEMA = f"{POSITION_FIELDS}, side int, argb array<int>"


def rasterize_tiles(
    fragments: DataFrame, tile_size: int = 256, upper_band: str = "linear"
) -> DataFrame:
    """Render each tile's ``points`` to a canvas with one pixel per world pixel. Gaps stay transparent."""
    stops = colours.standard_stops(upper_band)

    def rasterize_tile(tile):
        side = tile_size << tile["z"]
        canvas = np.zeros((side, side), np.uint32)
        canvas[tile["py"], tile["px"]] = colours.colourise_samples(
            tile["altitude"], stops
        )
        yield {
            **tile,
            "side": side,
            "argb": (canvas >> 8 | canvas << 24).view(np.int32).ravel(),
        }

    return map_rows(
        fragments.select(*TILE_POSITION, "points.py", "points.px", "points.altitude"),
        rasterize_tile,
        _IMAGE_SCHEMA,
    )


def rasterize_cells(rasters: DataFrame, transpose: bool = False) -> DataFrame:
    """Render each cell's ``argb`` to a ``side`` x ``side`` canvas, padding short arrays with transparent pixels."""

    def rasterize_cell(cell):
        yield {
            **cell,
            "argb": fill_canvas(cell["argb"], cell["side"], transpose).ravel(),
        }

    cells = rasters.selectExpr(
        f"{CELL_LEVEL} AS z",
        "lat + 90 AS tile_y",
        "lon + 180 AS tile_x",
        "side",
        "argb",
    )
    return map_rows(cells, rasterize_cell, _IMAGE_SCHEMA)


def downsample_tiles(
    images: DataFrame, tile_size: int = 256, method: str = "nearest"
) -> DataFrame:
    """Reduce images to ``tile_size`` by sampling each block's centre pixel (``nearest``) or by a top-left ``crop``."""
    require_choice("method", method, "nearest", "crop")

    def downsample(image):
        stride = image["side"] // tile_size if method == "nearest" else 1
        canvas = image["argb"].reshape(image["side"], -1)[
            stride // 2 :: stride, stride // 2 :: stride
        ]
        yield {
            **image,
            "side": tile_size,
            "argb": canvas[:tile_size, :tile_size].ravel(),
        }

    return map_rows(
        images.select(*TILE_POSITION, "side", "argb"), downsample, _IMAGE_SCHEMA
    )


def encode_tiles(images: DataFrame, layer: str) -> DataFrame:
    """Encode images as the RGBA PNG tiles of a layer."""

    def encode(image):
        argb = image["argb"].view(np.uint32).reshape(image["side"], -1)
        yield {**image, **to_image_record(argb << 8 | argb >> 24)}

    encoded = map_rows(
        images.select(*TILE_POSITION, "side", "argb"),
        encode,
        f"{POSITION_FIELDS}, {IMAGE_FIELDS}",
    )
    return with_layer_key(encoded, layer)
