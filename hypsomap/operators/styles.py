"""Alternative mosaic styles: custom palettes, encoded heights, averaged overviews and indexed colour."""

import functools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats import png
from hypsomap.formats.samples import rounded_mean
from hypsomap.functions import colours
from hypsomap.grid import ABSENT, MAX_ALTITUDE, MOSAIC_LEVELS, TILE_POSITION, VOID, Grid
from hypsomap.operators.patches import (
    RASTER_COLUMNS,
    Patch,
    block_reduce,
    paste_altitudes,
    extract_world_patch,
)
from hypsomap.operators.skew import Lookup
from hypsomap.operators.tiling import (
    IMAGE_FIELDS,
    POSITION_FIELDS,
    TILE_PIECE_SCHEMA,
    with_layer_key,
    to_image_record,
)
from hypsomap.operators.windows import Windows
from hypsomap.runtime.storage import checkpoint_and_aggregate
from hypsomap.runtime.tasks import map_groups, map_rows, repartition_for_compute

# Approximate number of palettes rendered from each copy of a tile's altitudes.
_PALETTES_PER_BUCKET = 16


def load_palettes(stops: DataFrame) -> DataFrame:
    """Return each ``palette`` with its ``stops`` sorted by altitude, keeping the latest stop per altitude."""
    latest_stops = stops.groupBy("palette", "altitude").agg(
        F.expr(f"max_by(rgb, stop_id) & {0xFFFFFF} AS rgb")
    )
    return latest_stops.groupBy("palette").agg(
        F.expr("sort_array(collect_list(struct(altitude, rgb))) AS stops")
    )


def render_palette_tiles(
    rasters: DataFrame, palettes: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Render the full-resolution mosaic in every palette, partitioning the work by tile and palette bucket."""

    def serialize_altitudes(window):
        yield {**window.tile, "altitudes": window.own.tobytes()}

    def render_tile(tile):
        altitudes = np.frombuffer(tile["altitudes"], np.int32).reshape(
            grid.tile_size, -1
        )
        for palette in tile["palettes"]:
            stops = tuple((stop["altitude"], stop["rgb"]) for stop in palette["stops"])
            yield {
                **tile,
                **palette,
                **to_image_record(colours.colourise_altitudes(altitudes, stops)),
            }

    palettes, metrics = checkpoint_and_aggregate(palettes, n_palettes=F.count("*"))
    n_buckets = max(1, math.ceil(metrics["n_palettes"] / _PALETTES_PER_BUCKET))
    palette_buckets = palettes.groupBy(
        F.expr(f"int(pmod(xxhash64(palette), {n_buckets})) AS share")
    ).agg(F.expr("collect_list(struct(palette, stops)) AS palettes"))
    tiles = Windows.of(rasters, grid, grid.tile_size).map(
        serialize_altitudes, f"{POSITION_FIELDS}, altitudes binary"
    )
    tile_buckets = tiles.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) AS share"
    )
    if n_buckets > 1:
        tile_buckets = repartition_for_compute(
            tile_buckets, "tile_y", "tile_x", "share"
        )
    tile_buckets = Lookup.of(palette_buckets, ["share"]).join(
        tile_buckets, "tile_y, tile_x", "inner"
    )
    return map_rows(
        tile_buckets, render_tile, f"palette string, {POSITION_FIELDS}, {IMAGE_FIELDS}"
    )


def render_height_tiles(
    rasters: DataFrame, levels: Sequence[int] = MOSAIC_LEVELS, grid: Grid = Grid()
) -> DataFrame:
    """Render tiles that encode each pixel's mean valid altitude, offset by 32768, in the red and green channels."""
    if grid.step % (1 << max(levels)):
        raise ValueError(
            f"map pixels of level {max(levels)} would straddle cells of side {grid.side}"
        )

    def split_into_pieces(raster):
        patch = extract_world_patch(raster, grid)
        for z in levels:
            yield from _downsample_mean(patch, 1 << z).tile_pieces(z, grid.tile_size)

    def render_tile(tile, pieces):
        heights = paste_altitudes(pieces, grid.tile_size)
        valid_mask = heights > VOID
        if valid_mask.any():
            image = ((heights - VOID).astype(np.uint32) << 16 | png.OPAQUE) * valid_mask
            yield {
                **tile,
                **to_image_record(image),
                "min_altitude": heights[valid_mask].min(),
                "max_altitude": heights.max(),
            }

    pieces = map_rows(
        rasters.select(*RASTER_COLUMNS), split_into_pieces, TILE_PIECE_SCHEMA
    )
    schema = f"{POSITION_FIELDS}, min_altitude int, max_altitude int, {IMAGE_FIELDS}"
    return with_layer_key(
        map_groups(pieces, TILE_POSITION, render_tile, schema), "height"
    )


def render_overview_tiles(rasters: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Render overviews from level 1 until the world fits in one tile, averaging each level from the previous one.

    Each window covers at least one pixel of the coarsest level, so it can be downsampled through every level
    independently. This takes two shuffles regardless of the number of levels.
    """
    root_level = ((grid.width - 1) // grid.tile_size).bit_length()

    def downsample_window(window):
        patch = Patch(window.top, window.left, window.own)
        for z in range(1, root_level + 1):
            patch = _downsample_mean(patch, 2)
            yield from patch.tile_pieces(z, grid.tile_size)

    def render_tile(tile, pieces):
        heights = paste_altitudes(pieces, grid.tile_size)
        if (heights > VOID).any():
            yield {
                **tile,
                **to_image_record(
                    colours.colourise_altitudes(heights) * (heights > VOID)
                ),
            }

    pieces = Windows.of(rasters, grid, max(1 << root_level, 512)).map(
        downsample_window, TILE_PIECE_SCHEMA
    )
    return with_layer_key(
        map_groups(
            pieces, TILE_POSITION, render_tile, f"{POSITION_FIELDS}, {IMAGE_FIELDS}"
        ),
        "overview",
    )


def render_indexed_tiles(
    rasters: DataFrame, tolerance: int = 4, grid: Grid = Grid()
) -> DataFrame:
    """Render full-resolution tiles as indexed PNGs with a per-channel colour error of at most ``tolerance``."""
    if len(_quantize_palette(tolerance)[0]) > 256:
        raise ValueError(
            f"a tolerance of {tolerance} needs more colours than an indexed image can hold"
        )

    def render_tile(window):
        palette, palette_indices, channel_errors = _quantize_palette(tolerance)
        table_indices = window.own - ABSENT
        used_table_indices = np.flatnonzero(np.bincount(table_indices.ravel()))
        used_palette_indices = np.unique(palette_indices[used_table_indices])
        pixel_indices = np.searchsorted(
            used_palette_indices, np.arange(len(palette))
        ).take(palette_indices.take(table_indices))
        content = png.encode_indexed(pixel_indices, palette[used_palette_indices])
        yield {
            **window.tile,
            "n_pixels": np.count_nonzero(table_indices),
            "n_colours": np.count_nonzero(palette[used_palette_indices]),
            "max_error": channel_errors[used_table_indices].max(),
            "n_bytes": len(content),
            "png": content,
        }

    schema = f"{POSITION_FIELDS}, n_pixels bigint, n_colours int, max_error int, n_bytes bigint, png binary"
    return with_layer_key(
        Windows.of(rasters, grid, grid.tile_size).map(render_tile, schema), "mosaic"
    )


def _downsample_mean(patch: Patch, factor: int) -> Patch:
    """Downsample to the rounded mean of the valid altitudes in each block, or ``VOID`` if there are none."""
    valid_mask = patch.values > VOID
    count, total = (
        block_reduce(array.astype(np.int64), factor, np.add)
        for array in (valid_mask, patch.values * valid_mask)
    )
    means = np.where(count > 0, rounded_mean(total, count), VOID)
    return Patch(patch.top // factor, patch.left // factor, means.astype(np.int16))


@functools.lru_cache(maxsize=4)
def _quantize_palette(tolerance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a quantized palette, plus the palette index and maximum channel error of each standard colour.

    The land colour ramp is split greedily into the longest runs that one colour can approximate. All tiles use
    the same palette, so colours are consistent across tile borders.
    """
    original = (
        colours.colour_table(colours.standard_stops())
        .view(np.uint8)
        .reshape(-1, 4)
        .astype(np.int32)
    )
    quantized = original.copy()
    start = 1 - ABSENT
    stop = MAX_ALTITUDE + 1 - ABSENT
    while start < stop:
        running_min = np.minimum.accumulate(original[start:stop])
        running_max = np.maximum.accumulate(original[start:stop])
        run_length = np.count_nonzero(
            (running_max - running_min).max(axis=1) <= 2 * tolerance
        )
        quantized[start : start + run_length] = (
            running_min[run_length - 1] + running_max[run_length - 1]
        ) // 2
        start += run_length
    palette, palette_indices = np.unique(
        quantized.astype(np.uint8).view(np.uint32).ravel(), return_inverse=True
    )
    return palette, palette_indices, abs(quantized - original).max(axis=1)
