"""Render coloured tiles from the current raster of each cell."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats import png
from hypsomap.formats.samples import decode_raster
from hypsomap.functions import colours
from hypsomap.functions.keys import row_key
from hypsomap.grid import CELL_LEVEL, MOSAIC_LEVELS, TILE_POSITION, Grid, require_choice
from hypsomap.operators.patches import (
    PIECE_FIELDS,
    RASTER_COLUMNS,
    paste_altitudes,
    extract_world_patch,
)
from hypsomap.operators.rasters import SAMPLE_BYTES, rebalance_rasters
from hypsomap.runtime.tasks import Record, map_groups, map_rows, derive_schema

POSITION_FIELDS = "z int, tile_y int, tile_x int"
IMAGE_FIELDS = "side int, n_pixels bigint, checksum bigint, png binary"
TILE_PIECE_SCHEMA = f"{POSITION_FIELDS}, {PIECE_FIELDS}"
TILE_COLUMNS = (*TILE_POSITION, "row_key", "side", "n_pixels", "checksum", "png")


def to_image_record(image: np.ndarray) -> Record:
    """Encode an image as a record matching ``IMAGE_FIELDS``."""
    return {
        "side": len(image),
        **png.compute_image_stats(image),
        "png": png.encode(image),
    }


def with_row_key(rows: DataFrame) -> DataFrame:
    """Add ``row_key``, the ``z/tile_y/tile_x`` key used to request a tile."""
    return rows.withColumn("row_key", row_key())


def with_layer_key(tiles: DataFrame, layer: str) -> DataFrame:
    """Add the ``layer`` and ``row_key`` columns to tiles that already have a position."""
    return tiles.select(F.lit(layer).alias("layer"), "*", row_key().alias("row_key"))


def filter_by_positions(rows: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Filter rows to the given tile positions, if any. The broadcast is bounded by the global tile count."""
    return (
        rows
        if positions is None
        else rows.join(F.broadcast(positions), list(TILE_POSITION), "left_semi")
    )


def fill_canvas(pixels: np.ndarray, side: int, transpose: bool) -> np.ndarray:
    """Fill a square image in row-major or column-major order, padding with transparent pixels."""
    canvas = np.zeros(side * side, pixels.dtype)
    canvas[: pixels.size] = pixels.ravel()[: canvas.size]
    return canvas.reshape(side, side, order="F" if transpose else "C")


def render_cell_tiles(
    rasters: DataFrame,
    sample_type: str | None = None,
    transpose: bool = False,
    upper_band: str = "linear",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Render one ``cell`` layer tile per raster at its native size, passing through the columns in ``keep``.

    ``sample_type`` forces the content to be decoded as that type, regardless of its actual encoding.
    """
    if sample_type is not None:
        require_choice("sample_type", sample_type, *SAMPLE_BYTES)
    stops = colours.standard_stops(upper_band)

    def render_tile(cell):
        if sample_type is None:
            samples = decode_raster(cell)
        else:
            width = SAMPLE_BYTES[sample_type]
            samples = np.frombuffer(
                cell["content"], f">i{width}", len(cell["content"]) // width
            )
        yield {
            **cell,
            **to_image_record(
                fill_canvas(
                    colours.colourise_samples(samples, stops), cell["side"], transpose
                )
            ),
        }

    cells = rebalance_rasters(rasters).selectExpr(
        f"{CELL_LEVEL} AS z",
        "lat + 90 AS tile_y",
        "lon + 180 AS tile_x",
        *keep,
        "side",
        "content",
    )
    return with_layer_key(
        map_rows(
            cells,
            render_tile,
            derive_schema(cells, without=["content"], plus=IMAGE_FIELDS),
        ),
        "cell",
    )


def render_mosaic_tiles(
    rasters: DataFrame,
    levels: Sequence[int] = MOSAIC_LEVELS,
    grid: Grid = Grid(),
    upper_band: str = "linear",
    method: str = "nearest",
    shrink_from: int = 0,
    only: DataFrame | None = None,
    spread_by: Sequence[str] = TILE_POSITION,
) -> DataFrame:
    """Render the ``mosaic`` layer at all ``levels``, optionally limited to the tile positions in ``only``.

    A tile at level z spans ``2**z`` world pixels per image pixel along each edge. It samples the centre
    pixel of each square, or with ``method="crop"`` shows only the tile's top-left corner; levels below
    ``shrink_from`` keep full resolution in a larger image. Pixels are downsampled before the single shuffle
    shared by all levels, which partitions by ``spread_by``. ``n_cells`` counts the cells each tile covers.
    """
    require_choice("method", method, "nearest", "crop")
    stops = colours.standard_stops(upper_band)
    side_by_level = {
        z: grid.tile_size << z if z < shrink_from else grid.tile_size for z in levels
    }

    def split_raster(raster):
        patch = extract_world_patch(raster, grid)
        for z, side in side_by_level.items():
            if method == "nearest" and z >= shrink_from:
                yield from patch.thin(1 << z).tile_pieces(z, side)
            else:
                for y, x, piece in patch.cut(grid.tile_size << z):
                    yield piece.within(0, 0, side, side).record(z=z, tile_y=y, tile_x=x)

    def render_tile(tile, pieces):
        image = colours.colourise_altitudes(
            paste_altitudes(pieces, side_by_level[tile["z"]]), stops
        )
        yield {**tile, **to_image_record(image), "n_cells": len(pieces)}

    pieces = filter_by_positions(
        map_rows(rasters.select(*RASTER_COLUMNS), split_raster, TILE_PIECE_SCHEMA), only
    )
    tiles = map_groups(
        pieces,
        TILE_POSITION,
        render_tile,
        f"{POSITION_FIELDS}, {IMAGE_FIELDS}, n_cells int",
        spread_by,
    )
    return with_layer_key(tiles, "mosaic")


def patch_mosaic(
    tiles: DataFrame,
    changed_rasters: DataFrame,
    all_rasters: DataFrame,
    levels: Sequence[int] = MOSAIC_LEVELS,
    grid: Grid = Grid(),
    spread_by: Sequence[str] = TILE_POSITION,
) -> DataFrame:
    """Overlay ``changed_rasters`` on the mosaic ``tiles`` and return only the affected tiles.

    Unchanged pixels come from the existing image, so cost scales with the change rather than the map. An
    externally written image may contain anything, so that tile is re-rendered with its other cells taken from
    ``all_rasters``. ``outcome`` is ``redrawn`` or ``added``, and ``n_changed_cells`` counts the tile's changed
    cells. Work is partitioned by ``spread_by``. ``tiles`` and ``changed_rasters`` are scanned several times,
    but the images are read only once. All broadcasts are bounded by the size of the world grid.
    """

    def split_raster(raster):
        patch = extract_world_patch(raster, grid)
        return (
            piece
            for z in levels
            for piece in patch.thin(1 << z).tile_pieces(z, grid.tile_size)
        )

    def to_pieces(rasters: DataFrame, is_changed: bool) -> DataFrame:
        return map_rows(
            rasters.select(*RASTER_COLUMNS), split_raster, TILE_PIECE_SCHEMA
        ).withColumn("is_changed", F.lit(is_changed))

    def patch_tile(tile, group):
        records = group.select(
            ["top", "left", "is_changed", "n_cells", "png"]
        ).to_pylist()
        pieces = [record for record in records if record["is_changed"] is not None]
        base_tile = next(
            (record for record in records if record["n_cells"] is not None), None
        )
        overlay = colours.colourise_altitudes(paste_altitudes(group, grid.tile_size))
        base_image = (
            png.decode(base_tile["png"]) if base_tile else np.zeros_like(overlay)
        )
        n_new_cells = sum(
            not base_image[piece["top"], piece["left"]] for piece in pieces
        )
        yield {
            **tile,
            **to_image_record(np.where(overlay, overlay, base_image)),
            "n_cells": n_new_cells + (base_tile["n_cells"] if base_tile else 0),
            "outcome": "redrawn" if len(records) > len(pieces) else "added",
            "n_changed_cells": sum(piece["is_changed"] for piece in pieces),
        }

    cell_key = ["lat", "lon"]
    affected_positions = (
        explode_cells_to_tiles(changed_rasters.select(cell_key), levels, grid)
        .select(*TILE_POSITION)
        .distinct()
    )
    existing_tiles = filter_by_positions(
        tiles.select(*TILE_POSITION, "n_cells", "png"), affected_positions
    )
    rebuild_positions = existing_tiles.filter("n_cells IS NULL").select(*TILE_POSITION)
    pieces = to_pieces(changed_rasters, True)
    if not rebuild_positions.isEmpty():
        rebuild_cells = filter_by_positions(
            explode_cells_to_tiles(all_rasters.select(cell_key), levels, grid),
            rebuild_positions,
        ).select(cell_key)
        neighbours = all_rasters.join(
            F.broadcast(rebuild_cells.subtract(changed_rasters.select(cell_key))),
            cell_key,
            "left_semi",
        )
        pieces = pieces.unionByName(
            filter_by_positions(to_pieces(neighbours, False), rebuild_positions)
        )
    schema = f"{POSITION_FIELDS}, {IMAGE_FIELDS}, n_cells int, outcome string, n_changed_cells int"
    pieces_and_images = pieces.unionByName(existing_tiles, allowMissingColumns=True)
    return with_layer_key(
        map_groups(pieces_and_images, TILE_POSITION, patch_tile, schema, spread_by),
        "mosaic",
    )


def explode_cells_to_tiles(
    cells: DataFrame, levels: Sequence[int] = MOSAIC_LEVELS, grid: Grid = Grid()
) -> DataFrame:
    """Explode each cell into one row per mosaic tile that samples it, without reading raster content."""
    lat_band = "89 - lat" if grid.layout == "north_up" else "lat + 90"

    def explode_tiles_sql(degrees: str) -> str:
        start, stop = (
            f"shiftright(({degrees} + {offset}) * {grid.step} + (shiftleft(1, z) - 1) div 2, z)"
            for offset in (0, 1)
        )
        tile_range = f"sequence(int({start} div {grid.tile_size}), int(({stop} - 1) div {grid.tile_size}))"
        return f"explode(if({start} < {stop}, {tile_range}, NULL))"

    return (
        cells.selectExpr("*", f"explode(array({', '.join(map(str, levels))})) AS z")
        .selectExpr("*", f"{explode_tiles_sql(lat_band)} AS tile_y")
        .selectExpr("*", f"{explode_tiles_sql('lon + 180')} AS tile_x")
    )


def describe_fragments(
    rasters: DataFrame, levels: Sequence[int] = MOSAIC_LEVELS, grid: Grid = Grid()
) -> DataFrame:
    """Return each cell's bounding box within each mosaic tile and its contribution to the tile's checksum."""

    def describe_raster(raster):
        patch = extract_world_patch(raster, grid)
        for z in levels:
            for y, x, (top, left, values) in patch.thin(1 << z).cut(grid.tile_size):
                yield {
                    **raster,
                    **png.compute_image_stats(
                        colours.colourise_altitudes(values), top, left, grid.tile_size
                    ),
                    "z": z,
                    "tile_y": y,
                    "tile_x": x,
                    "py0": top,
                    "px0": left,
                    "height": values.shape[0],
                    "width": values.shape[1],
                    "n_water": np.count_nonzero(values <= 0),
                }

    return map_rows(
        rebalance_rasters(rasters).select("cell", "path", *RASTER_COLUMNS),
        describe_raster,
        f"{POSITION_FIELDS}, cell string, path string, py0 int, px0 int, height int, width int,"
        " n_water bigint, checksum bigint",
    )
