"""Jobs that run a full map build.

Each job writes ``tiles``, which replaces the previous table only once the write is complete, and
``rejects``, which lists the rejected input with the reason.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.grid import MERCATOR_LEVELS, Grid
from hypsomap.operators.deliveries import Delivery, ingest_sequence_files
from hypsomap.operators.mercator import render_mercator_tiles
from hypsomap.operators.tiling import (
    TILE_COLUMNS,
    render_cell_tiles,
    render_mosaic_tiles,
    with_row_key,
)
from hypsomap.plans._inputs import read_file_delivery, read_packed_delivery
from hypsomap.runtime.session import run_concurrently
from hypsomap.sinks.table import Output
from hypsomap.sinks.tiles import TileTable, new_mosaic_metadata
from hypsomap.sources.sequence_files import read_splits
from hypsomap.sources.tables import Source


def build_cell_tiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Render one altitude-coloured PNG per one-degree cell from its current height file."""
    delivery = read_file_delivery(spark, source)
    return _publish_build(
        spark,
        output,
        render_cell_tiles(delivery.rasters, keep=("path", "modified_at")),
        delivery,
    )


def build_cell_tiles_from_sequence(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Render one PNG per cell from SequenceFiles of packed rasters, preserving the full 32-bit values."""
    delivery = ingest_sequence_files(read_splits(spark, source))
    return _publish_build(spark, output, render_cell_tiles(delivery.rasters), delivery)


def build_mosaic_tiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    side: int = 121,
    tile_size: int = 256,
) -> DataFrame:
    """Stitch packed rasters into a north-up world mosaic and split it into full-resolution tiles."""
    return build_pyramid(
        spark, source, output, levels=(0,), side=side, tile_size=tile_size
    )


def build_pyramid(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    levels: Sequence[int] = (1, 2, 3),
    side: int = 121,
    tile_size: int = 256,
) -> DataFrame:
    """Build mosaic zoom levels from packed rasters; each level halves the resolution of the previous one."""
    delivery = read_packed_delivery(spark, source)
    grid = Grid(side, tile_size)
    tiles = render_mosaic_tiles(delivery.rasters, levels, grid)
    return _publish_build(
        spark, output, tiles, delivery, "n_cells", mosaic=new_mosaic_metadata(grid)
    )


def build_mercator_tiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    levels: Sequence[int] = MERCATOR_LEVELS,
    side: int = 121,
) -> DataFrame:
    """Reproject the terrain into Web Mercator tiles. Other layers in the table are preserved."""
    delivery = read_file_delivery(spark, source)
    out = Output(spark, output)
    tile_table = TileTable.of(out)
    tiles = render_mercator_tiles(delivery.rasters, levels, Grid(side))
    run_concurrently(
        spark,
        lambda: tile_table.replace_layer("mercator", tiles),
        lambda: out.set_aside(delivery.rejects),
    )
    return tile_table.layer("mercator").selectExpr(*TILE_COLUMNS)


def build_cell_tiles_legacy(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sample_type: str = "int32",
    transpose: bool = True,
    upper_band: str = "step",
) -> DataFrame:
    """Render cell tiles with the quirks of legacy stores, so a migration can be validated against one.

    Pairs of 16-bit samples are read as one int32, images are transposed and the upper colour band is not
    interpolated. Each quirk can be disabled independently. Writes to ``legacy_cell_tiles``.
    """
    delivery = read_file_delivery(spark, source)
    tiles = render_cell_tiles(delivery.rasters, sample_type, transpose, upper_band)
    return _publish_build(spark, output, tiles, delivery, table="legacy_cell_tiles")


def build_mosaic_tiles_legacy(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    side: int = 121,
    z_label: int = 1,
) -> DataFrame:
    """Build the mosaic with the legacy key scheme, for clients that depend on it.

    Latitude bands are stacked in reverse order, shared edges are duplicated, and full resolution is labelled
    as level ``z_label``. Writes to ``legacy_mosaic_tiles``.
    """
    delivery = read_packed_delivery(spark, source)
    tiles = render_mosaic_tiles(
        delivery.rasters, (0,), Grid(side, layout="stacked"), upper_band="step"
    )
    relabelled = with_row_key(tiles.withColumn("z", F.lit(z_label)))
    return _publish_build(
        spark, output, relabelled, delivery, table="legacy_mosaic_tiles"
    )


def build_pyramid_legacy(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    levels: Sequence[int] = (1, 2, 3),
    side: int = 121,
    method: str = "crop",
    shrink_from: int = 2,
) -> DataFrame:
    """Build legacy zoom levels, where level 1 tiles are twice the size and the other levels are cropped.

    Writes to ``legacy_pyramid_tiles``.
    """
    delivery = read_packed_delivery(spark, source)
    tiles = render_mosaic_tiles(
        delivery.rasters,
        levels,
        Grid(side, layout="stacked"),
        "step",
        method,
        shrink_from,
    )
    return _publish_build(spark, output, tiles, delivery, table="legacy_pyramid_tiles")


def _publish_build(
    spark: SparkSession,
    output: str | None,
    tiles: DataFrame,
    delivery: Delivery,
    *extra_columns: str,
    table: str = "tiles",
    **metadata,
) -> DataFrame:
    out = Output(spark, output)
    tile_table = TileTable.of(out, table)
    run_concurrently(
        spark,
        lambda: tile_table.replace(tiles, **metadata),
        lambda: out.set_aside(delivery.rejects),
    )
    return tile_table.read().selectExpr(*TILE_COLUMNS, *extra_columns)
