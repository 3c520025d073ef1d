"""Additional map layers derived from the terrain: alternative styles, labels, lines and meshes."""

from pyspark.sql import DataFrame, SparkSession

from hypsomap.functions.cells import cell_name_for_pixel
from hypsomap.grid import TILE_POSITION, Grid
from hypsomap.operators import styles
from hypsomap.operators.tiling import TILE_COLUMNS
from hypsomap.plans._inputs import terrain
from hypsomap.runtime.storage import checkpoint
from hypsomap.sinks.table import Output
from hypsomap.sinks.tiles import TileTable
from hypsomap.sources.tables import Source, read_table
from hypsomap.terrain import viewsheds
from hypsomap.terrain.coastlines import compute_coastline_points
from hypsomap.terrain.contours import trace_contours
from hypsomap.terrain.meshes import build_meshes
from hypsomap.terrain.prominence import find_prominent_peaks
from hypsomap.terrain.relief import render_hillshade, find_highest_summits
from hypsomap.terrain.seams import BlockGrid

_IMAGE_COLUMNS = ("n_pixels", "checksum", "png")


def build_palette_tiles(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write ``palette_tiles``: the full-resolution mosaic rendered in each colour scheme of the palette table."""
    palettes = styles.load_palettes(read_table(spark, source, "palettes"))
    tiles = styles.render_palette_tiles(terrain(spark, source), palettes, Grid(side))
    key = ("palette", "tile_y", "tile_x")
    return (
        Output(spark, output)
        .publish("palette_tiles", tiles, key)
        .selectExpr(*key, *_IMAGE_COLUMNS)
    )


def build_height_tiles(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write ``height_tiles``, which encode altitudes so that a browser can colour and query the terrain."""
    tiles = styles.render_height_tiles(terrain(spark, source), grid=Grid(side))
    published = _publish_tiles(spark, output, "height_tiles", tiles)
    return published.selectExpr(
        *TILE_POSITION, "min_altitude", "max_altitude", *_IMAGE_COLUMNS
    )


def build_hillshade_tiles(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write ``hillshade_tiles``: a seamless shaded-relief overlay for the mosaic."""
    tiles = render_hillshade(terrain(spark, source), Grid(side))
    return _publish_tiles(spark, output, "hillshade_tiles", tiles).selectExpr(
        "tile_y", "tile_x", *_IMAGE_COLUMNS
    )


def build_overviews_to_root(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write ``overview_tiles``: a pyramid with each level averaged from the previous one, up to a single root tile."""
    tiles = styles.render_overview_tiles(terrain(spark, source), Grid(side))
    return _publish_tiles(spark, output, "overview_tiles", tiles).selectExpr(
        *TILE_COLUMNS
    )


def compress_tiles_lossy(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tolerance: int = 4,
    side: int = 121,
) -> DataFrame:
    """Write ``light_tiles``: the mosaic quantized to a few dozen colours that approximate the originals."""
    tiles = styles.render_indexed_tiles(terrain(spark, source), tolerance, Grid(side))
    return _publish_tiles(spark, output, "light_tiles", tiles).select(
        tiles.drop("layer", "z", "row_key").columns
    )


def build_terrain_meshes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tolerance_m: float = 100,
    side: int = 121,
) -> DataFrame:
    """Write ``meshes``: a small triangle mesh per mosaic tile, without cracks between tiles or levels."""
    meshes = build_meshes(terrain(spark, source), tolerance_m, grid=Grid(side))
    return Output(spark, output).publish("meshes", meshes, TILE_POSITION)


def highest_peaks(
    spark: SparkSession, source: Source, *, per_tile: int = 10, side: int = 121
) -> DataFrame:
    """Return the ``per_tile`` highest summits of each mosaic tile at every level, for use as map labels."""
    return find_highest_summits(terrain(spark, source), per_tile, grid=Grid(side))


def peak_prominence(
    spark: SparkSession, source: Source, *, min_prominence: int = 300, side: int = 121
) -> DataFrame:
    """Select peaks to label on coarse maps by topographic prominence, the descent needed to reach higher ground."""
    return find_prominent_peaks(
        terrain(spark, source), min_prominence, BlockGrid(Grid(side))
    )


def contour_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    interval_m: int = 500,
    side: int = 121,
) -> DataFrame:
    """Write each tile's contour lines to ``contours`` and return their segment counts and lengths."""
    key = ("tile_y", "tile_x", "contour_m")
    contours = trace_contours(terrain(spark, source), interval_m, Grid(side))
    return (
        Output(spark, output)
        .publish("contours", contours, key)
        .selectExpr(*key, "n_segments", "length_px")
    )


def trace_coastlines(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write the ordered points of every coastline to ``coastlines`` and return one row per coastline."""
    line_key = ("gy", "gx", "heading")
    points = compute_coastline_points(terrain(spark, source), BlockGrid(Grid(side)))
    published = Output(spark, output).publish(
        "coastlines", points, (*line_key, "point_no")
    )
    return published.filter("point_no = 0").selectExpr(
        *line_key, "n_segments", "is_ring"
    )


def summit_viewsheds(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    mast_m: float = 30,
    reach: int = 100,
    side: int = 121,
) -> DataFrame:
    """Compute the viewshed of a mast on each cell's summit within a radius of ``reach`` pixels.

    Writes ``visible_pixels`` and returns the visible pixel count per summit.
    """
    observers = checkpoint(
        viewsheds.compute_summit_viewsheds(
            terrain(spark, source), mast_m, reach, Grid(side)
        )
    )
    Output(spark, output).publish(
        "visible_pixels", viewsheds.visible_pixels(observers, reach), ("gy", "gx")
    )
    return observers.select(
        cell_name_for_pixel(Grid(side)).alias("cell"),
        "gy",
        "gx",
        "altitude",
        "n_targets",
        "n_visible",
    )


def _publish_tiles(
    spark: SparkSession, output: str | None, table_name: str, tiles: DataFrame
) -> DataFrame:
    return TileTable.of(Output(spark, output), table_name).replace(tiles).read()
