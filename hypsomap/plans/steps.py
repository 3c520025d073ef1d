"""The individual pipeline steps, from raw files to tile responses, exposed as standalone jobs.

The build jobs run the same pipeline end to end. These jobs return each step's intermediate output for a whole
delivery, for debugging an incorrect map or for further processing in SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from hypsomap.grid import CELL_LEVEL, TILE_KEY, Grid
from hypsomap.operators import deliveries, images, pixels, rasters, requests, tiling
from hypsomap.operators.store import get_current_tiles
from hypsomap.plans._inputs import read_request_demand, read_logged_requests, terrain
from hypsomap.sources.folders import load_files
from hypsomap.sources.sequence_files import read_splits, scan_records
from hypsomap.sources.tables import Source, is_parquet, read_table


def locate_cells(
    spark: SparkSession, source: Source, *, errors: str = "drop"
) -> DataFrame:
    """Parse the cell from each height file's name."""
    return deliveries.locate_cells(
        read_table(spark, source, "raster_files").select("path"), errors
    )


def decode_samples(
    spark: SparkSession,
    source: Source,
    *,
    sample_type: str = "int16",
    errors: str = "drop"
) -> DataFrame:
    """Decode each height file into an array of samples."""
    files = load_files(read_table(spark, source, "raster_files")).select(
        "path", "content"
    )
    return rasters.decode_samples(files, sample_type=sample_type, errors=errors)


def unpack_rasters(
    spark: SparkSession, source: Source, *, errors: str = "drop"
) -> DataFrame:
    """Unpack each packed record into an array of 32-bit samples.

    For SequenceFile input, ``record_id`` is unique only within a file.
    """
    if is_parquet(source, "packed_rasters"):
        records = read_table(spark, source, "packed_rasters").dropDuplicates(
            ["record_id"]
        )
    else:
        entries = scan_records(read_splits(spark, source, "packed_rasters")).filter(
            "problem IS NULL"
        )
        records = entries.selectExpr(
            "bigint(record_no) AS record_id", "record_key AS path", "payload"
        )
    return rasters.unpack_rasters(records, errors=errors)


def narrow_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Downcast the samples of each packed record to 16 bits."""
    return rasters.narrow_samples(unpack_rasters(spark, source))


def rebalance_rasters(
    spark: SparkSession, source: Source, *, partitions: int = 64
) -> DataFrame:
    """Repartition the current rasters as for rendering, and return each raster's partition ID and size."""
    rebalanced = rasters.rebalance_rasters(terrain(spark, source), partitions)
    return rebalanced.selectExpr(
        "spark_partition_id() AS partition",
        "cell",
        "side",
        "octet_length(content) AS n_bytes",
    )


def explode_pixels(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the current rasters at native resolution into one record per sample, with its row and column index."""
    current_rasters = rasters.rebalance_rasters(
        terrain(spark, source).select("cell", "path", "content")
    )
    return pixels.explode_pixels(rasters.decode_samples(current_rasters)).selectExpr(
        "cell", "row", "col", "altitude"
    )


def place_pixels(spark: SparkSession, source: Source, *, side: int = 121) -> DataFrame:
    """Assign world pixel coordinates to every sample used in the mosaic."""
    return _read_world_pixels(spark, source, side).selectExpr(
        "cell", "row", "col", "gy", "gx", "altitude"
    )


def classify_elevation(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Return the altitude band of every world pixel."""
    return pixels.classify_elevation(
        _read_world_pixels(spark, source, side)
    ).selectExpr("gy", "gx", "altitude", "band")


def colorize(
    spark: SparkSession, source: Source, *, upper_band: str = "linear", side: int = 121
) -> DataFrame:
    """Return the ARGB colour of every world pixel."""
    coloured = pixels.colorize(
        _read_world_pixels(spark, source, side), upper_band=upper_band
    )
    return coloured.selectExpr("gy", "gx", "altitude", "argb")


def expand_levels(spark: SparkSession, source: Source, *, side: int = 121) -> DataFrame:
    """Replicate every world pixel for each coarser level, with that level's downsampling factor."""
    return pixels.expand_levels(
        _read_world_pixels(spark, source, side).selectExpr("gy", "gx", "altitude")
    )


def assign_tiles(
    spark: SparkSession, source: Source, *, side: int = 121, tile_size: int = 256
) -> DataFrame:
    """Assign every world pixel to its full-resolution tile and its offset within that tile."""
    return pixels.assign_tiles(
        _read_world_pixels(spark, source, side).selectExpr("gy", "gx", "altitude"),
        tile_size,
    )


def merge_fragments(
    spark: SparkSession,
    source: Source,
    *,
    z: int = 0,
    side: int = 121,
    tile_size: int = 256
) -> DataFrame:
    """Merge the pixel fragments from all cells that overlap each tile at level ``z``."""
    return pixels.merge_fragments(
        pixels.build_raster_fragments(terrain(spark, source), z, Grid(side, tile_size))
    )


def rasterize_tiles(
    spark: SparkSession, source: Source, *, side: int = 121, tile_size: int = 256
) -> DataFrame:
    """Rasterize the merged pixels of each full-resolution tile onto its canvas."""
    return images.rasterize_tiles(
        merge_fragments(spark, source, side=side, tile_size=tile_size), tile_size
    )


def shrink_tiles(
    spark: SparkSession,
    source: Source,
    *,
    z: int = 1,
    method: str = "nearest",
    side: int = 121,
    tile_size: int = 256
) -> DataFrame:
    """Rasterize the tiles of level ``z`` at full resolution, then downsample them to ``tile_size``."""
    fragments = merge_fragments(spark, source, z=z, side=side, tile_size=tile_size)
    return images.downsample_tiles(
        images.rasterize_tiles(fragments, tile_size), tile_size, method
    )


def rasterize_cells(
    spark: SparkSession, source: Source, *, transpose: bool = False
) -> DataFrame:
    """Render each current raster onto a canvas at its native resolution."""
    current_rasters = rasters.rebalance_rasters(terrain(spark, source))
    return images.rasterize_cells(
        pixels.colorize(rasters.decode_samples(current_rasters)), transpose
    )


def encode_tiles(spark: SparkSession, source: Source) -> DataFrame:
    """Encode the rasterized cells as PNG tiles of the ``cell`` layer."""
    return images.encode_tiles(rasterize_cells(spark, source), "cell").selectExpr(
        *tiling.TILE_COLUMNS
    )


def with_row_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row key used to look up each stored tile version."""
    return tiling.with_row_key(
        read_table(spark, source, "stored_tiles").select("version_id", *TILE_KEY)
    )


def resolve_requests(
    spark: SparkSession,
    source: Source,
    *,
    y_flip: int = requests.CELL_ROW_FLIP,
    pin_zoom: int = CELL_LEVEL
) -> DataFrame:
    """Resolve every logged URL to the row key that a viewer of the cell layer would look up."""
    urls = read_table(spark, source, "tile_requests").select(
        "request_id", "z", "y", "x"
    )
    return (
        requests.resolve_requests(urls, y_flip, pin_zoom)
        .select("request_id", "valid", "row_key")
        .distinct()
    )


def lookup_tiles(
    spark: SparkSession, source: Source, *, fallback: bytes = requests.FALLBACK_IMAGE
) -> DataFrame:
    """Return the response to every logged request, including its body, without writing any output."""
    tiles = get_current_tiles(read_table(spark, source, "stored_tiles"), "png")
    request_log = read_logged_requests(spark, source)
    demand = read_request_demand(spark, source)
    responses = tiling.with_row_key(
        requests.lookup_tiles(request_log, tiles, fallback, demand=demand)
    )
    return responses.selectExpr(
        "request_id", "row_key", "status", "content_type", "body"
    )


def _read_world_pixels(spark: SparkSession, source: Source, side: int) -> DataFrame:
    return pixels.get_world_pixels(terrain(spark, source), Grid(side))
