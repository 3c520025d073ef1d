"""Data quality checks and repairs to run on a raster delivery before rendering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.functions.cells import VALID_COORDINATES_SQL, cell_name
from hypsomap.grid import Grid
from hypsomap.operators import comparisons
from hypsomap.operators.deliveries import validate_files, get_latest_per_cell
from hypsomap.operators.tiling import describe_fragments
from hypsomap.plans._inputs import read_file_delivery, read_packed_delivery, terrain
from hypsomap.runtime.storage import checkpoint
from hypsomap.sinks.table import Output
from hypsomap.sources.tables import Source, read_table
from hypsomap.terrain import relief, voids


def raster_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the ``catalog`` table: each file's coordinates and status (current, superseded or a rejection reason)."""
    validated = checkpoint(
        validate_files(read_table(spark, source, "raster_files")).drop("content")
    )
    latest = get_latest_per_cell(validated, "modified_at", "path").selectExpr(
        "lat", "lon", "sha2(path, 256) AS current_id"
    )
    catalog = (
        validated.join(F.broadcast(latest), ["lat", "lon"], "left")
        .withColumns(
            {
                axis: F.expr(f"if({VALID_COORDINATES_SQL}, {axis}, NULL)")
                for axis in ("lat", "lon")
            }
        )
        .withColumn("cell", cell_name())
        .selectExpr(
            "path",
            "coalesce(reason, if(sha2(path, 256) = current_id, 'current', 'superseded')) AS verdict",
            "cell",
            "lat",
            "lon",
            "lat + 90 AS cell_y",
            "lon + 180 AS cell_x",
            "length AS n_bytes",
            "side",
        )
    )
    return Output(spark, output).publish("catalog", catalog)


def tile_fragments(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Return tile lineage: the source file of each rectangular fragment of each mosaic tile."""
    return describe_fragments(terrain(spark, source), grid=Grid(side))


def seam_mismatches(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Compare adjacent cells along their shared edge, where mismatches appear as visible seams."""
    return comparisons.compare_seams(terrain(spark, source), Grid(side))


def coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List cells that need redelivery: missing cells adjacent to delivered terrain, and cells with only invalid files."""
    return comparisons.find_coverage_gaps(*read_file_delivery(spark, source))


def redelivery_changes(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Diff each redelivery of a cell against its previous version."""
    return comparisons.compare_redeliveries(
        read_table(spark, source, "raster_files"), Grid(side)
    )


def reconcile_sources(
    spark: SparkSession, source: Source, *, side: int = 121
) -> DataFrame:
    """Reconcile the height files with the packed export cell by cell, as a check before switching sources."""
    return comparisons.compare_sources(
        terrain(spark, source), read_packed_delivery(spark, source).rasters, Grid(side)
    )


def misnamed_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Find cells whose land data exactly duplicates another cell's, which indicates a misnamed file."""
    return comparisons.find_duplicate_rasters(terrain(spark, source))


def find_spikes(
    spark: SparkSession, source: Source, *, jump_m: int = 500, side: int = 121
) -> DataFrame:
    """Find outlier pixels far above or below all their neighbours, and suggest a replacement value for each."""
    return relief.find_spikes(terrain(spark, source), jump_m, grid=Grid(side))


def fill_voids(spark: SparkSession, source: Source, *, side: int = 121) -> DataFrame:
    """Interpolate void pixels inwards from the boundary of each void region, so they no longer render as water."""
    return voids.fill_voids(terrain(spark, source), Grid(side))
