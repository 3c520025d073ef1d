"""Input readers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from hypsomap.grid import TILE_KEY
from hypsomap.operators.deliveries import (
    Delivery,
    get_current_rasters,
    ingest_files,
    ingest_records,
    ingest_sequence_files,
)
from hypsomap.operators.requests import deduplicate_requests, resolve_viewer_requests
from hypsomap.operators.skew import Demand
from hypsomap.sources.sequence_files import read_splits
from hypsomap.sources.tables import Source, is_parquet, read_table


def terrain(spark: SparkSession, source: Source) -> DataFrame:
    """Read the current height file for each cell."""
    return get_current_rasters(read_table(spark, source, "raster_files"))


def read_file_delivery(spark: SparkSession, source: Source) -> Delivery:
    """Read the current height files along with the rejected ones."""
    return ingest_files(read_table(spark, source, "raster_files"))


def read_packed_delivery(spark: SparkSession, source: Source) -> Delivery:
    """Read ``packed_rasters`` from Parquet or SequenceFiles. For the latter, ``record_id`` is a per-file index."""
    if is_parquet(source, "packed_rasters"):
        return ingest_records(read_table(spark, source, "packed_rasters"))
    rasters, rejects = ingest_sequence_files(
        read_splits(spark, source, "packed_rasters")
    )
    return Delivery(rasters.selectExpr("*", "bigint(record_no) AS record_id"), rejects)


def read_logged_requests(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Read the deduplicated request log, with each request's tile key and ``columns``."""
    return deduplicate_requests(read_table(spark, source, "tile_requests"), *columns)


def read_request_demand(spark: SparkSession, source: Source) -> Demand:
    """Count requests per tile key, parsing each distinct URL once. Duplicate rows are counted, which is harmless."""
    url_counts = (
        read_table(spark, source, "tile_requests")
        .groupBy("layer", "z", "y", "x")
        .count()
    )
    return Demand.of(resolve_viewer_requests(url_counts), TILE_KEY, weight="count")
