"""Schemas, path resolution and batch readers for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hypsomap.functions.keys import n_bytes
from hypsomap.grid import Grid
from hypsomap.runtime.storage import checkpoint
from hypsomap.sinks.tiles import TileTable
from hypsomap.sources.folders import list_files

# Either a directory containing ``<table>.parquet`` for each table, or a mapping from table name to path.
Source = str | Mapping[str, str]

# Set to false if listed lengths may be wrong. Recomputing them costs an extra read of all content.
TRUST_LENGTH_SETTING = "spark.hypsomap.trustListedLength"

_LISTING_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"

SCHEMAS = {
    "raster_files": _LISTING_SCHEMA,
    "sequence_files": _LISTING_SCHEMA,
    "packed_rasters": "record_id bigint, path string, payload binary",
    "stored_tiles": (
        "version_id bigint, layer string, z int, tile_y int, tile_x int, side int, png binary, written_at timestamp"
    ),
    "tile_writes": "write_id bigint, layer string, row_key string, png binary, written_at timestamp",
    "tile_requests": (
        "request_id bigint, requested_at timestamp, visitor_id bigint, layer string,"
        " z string, y string, x string, elapsed_ms int"
    ),
    "viewports": (
        "viewport_id bigint, viewed_at timestamp, visitor_id bigint, layer string,"
        " lat double, lon double, z int, width int, height int, snapshot boolean"
    ),
    "palettes": "stop_id bigint, palette string, altitude int, rgb int",
}


class MissingInput(ValueError):
    """Raised when a required input table has no path or is in a format the job does not support."""


def has_table(source: Source, name: str) -> bool:
    return not isinstance(source, Mapping) or name in source


def get_table_path(source: Source, name: str) -> str:
    """Return the path of the named table in ``source``."""
    if not isinstance(source, Mapping):
        return f"{str(source).rstrip('/')}/{name}.parquet"
    if name not in source:
        raise MissingInput(f"this job reads {name}, but no path was given for it")
    return str(source[name]).rstrip("/")


def is_parquet(source: Source, name: str) -> bool:
    return get_table_path(source, name).endswith(".parquet")


def get_parquet_path(source: Source, name: str) -> str:
    """Return the path of a table that must be read as Parquet."""
    if name == "packed_rasters" and not is_parquet(source, name):
        raise MissingInput(
            f"this job reads {name} only as a table, whose path ends in .parquet"
        )
    return get_table_path(source, name)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    If the path does not end in ``.parquet``, ``stored_tiles`` may be a tile table published by another job,
    and file listings are built by listing the directory. Such listings have a ``uri`` column instead of
    ``content``, so files are only opened when needed.
    """
    if SCHEMAS[name] == _LISTING_SCHEMA and not is_parquet(source, name):
        return checkpoint(list_files(spark, get_table_path(source, name)))
    if name == "stored_tiles" and (table := get_published_tiles(spark, source)):
        return table.read()
    return with_actual_length(
        spark.read.schema(SCHEMAS[name]).parquet(get_parquet_path(source, name))
    )


def get_published_tiles(spark: SparkSession, source: Source) -> TileTable | None:
    """Return the tile table at ``stored_tiles``, or None if it is a plain Parquet dump or has no commits."""
    if is_parquet(source, "stored_tiles"):
        return None
    table = TileTable(spark, get_table_path(source, "stored_tiles"))
    if table.exists and table.commit.partition != table.partition:
        raise MissingInput(f"{table.path} is not a tile table")
    return table if table.exists else None


def get_store_grid(
    spark: SparkSession, source: Source, side: int | None, tile_size: int | None
) -> Grid:
    """Return the mosaic grid of ``stored_tiles``. Parquet dumps have no grid metadata, so they use the arguments."""
    table = get_published_tiles(spark, source)
    return (
        table.grid(side, tile_size)
        if table
        else Grid(side or Grid.side, tile_size or Grid.tile_size)
    )


def with_actual_length(df: DataFrame) -> DataFrame:
    """Recompute ``length`` from ``content`` if ``TRUST_LENGTH_SETTING`` is disabled."""
    if (
        "content" not in df.columns
        or df.sparkSession.conf.get(TRUST_LENGTH_SETTING, "true") == "true"
    ):
        return df
    return df.withColumn("length", n_bytes("content"))
