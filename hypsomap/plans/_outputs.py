"""Output tables shared by several jobs."""

from pyspark.sql import DataFrame

from hypsomap.operators.store import get_current_tiles
from hypsomap.sinks.table import Output, Table
from hypsomap.sinks.tiles import TileTable
from hypsomap.sources.tables import (
    SCHEMAS,
    Source,
    has_table,
    get_published_tiles,
    read_table,
)


def open_tile_table(source: Source, out: Output) -> TileTable:
    """Open or create the ``tiles`` table. A new table is seeded with the current ``stored_tiles``, if available."""
    tiles = TileTable.of(out)
    if tiles.exists:
        return tiles
    if not has_table(source, "stored_tiles"):
        return tiles.replace(out.spark.createDataFrame([], SCHEMAS["stored_tiles"]))
    current_tiles = get_current_tiles(
        read_table(out.spark, source, "stored_tiles"),
        "version_id",
        "side",
        "written_at",
        "png",
    )
    source_table = get_published_tiles(out.spark, source)
    return tiles.replace(
        current_tiles, mosaic=source_table.mosaic if source_table else {}
    )


def publish_responses(out: Output, responses: DataFrame) -> DataFrame:
    """Write ``responses`` with a large Parquet dictionary, so a repeated image is stored once per row group."""
    options = {
        "parquet.dictionary.page.size": 32 << 20,
        "parquet.enable.dictionary#request_id": False,
    }
    return (
        Table(out.spark, out.folder("responses"), options=options)
        .replace(responses)
        .read()
    )
