"""Streaming jobs that update the ``tiles`` table as rasters and tile writes arrive.

Each stream modifies only its own tiles in the existing table and writes invalid input to its own rejects table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.grid import TILE_KEY
from hypsomap.operators.deliveries import ingest_files, ingest_records
from hypsomap.operators.skew import Demand, deduplicate_locally
from hypsomap.operators.store import WRITE_ORDER, split_valid_tiles
from hypsomap.operators.tiling import (
    TILE_COLUMNS,
    render_cell_tiles,
    render_mosaic_tiles,
    patch_mosaic,
)
from hypsomap.plans._outputs import open_tile_table
from hypsomap.runtime.session import run_concurrently
from hypsomap.runtime.storage import checkpoint
from hypsomap.sinks.table import Output
from hypsomap.sinks.tiles import TileTable, new_mosaic_metadata
from hypsomap.sources.streams import register_new_files, stream_table
from hypsomap.sources.tables import Source
from hypsomap.streaming._running import (
    append_idempotent,
    is_batch_committed,
    run_stream,
    upsert_idempotent,
)


def stream_cell_tiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = 3,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Update the cell tiles as height files arrive. Only the highest-priority file for each cell is rendered.

    Invalid files go to ``rejected_files``. The ``files_drawn`` table tracks each cell's source file even after a
    tile write has overwritten its tile.
    """
    out = Output(spark, output)
    tiles = TileTable.of(out)
    rejects = out.table("rejected_files")
    rendered_files = out.table("files_drawn", ["lat", "lon"])

    def get_source_files(cell_tiles: DataFrame) -> DataFrame:
        file_metadata = cell_tiles.selectExpr(
            "tile_y - 90 AS lat", "tile_x - 180 AS lon", "side", "modified_at", "path"
        )
        return file_metadata.filter("path IS NOT NULL")

    def render_and_upsert(rasters: DataFrame, batch_id: int) -> None:
        # A file may be listed twice in one batch.
        rendered_tiles = render_cell_tiles(
            rasters.dropDuplicates(["cell"]), keep=("modified_at", "path")
        )
        upsert_idempotent(tiles, rendered_tiles, batch_id, "files_batch")
        upsert_idempotent(
            rendered_files, get_source_files(tiles.last_written()), batch_id
        )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        existing_files = get_source_files(tiles.layer("cell")) if tiles.exists else None
        ingested = ingest_files(
            files,
            (
                existing_files.union(rendered_files.read())
                if rendered_files.exists
                else existing_files
            ),
        )
        run_concurrently(
            spark,
            lambda: render_and_upsert(ingested.rasters, batch_id),
            lambda: append_idempotent(rejects, ingested.rejects, batch_id),
        )

    writer = stream_table(
        spark, source, "raster_files", out, batches
    ).writeStream.foreachBatch(process_batch)
    run_stream(
        writer,
        out,
        "cell_tiles",
        follow_seconds,
        poll=lambda: register_new_files(source, out),
    )
    return tiles.layer("cell").selectExpr(*TILE_COLUMNS, "path")


def stream_pyramid_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = 3,
    follow_seconds: int | None = None,
    side: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Update all mosaic levels as packed rasters arrive, patching only the affected tiles.

    Uses the grid of the existing mosaic, if any. Invalid records go to ``rejected_records``. The ``records_used``
    table stores the current record for each cell. It is committed after the tiles, so a batch that fails between
    the two commits detects the same cells as new when it is retried.
    """
    out = Output(spark, output)
    tiles = TileTable.of(out)
    used_records = out.table("records_used", ["cell"])
    rejects = out.table("rejected_records", ["record_id"])
    grid = tiles.grid(side, tile_size)
    tiles.mosaic_to_patch(grid)

    def render_and_upsert(rasters: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(tiles, batch_id, "records_batch"):
            if tiles.exists:
                rendered_tiles = patch_mosaic(
                    tiles.layer("mosaic"),
                    rasters,
                    used_records.read() if used_records.exists else rasters,
                    grid=grid,
                )
            else:
                rendered_tiles = render_mosaic_tiles(rasters, grid=grid)
            tiles.upsert(
                rendered_tiles, records_batch=batch_id, mosaic=new_mosaic_metadata(grid)
            )
        upsert_idempotent(used_records, rasters, batch_id)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        ingested = ingest_records(
            records, held=used_records.read() if used_records.exists else None
        )
        run_concurrently(
            spark,
            lambda: render_and_upsert(checkpoint(ingested.rasters), batch_id),
            lambda: upsert_idempotent(rejects, ingested.rejects, batch_id),
        )

    records = stream_table(spark, source, "packed_rasters", out, batches)
    run_stream(
        records.writeStream.foreachBatch(process_batch), out, "pyramid", follow_seconds
    )
    return tiles.layer("mosaic").selectExpr(*TILE_COLUMNS, "n_cells")


def stream_tile_upserts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = 3,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Upsert tile writes, handling duplicates and late arrivals.

    A new table is initialised with the store's current tiles. Invalid writes go to ``rejected_writes``.
    """
    out = Output(spark, output)
    tiles = open_tile_table(source, out)
    rejects = out.table("rejected_writes")

    def process_batch(writes: DataFrame, batch_id: int) -> None:
        valid_writes, invalid_writes = split_valid_tiles(checkpoint(writes))
        run_concurrently(
            spark,
            lambda: upsert_idempotent(
                tiles, _merged(tiles, valid_writes), batch_id, "writes_batch"
            ),
            lambda: append_idempotent(rejects, invalid_writes, batch_id),
        )

    writes = deduplicate_locally(
        stream_table(spark, source, "tile_writes", out, batches), "write_id"
    )
    run_stream(
        writes.dropDuplicates(["write_id"]).writeStream.foreachBatch(process_batch),
        out,
        "upserts",
        follow_seconds,
    )
    return tiles.read().selectExpr(
        *TILE_KEY,
        "write_id",
        "written_at",
        "sha2(png, 256) AS sha256",
        "coalesce(n_writes, 0) AS n_writes",
    )


def _merged(tiles: TileTable, valid_writes: DataFrame) -> DataFrame:
    """Return the latest version, new or stored, and the total write count for each key with a new write."""
    new_tiles = tiles.complete(
        valid_writes.selectExpr(
            *TILE_KEY, "write_id", "written_at", "png", "1L AS n_writes"
        )
    )
    candidates = (
        Demand.of(valid_writes, TILE_KEY)
        .only(tiles.read())
        .unionByName(new_tiles, allowMissingColumns=True)
    )
    tile_struct = f"struct({', '.join(candidates.drop(*TILE_KEY, 'n_writes').columns)})"
    return (
        candidates.groupBy(*TILE_KEY)
        .agg(
            F.expr(f"max_by({tile_struct}, {WRITE_ORDER}) AS winner"),
            F.expr("sum(n_writes) AS n_writes"),
        )
        .selectExpr(*TILE_KEY, "winner.*", "n_writes")
    )
