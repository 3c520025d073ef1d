"""Write and maintenance jobs for the tile store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.functions.clock import timestamp_literal
from hypsomap.functions.columns import union_with_source
from hypsomap.functions.keys import VALID_LAYER_SQL, fingerprint
from hypsomap.grid import TILE_KEY, TILE_POSITION
from hypsomap.operators import repairs, store, stored_images
from hypsomap.operators.deliveries import (
    get_current_listing,
    ingest_files,
    join_file_content,
)
from hypsomap.operators.store import PNG_BYTES, get_current_tiles, get_latest_writes
from hypsomap.operators.tiling import TILE_COLUMNS, with_row_key
from hypsomap.plans._outputs import open_tile_table
from hypsomap.runtime.session import run_concurrently
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import repartition_for_compute
from hypsomap.sinks.archive import TileArchive
from hypsomap.sinks.folders import write_files
from hypsomap.sinks.table import Output
from hypsomap.sinks.tiles import TileTable
from hypsomap.sources.folders import scan_files
from hypsomap.sources.tables import Source, read_table, get_store_grid


def split_valid_tiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate incoming writes, split them into ``accepted`` and ``rejects`` tables, and return each verdict."""
    out = Output(spark, output)
    accepted, rejects = _read_validated_writes(spark, source)
    out.publish_with_rejects("accepted", accepted.dropDuplicates(["write_id"]), rejects)
    all_writes = out.table("accepted").read().unionByName(out.table("rejects").read())
    return all_writes.selectExpr("write_id", "verdict", *TILE_POSITION)


def replace_tile_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite ``tiles`` with the latest accepted write per key. A failed run leaves the table unchanged."""
    out = Output(spark, output)
    accepted, rejects = _read_validated_writes(spark, source)
    tile_table, _ = run_concurrently(
        spark, lambda: open_tile_table(source, out), lambda: out.set_aside(rejects)
    )
    tile_table.replace(get_latest_writes(accepted, "write_id", "written_at", "png"))
    return _select_with_fingerprint(
        tile_table.read(), "row_key", "write_id", "written_at"
    )


def upsert_tiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Idempotently upsert a batch of writes into ``tiles``, keeping the latest write per key.

    A tile's ``outcome`` is the effect of the last write applied to it, or ``kept`` if none was applied.
    """
    out = Output(spark, output)
    accepted, rejects = _read_validated_writes(spark, source)
    tile_table, _ = run_concurrently(
        spark, lambda: open_tile_table(source, out), lambda: out.set_aside(rejects)
    )
    tile_table.upsert(store.get_writes_to_upsert(accepted, tile_table.read()))
    return _select_with_fingerprint(
        tile_table.read(),
        "if(outcome IN ('inserted', 'updated'), outcome, 'kept') AS outcome",
        "written_at",
    )


def repair_tile_store(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_at: str = "2024-04-01 00:00",
) -> DataFrame:
    """Upsert incoming writes into ``tiles``, then render the missing, damaged or stale tiles of every layer.

    Rendered tiles are timestamped ``run_at`` (UTC). The repaired table is then validated: ``audit`` describes each
    image, and ``still_stale`` lists the tiles whose terrain is newer than ``run_at``. Stored files are immutable,
    so each image is decoded only once: existing images before rendering, and new ones after they are written.
    """
    out = Output(spark, output)
    files = read_table(spark, source, "raster_files")
    accepted, rejected_writes = _read_validated_writes(spark, source)
    rejected_writes = rejected_writes.withColumnRenamed("verdict", "reason")
    rejects = union_with_source(
        {"tile_writes": rejected_writes, "raster_files": ingest_files(files).rejects}
    )
    tile_table, _ = run_concurrently(
        spark, lambda: open_tile_table(source, out), lambda: out.set_aside(rejects)
    )
    tile_table.upsert(store.get_writes_to_upsert(accepted, tile_table.read()))

    def audit_tiles(stored_tiles: DataFrame) -> DataFrame:
        return stored_images.inspect_images(
            stored_tiles.select(*TILE_KEY, "version_id", "written_at", "side", "png")
        )

    grid = tile_table.grid()
    cells = checkpoint(get_current_listing(files))
    expected_tiles = checkpoint(
        repairs.get_expected_tiles(cells, grid, with_mercator=True)
    )
    initial_audit = checkpoint(audit_tiles(tile_table.read()))
    tiles_to_repair = checkpoint(
        repairs.find_tiles_to_repair(expected_tiles, initial_audit)
    )
    required_cells = cells.join(
        expected_tiles.join(tiles_to_repair, list(TILE_KEY)),
        ["lat", "lon"],
        "left_semi",
    )
    rendered_tiles = repairs.render_repaired_tiles(
        tiles_to_repair, checkpoint(join_file_content(required_cells, files)), grid
    )
    written_tiles = tile_table.upsert(
        rendered_tiles.withColumn("written_at", timestamp_literal(run_at))
    ).last_written()

    repaired_audit = checkpoint(audit_tiles(written_tiles))
    # Only expected tiles are rendered, so the broadcast is bounded by the number of tiles covering the world.
    unchanged_audit = initial_audit.join(
        F.broadcast(repaired_audit.select(*TILE_KEY)), list(TILE_KEY), "left_anti"
    )
    audit = out.publish("audit", unchanged_audit.unionByName(repaired_audit), TILE_KEY)
    out.publish(
        "still_stale", repairs.find_outdated_tiles(expected_tiles, audit), TILE_KEY
    )
    is_rendered = "outcome IN ('missing', 'damaged', 'stale')"
    return (
        tile_table.read()
        .select(*TILE_KEY, "outcome", "png")
        .join(audit, list(TILE_KEY))
        .selectExpr(
            *TILE_KEY,
            f"CASE WHEN {is_rendered} THEN outcome WHEN width IS NULL THEN 'unrepairable' ELSE 'kept' END AS outcome",
            "written_at",
            f"if({is_rendered}, NULL, sha2(png, 256)) AS kept_sha256",
            *("n_pixels", "checksum", "png"),
        )
    )


def get_tile(
    spark: SparkSession,
    source: Source,
    *,
    layer: str = "mercator",
    z: int = 9,
    y: int = 186,
    x: int = 254,
) -> DataFrame:
    """Return the current tile for a key. Defaults to the tile of the map's initial view."""
    tile = store.get_tile(read_table(spark, source, "stored_tiles"), layer, z, y, x)
    return tile.selectExpr(
        *TILE_KEY, "row_key", "version_id", "side", "written_at", "png"
    )


def audit_stored_tiles(spark: SparkSession, source: Source) -> DataFrame:
    """Decode every stored version to find corrupt, wrongly sized or blank images."""
    stored_tiles = read_table(spark, source, "stored_tiles")
    audit = stored_images.inspect_images(
        stored_tiles.select(*TILE_KEY, "version_id", "side", "png")
    )
    current_tiles = get_current_tiles(stored_tiles, "version_id", "true AS is_current")
    return audit.join(current_tiles, [*TILE_KEY, "version_id"], "left").selectExpr(
        "version_id",
        "coalesce(is_current, false) AS is_current",
        *("verdict", "width", "height", "n_pixels", "checksum", "n_colours"),
    )


def store_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Report the store's size by layer and zoom, with subtotals and the space used by old versions."""
    tile_stats = (
        read_table(spark, source, "stored_tiles")
        .selectExpr(*TILE_KEY, "version_id", "written_at", PNG_BYTES)
        .groupBy(*TILE_KEY)
        .agg(
            F.expr("count(*) AS n_versions"),
            F.expr("sum(n_bytes) AS all_bytes"),
            F.expr(f"max_by(n_bytes, {store.VERSION_ORDER}) AS n_bytes"),
            F.expr("max(written_at) AS written_at"),
        )
    )
    # A rollup over empty input has no grand total row, so compute the total separately.
    aggregates = [
        F.expr("count(*) AS n_tiles"),
        F.expr("coalesce(sum(n_versions), 0) AS n_versions"),
        F.expr("coalesce(sum(n_bytes), 0) AS current_bytes"),
        F.expr("coalesce(sum(all_bytes - n_bytes), 0) AS old_bytes"),
        F.expr("max(n_bytes) AS max_bytes"),
        F.expr("max(written_at) AS last_written_at"),
    ]
    by_layer = tile_stats.groupingSets([["layer", "z"], ["layer"]], "layer", "z").agg(
        *aggregates
    )
    return by_layer.unionByName(tile_stats.agg(*aggregates), allowMissingColumns=True)


def dedupe_tile_images(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate the store into ``images`` (one row per distinct image) and ``keys`` (each key's image digest)."""
    stored_tiles = read_table(spark, source, "stored_tiles")
    out = Output(spark, output)
    digests = get_current_tiles(
        stored_tiles, "version_id", "side", "written_at", "sha2(png, 256) AS sha256"
    )
    keys = out.publish("keys", digests, TILE_KEY)
    usage = keys.groupBy("sha256").agg(
        F.expr("count(*) AS n_tiles"),
        F.expr("int(count(DISTINCT layer)) AS n_layers"),
        F.expr(f"min(struct(version_id, {', '.join(TILE_KEY)})) AS example"),
    )
    images = (
        usage.selectExpr("* EXCEPT (example)", "example.*")
        .join(stored_tiles, ["version_id", *TILE_KEY])
        .selectExpr("sha256", PNG_BYTES, "n_tiles", "n_layers", "png")
    )
    published = out.publish("images", images, ["sha256"])
    return published.selectExpr(
        "* EXCEPT (png)", "(n_tiles - 1) * n_bytes AS saved_bytes"
    )


def export_tile_folder(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the current tiles to ``site`` as ``layer/z/y/x.png`` for static hosting, and list the exported files."""
    tiles = with_row_key(
        get_current_tiles(
            read_table(spark, source, "stored_tiles").filter(VALID_LAYER_SQL), "png"
        )
    )
    files = tiles.selectExpr(
        "concat(layer, '/', row_key, '.png') AS path", "png AS content"
    )
    folder = write_files(
        repartition_for_compute(files, "path"), Output(spark, output).folder("site")
    )
    exported_files = scan_files(spark, folder, "*.png", depth=3).withColumns(
        fingerprint("content")
    )
    return exported_files.selectExpr("path AS file_path", "n_bytes", "sha256")


def build_tile_archive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    file_bytes: int = 65536,
) -> DataFrame:
    """Pack the current tiles into ``archive``, then read each one back through the archive index."""
    tiles = with_row_key(
        get_current_tiles(read_table(spark, source, "stored_tiles"), "png")
    )
    archive = TileArchive(spark, Output(spark, output).folder("archive")).replace(
        tiles, file_bytes
    )
    return _select_with_fingerprint(
        archive.read(archive.index()), "row_key", "file_no", "byte_offset"
    )


def shrink_stored_tiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Downsample stored full-resolution images into coarser mosaic levels when the source rasters are unavailable.

    The results are upserted into ``shrunk_tiles``, a copy of the store's current tiles.
    """
    stored_tiles = read_table(spark, source, "stored_tiles")
    tile_table = TileTable.of(Output(spark, output), "shrunk_tiles")
    tile_table.replace(
        get_current_tiles(stored_tiles, "version_id", "side", "png", "written_at")
    )
    tile_table.upsert(
        stored_images.downsample_images(tile_table.layer("mosaic").filter("z = 0"))
    )
    return (
        tile_table.read()
        .filter("n_sources IS NOT NULL")
        .selectExpr(*TILE_COLUMNS, "n_sources")
    )


def pyramid_holes(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing ancestors of stored tiles, which would appear blank when zooming out."""
    return store.find_missing_ancestors(read_table(spark, source, "stored_tiles"))


def stale_tiles(
    spark: SparkSession,
    source: Source,
    *,
    side: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """List the cell and mosaic tiles that are missing or older than their source terrain."""
    cells = get_current_listing(read_table(spark, source, "raster_files"))
    expected_tiles = repairs.get_expected_tiles(
        cells, get_store_grid(spark, source, side, tile_size)
    )
    return repairs.find_outdated_tiles(
        expected_tiles, read_table(spark, source, "stored_tiles")
    )


def tile_write_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Preview a batch of writes by counting the pixels that the latest write would change in each stored tile."""
    old_tiles = get_current_tiles(
        read_table(spark, source, "stored_tiles"), "version_id", "png AS old_png"
    )
    new_tiles = get_latest_writes(
        store.get_accepted_writes(read_table(spark, source, "tile_writes")),
        "write_id",
        "png AS new_png",
    )
    return stored_images.compare_images(old_tiles.join(new_tiles, list(TILE_KEY)))


def _read_validated_writes(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    accepted, rejects = store.split_valid_tiles(
        read_table(spark, source, "tile_writes")
    )
    return accepted, rejects.dropDuplicates(["write_id"])


def _select_with_fingerprint(tiles: DataFrame, *columns: str) -> DataFrame:
    return tiles.withColumns(fingerprint("png")).selectExpr(
        *TILE_KEY, *columns, "n_bytes", "sha256"
    )
