"""Resumable mosaic builds and incremental refreshes from new deliveries.

These jobs write only the ``mosaic`` layer of the ``tiles`` table. ``side`` and ``tile_size`` default to the values of
the existing mosaic and must match them if given.

Each task renders and writes whole tile rows, which avoids shuffling the rendered images before the write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.functions.clock import is_before
from hypsomap.grid import MOSAIC_LEVELS, TILE_KEY, TILE_POSITION, TILE_ROW, Grid
from hypsomap.operators import viewports
from hypsomap.operators.deliveries import get_current_rasters, ingest_files
from hypsomap.operators.requests import lookup_tiles
from hypsomap.operators.skew import Demand
from hypsomap.operators.tiling import TILE_COLUMNS, render_mosaic_tiles, patch_mosaic
from hypsomap.plans._inputs import terrain
from hypsomap.plans._outputs import publish_responses
from hypsomap.runtime.session import run_concurrently
from hypsomap.runtime.storage import checkpoint, checkpoint_and_aggregate
from hypsomap.sinks.table import Output
from hypsomap.sinks.tiles import TileTable, new_mosaic_metadata
from hypsomap.sources.tables import Source, read_table

# The full-resolution level holds three quarters of all tiles, so it is built in separate steps.
_LEVEL_GROUPS = (MOSAIC_LEVELS[:1], MOSAIC_LEVELS[1:])


def continue_tile_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    bands: int = 1,
    max_steps: int | None = None,
    side: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Build all mosaic levels in steps, resuming from the last step committed to ``output``."""
    out = Output(spark, output)
    tiles = build_in_steps(
        terrain(spark, source),
        out,
        TileTable.of(out).grid(side, tile_size),
        bands,
        max_steps,
    )
    return tiles.layer("mosaic").selectExpr(*TILE_COLUMNS, "attempt")


def resume_tile_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    stop_after: int = 1,
    side: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Simulate a recovery: stop a build after ``stop_after`` steps, then resume it from persisted state only."""
    output = Output(spark, output).path
    continue_tile_build(
        spark, source, output, max_steps=stop_after, side=side, tile_size=tile_size
    )
    return continue_tile_build(spark, source, output)


def refresh_changed_tiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_drawn: str = "2024-03-01",
    side: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Re-render and upsert the mosaic tiles that cover a new or changed cell, and return only those tiles.

    If ``output`` has no mosaic yet, an initial one is built from the files modified before the date ``first_drawn``.
    """
    files = read_table(spark, source, "raster_files")
    out = Output(spark, output)
    tiles = TileTable.of(out)
    grid = tiles.grid(side, tile_size)
    if not tiles.mosaic and not tiles.has_layer("mosaic"):
        build_map(
            get_current_rasters(files.filter(is_before("modified_at", first_drawn))),
            out,
            grid,
        )
    return refresh_map(get_current_rasters(files), out, grid)


def maintain_full_resolution_map(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_drawn: str = "2024-03-01",
    side: int = 1201,
    tile_size: int = 256,
) -> DataFrame:
    """Run the full mosaic lifecycle: an interrupted and resumed build, an incremental refresh, and viewport serving.

    The build uses the files modified before the date ``first_drawn``. ``responses`` gets one row per viewport and
    tile it covers. Returns every tile with its refresh outcome and the number of viewports that cover it.
    """
    files = read_table(spark, source, "raster_files")
    out = Output(spark, output)
    grid = Grid(side, tile_size)
    delivery = ingest_files(files)
    initial = get_current_rasters(files.filter(is_before("modified_at", first_drawn)))
    run_concurrently(
        spark,
        lambda: build_in_steps(initial, out, grid, max_steps=1),
        lambda: out.set_aside(delivery.rejects),
    )
    build_in_steps(initial, out, grid)
    refresh_map(delivery.rasters, out, grid)

    tiles = TileTable.of(out)
    mosaic = tiles.layer("mosaic")
    views = viewports.get_valid_views(
        read_table(spark, source, "viewports").filter("layer = 'mosaic'"), grid
    )
    screens = checkpoint(views.select("viewport_id", *viewports.SCREEN_KEY))
    requests = viewports.explode_views_to_tiles(screens, tile_size).select(
        "viewport_id", *TILE_KEY
    )
    images = mosaic.select(*TILE_KEY, "png")
    demand = Demand.of(requests, TILE_KEY)
    responses = lookup_tiles(
        requests,
        images,
        spread_by="viewport_id",
        demand=demand,
        is_stored=True,
        file_bytes=tiles.file_bytes(),
    )
    publish_responses(out, responses)
    # Viewports extend only a few tiles past the grid, so the grid's tile count bounds the broadcast size.
    view_counts = F.broadcast(demand.counted_as("n_views").drop("layer"))
    return mosaic.join(view_counts, list(TILE_POSITION), "left").selectExpr(
        *TILE_POSITION,
        "coalesce(outcome, 'kept') AS outcome",
        "coalesce(n_views, 0) AS n_views",
        *("n_pixels", "checksum", "png"),
    )


def build_in_steps(
    rasters: DataFrame,
    out: Output,
    grid: Grid,
    bands: int = 1,
    max_steps: int | None = None,
) -> TileTable:
    """Run up to ``max_steps`` remaining steps of the build in ``out``. The first step overwrites any existing mosaic.

    The first run snapshots ``rasters`` to the ``terrain`` table, so every run renders the same input without
    rescanning the delivery. Each step renders a group of levels in one of ``bands`` latitude bands and commits the
    tiles and progress metadata atomically. ``attempt`` numbers the runs that committed at least one step.
    """
    snapshot = out.table("terrain")
    files_used = out.table("files_used", ["cell"])
    tiles = TileTable.of(out, arranged=True)
    tiles.grid(grid.side, grid.tile_size)
    progress = tiles.mosaic
    if not snapshot.exists or progress.get("id") != snapshot.notes["mosaic_id"]:
        progress = new_mosaic_metadata(grid, bands=bands, attempt=0, steps_done=0)
        snapshot.replace(_with_digest(rasters), mosaic_id=progress["id"])
        files_used.replace(snapshot.read().drop("content"), mosaic_id=progress["id"])

    steps = [
        (levels, rows)
        for levels in _LEVEL_GROUPS
        for rows in _split_into_bands(progress["bands"], grid)
    ]
    attempt = progress["attempt"] + 1
    steps_done = progress["steps_done"]
    for step_number, (levels, rows) in enumerate(
        steps[steps_done:][:max_steps], steps_done + 1
    ):
        rendered = _render_band(snapshot.read(), levels, rows, grid).withColumn(
            "attempt", F.lit(attempt)
        )
        # If other jobs have written since the first step, some of this step's keys may already exist and need an upsert.
        can_append = (
            progress.get("commit") == tiles.commit.number and not tiles.commit.patches
        )
        progress = progress | {
            "attempt": attempt,
            "steps_done": step_number,
            "is_unfinished": step_number < len(steps),
        }
        progress["commit"] = tiles.commit.number + 1
        if step_number == 1:
            tiles.replace_layer("mosaic", rendered, mosaic=progress)
        else:
            (tiles.append if can_append else tiles.upsert)(rendered, mosaic=progress)
    return tiles


def build_map(rasters: DataFrame, out: Output, grid: Grid = Grid()) -> None:
    """Write all mosaic levels and record each cell's source file in ``files_used``."""
    rasters, metadata = checkpoint(_with_digest(rasters)), new_mosaic_metadata(grid)
    rendered = render_mosaic_tiles(rasters, grid=grid, spread_by=TILE_ROW)
    run_concurrently(
        out.spark,
        lambda: TileTable.of(out, arranged=True).replace_layer(
            "mosaic", rendered, mosaic=metadata
        ),
        lambda: out.table("files_used", ["cell"]).replace(
            rasters.drop("content"), mosaic_id=metadata["id"]
        ),
    )


def refresh_map(rasters: DataFrame, out: Output, grid: Grid = Grid()) -> DataFrame:
    """Incrementally update the mosaic from the current ``rasters`` and return the changed tiles.

    If ``files_used`` does not belong to this mosaic, every cell is treated as changed. ``files_used`` is committed
    after the tiles, so if a run fails between the two commits, the next run reprocesses the same changes.
    """
    tiles = TileTable.of(out, arranged=True)
    files_used = out.table("files_used", ["cell"])
    metadata = tiles.mosaic_to_patch(grid)
    has_lineage = files_used.notes.get("mosaic_id") == metadata["id"]
    changed = _with_digest(rasters)
    if has_lineage:
        changed = changed.join(
            F.broadcast(files_used.read()), ["cell", "sha256"], "left_anti"
        )
    changed, metrics = checkpoint_and_aggregate(changed, n_cells=F.count("*"))
    patched = patch_mosaic(
        tiles.layer("mosaic"), changed, rasters, grid=grid, spread_by=TILE_ROW
    )
    if metrics["n_cells"]:
        patched = tiles.upsert(patched, mosaic=metadata).last_written()
        (files_used.upsert if has_lineage else files_used.replace)(
            changed.drop("content"), mosaic_id=metadata["id"]
        )
    return patched.selectExpr(
        *TILE_POSITION, "outcome", "n_changed_cells", "n_pixels", "checksum", "png"
    )


def _with_digest(rasters: DataFrame) -> DataFrame:
    return rasters.selectExpr("*", "sha2(content, 256) AS sha256")


def _split_into_bands(max_bands: int, grid: Grid) -> list[range]:
    """Split the global pixel rows into at most ``max_bands`` ranges, aligned to tile boundaries at every level."""
    alignment = grid.tile_size << MOSAIC_LEVELS[-1]
    band_height = -(-grid.height // (alignment * max_bands)) * alignment
    return [range(top, top + band_height) for top in range(0, grid.height, band_height)]


def _render_band(
    rasters: DataFrame, levels: tuple[int, ...], rows: range, grid: Grid
) -> DataFrame:
    cells = rasters.filter(
        f"lat BETWEEN {89 - rows[-1] // grid.step} AND {89 - rows[0] // grid.step}"
    )
    starts_in_band = (
        f"shiftleft(tile_y * {grid.tile_size}, z) BETWEEN {rows[0]} AND {rows[-1]}"
    )
    return render_mosaic_tiles(cells, levels, grid, spread_by=TILE_ROW).filter(
        starts_in_band
    )
