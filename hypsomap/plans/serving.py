"""Batch serving of tile requests and viewports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.functions.keys import VALID_LEVEL_SQL, ancestor_tiles
from hypsomap.grid import TILE_KEY, TILE_POSITION, Grid
from hypsomap.operators import presence, viewports
from hypsomap.operators.requests import (
    FALLBACK_IMAGE,
    HIT,
    HAS_TILE_KEY,
    MISS,
    lookup_tiles,
    status_sql,
)
from hypsomap.operators.skew import Demand, Lookup
from hypsomap.operators.store import get_accepted_writes, get_current_tiles
from hypsomap.operators.tiling import with_row_key
from hypsomap.operators.traffic import join_entries_as_of
from hypsomap.plans._inputs import read_request_demand, read_logged_requests
from hypsomap.plans._outputs import publish_responses
from hypsomap.plans.builds import build_cell_tiles
from hypsomap.runtime.session import run_concurrently
from hypsomap.runtime.storage import checkpoint_and_aggregate
from hypsomap.runtime.tasks import repartition_for_compute
from hypsomap.sinks.table import Output
from hypsomap.sources.tables import Source, read_table, get_store_grid


def serve_tile_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fallback: bytes = FALLBACK_IMAGE,
) -> DataFrame:
    """Look up each logged request in the tile store and write the tile or the fallback image to ``responses``."""
    tiles = get_current_tiles(
        read_table(spark, source, "stored_tiles"), "version_id", "png"
    )
    joined = lookup_tiles(
        read_logged_requests(spark, source),
        tiles,
        fallback,
        demand=read_request_demand(spark, source),
    )
    responses = with_row_key(joined).selectExpr(
        "request_id",
        "row_key",
        "status",
        "content_type",
        "version_id",
        "n_bytes",
        "sha256",
        "body",
    )
    return publish_responses(Output(spark, output), responses).drop("body")


def publish_and_serve_cells(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fallback: bytes = FALLBACK_IMAGE,
) -> DataFrame:
    """Run the end-to-end pipeline: render the cell layer to ``tiles``, then write ``responses`` from that table."""
    out = Output(spark, output)
    published, demand = run_concurrently(
        spark,
        lambda: build_cell_tiles(spark, source, out.path),
        lambda: read_request_demand(spark, source),
    )
    tiles = published.selectExpr(
        "'cell' AS layer", *TILE_POSITION, "side", "checksum", "png"
    )
    requests = read_logged_requests(spark, source).filter("layer = 'cell'")
    responses = with_row_key(
        lookup_tiles(requests, tiles, fallback, demand=demand)
    ).selectExpr(
        "request_id", "row_key", "status", "side", "checksum", "content_type", "body"
    )
    return publish_responses(out, responses).drop("content_type", "body")


def viewport_requests(
    spark: SparkSession, source: Source, *, side: int = 121, tile_size: int = 256
) -> DataFrame:
    """Expand each viewport into the URLs of the tiles it covers, on the mosaic or Mercator grid."""
    return viewports.build_viewport_requests(
        read_table(spark, source, "viewports"), Grid(side, tile_size)
    )


def serve_viewports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fallback: bytes = FALLBACK_IMAGE,
    side: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Write ``responses`` for all tiles of every viewport and return hit and miss counts per viewport."""
    views = read_table(spark, source, "viewports")
    tiles = get_current_tiles(
        read_table(spark, source, "stored_tiles").filter(VALID_LEVEL_SQL), "png"
    )
    requests = viewports.build_viewport_requests(
        views, get_store_grid(spark, source, side, tile_size)
    )
    demand = Demand.of(requests, TILE_KEY)
    responses = lookup_tiles(
        repartition_for_compute(requests, "viewport_id"),
        tiles,
        fallback,
        "viewport_id",
        demand,
    )
    return (
        publish_responses(Output(spark, output), responses.drop("url", "sha256"))
        .selectExpr("viewport_id", "status", "n_bytes")
        .unionByName(
            views.selectExpr("viewport_id", f"{viewports.IS_VALID_VIEW} AS usable"),
            allowMissingColumns=True,
        )
        .groupBy("viewport_id")
        .agg(
            F.expr("bool_or(usable) AS usable"),
            F.expr("count(status) AS n_tiles"),
            F.expr(f"count_if(status = {HIT}) AS n_hits"),
            F.expr(f"count_if(status = {MISS}) AS n_misses"),
            F.expr(f"sum(if(status = {HIT}, n_bytes, 0)) AS n_bytes"),
        )
    )


def render_snapshots(
    spark: SparkSession,
    source: Source,
    *,
    side: int | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Render each viewport flagged with ``snapshot`` by stitching and cropping stored tiles."""
    grid = get_store_grid(spark, source, side, tile_size)
    views = viewports.get_valid_views(
        read_table(spark, source, "viewports").filter("snapshot"), grid
    )
    tiles = get_current_tiles(
        read_table(spark, source, "stored_tiles").filter(VALID_LEVEL_SQL), "png"
    )
    return viewports.render_views(views, tiles, grid.tile_size).selectExpr(
        "viewport_id", "width", "height", "n_tiles_used", "n_pixels", "checksum", "png"
    )


def serve_requests_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join the request log with the store's history to find the tile version served at request time."""
    entries = join_entries_as_of(
        read_logged_requests(spark, source, "requested_at"),
        read_table(spark, source, "stored_tiles"),
        get_accepted_writes(read_table(spark, source, "tile_writes")),
    )
    return entries.selectExpr("request_id", status_sql("entry"), "entry.*")


def serve_with_ancestor(
    spark: SparkSession, source: Source, *, tile_size: int = 256
) -> DataFrame:
    """For each request that misses, find the nearest stored ancestor tile and the region to crop and upscale.

    Keys are deduplicated first, so the ancestor lookup runs once per distinct key.
    """
    requests = read_logged_requests(spark, source).filter(
        f"{VALID_LEVEL_SQL} AND tile_y >= 0 AND tile_x >= 0"
    )
    nearest_ancestors = (
        requests.selectExpr(
            "layer", f"struct({', '.join(TILE_POSITION)}) AS asked", *TILE_POSITION
        )
        .distinct()
        .select("layer", "asked", F.inline(ancestor_tiles()))
        .join(
            get_current_tiles(read_table(spark, source, "stored_tiles"), "version_id"),
            list(TILE_KEY),
        )
        .transform(with_row_key)
        .groupBy("layer", "asked")
        .agg(F.expr("min(struct(steps_up, row_key, version_id)) AS nearest"))
        .selectExpr("layer", "asked.*", "nearest.*")
    )
    crop_size = f"{tile_size} / shiftleft(1, steps_up)"
    return (
        Lookup.of(nearest_ancestors, TILE_KEY)
        .join(requests, "request_id")
        .filter("steps_up IS DISTINCT FROM 0")
        .selectExpr(
            "request_id",
            "steps_up",
            "row_key",
            "version_id",
            f"tile_y % shiftleft(1, steps_up) * {crop_size} AS crop_y",
            f"tile_x % shiftleft(1, steps_up) * {crop_size} AS crop_x",
            f"{crop_size} AS crop_size",
        )
    )


def tile_presence_filter(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored tile keys to ``presence_filter`` and probe it with the logged keys.

    The filter lets a viewer skip most requests for missing tiles.
    """
    stored_keys = read_table(spark, source, "stored_tiles").select(*TILE_KEY).distinct()
    stored_keys, metrics = checkpoint_and_aggregate(stored_keys, n_keys=F.count("*"))
    n_blocks = presence.get_required_block_count(metrics["n_keys"])
    filter_table = Output(spark, output).table("presence_filter", ["block"])
    filter_table.replace(
        presence.build_bloom_filter(stored_keys, n_blocks), n_blocks=n_blocks
    )

    key_counts = (
        read_logged_requests(spark, source)
        .filter(HAS_TILE_KEY)
        .groupBy(*TILE_KEY)
        .agg(F.expr("count(*) AS n_requests"))
    )
    probe_results = presence.probe_bloom_filter(
        key_counts, filter_table.read(), filter_table.notes["n_blocks"]
    )
    return probe_results.selectExpr(
        "*", f"{n_blocks * presence.BLOCK_BYTES}L AS summary_bytes"
    )
