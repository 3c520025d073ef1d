"""Request log analytics for the tile store. Requests are aggregated per key before being joined to tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.functions.clock import DAY, utc_date
from hypsomap.functions.keys import VALID_LAYER_SQL
from hypsomap.grid import TILE_KEY, TILE_POSITION
from hypsomap.operators.requests import (
    HAS_TILE_KEY,
    status_sql,
    get_tile_sizes,
    resolve_viewer_requests,
)
from hypsomap.operators.skew import Lookup, with_running_totals
from hypsomap.operators.store import get_accepted_writes
from hypsomap.plans._inputs import read_logged_requests
from hypsomap.runtime.storage import checkpoint_and_aggregate
from hypsomap.sinks.table import Output
from hypsomap.sources.tables import Source, read_table

# 2**13 HyperLogLog registers give a standard error of about 1%; low cardinalities are nearly exact.
_SKETCH_BITS = 13

# The rank error of a percentile is at most its group's size divided by this value.
_RANK_ACCURACY = 2000


def daily_hit_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Report the store's hit rate and bytes served per day, layer and zoom."""
    return (
        _read_requests_with_tile_size(spark, source, "visitor_id")
        .groupBy("request_date", "layer", "z")
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count(n_bytes) AS n_hits"),
            F.expr("count(n_bytes) / count(*) AS hit_rate"),
            F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
            F.expr("count(DISTINCT visitor_id) AS n_visitors"),
        )
    )


def approx_lookup_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily latency percentiles per layer, separately for hits and misses."""
    return (
        _read_requests_with_tile_size(spark, source, "elapsed_ms")
        .filter("elapsed_ms >= 0")
        .groupBy("request_date", "layer", F.expr(status_sql("n_bytes")))
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr(
                f"percentile_approx(elapsed_ms, array(0.5, 0.95, 0.99), {_RANK_ACCURACY}) AS ms"
            ),
        )
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
        )
    )


def missing_tile_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each layer's requested but missing tiles by demand, to decide what to render next."""
    key_columns = list(TILE_KEY)
    stored_keys = (
        read_table(spark, source, "stored_tiles").select(key_columns).distinct()
    )
    write_keys = (
        get_accepted_writes(read_table(spark, source, "tile_writes"))
        .selectExpr(*key_columns, "true AS has_write")
        .distinct()
    )
    missing_tiles = (
        read_logged_requests(spark, source, "visitor_id", "requested_at")
        .filter(f"{HAS_TILE_KEY} AND {VALID_LAYER_SQL}")
        .groupBy(key_columns)
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("count(DISTINCT visitor_id) AS n_visitors"),
            F.expr("max(requested_at) AS last_requested_at"),
        )
        .join(stored_keys.selectExpr("*", "true AS is_stored"), key_columns, "left")
        .filter("is_stored IS NULL")
        .join(write_keys, key_columns, "left")
        .selectExpr(
            "* EXCEPT (is_stored, has_write)", "has_write IS NOT NULL AS has_write"
        )
    )
    sort_order = [F.desc("n_visitors"), F.desc("n_requests"), *TILE_POSITION]
    return with_running_totals(
        missing_tiles, sort_order, {"place": "1"}, within=["layer"]
    )


def cache_warm_set(
    spark: SparkSession, source: Source, output: str | None = None, *, percent: int = 90
) -> DataFrame:
    """Write ``warm_tiles``: the smallest set of tiles, with their images, that covers ``percent`` of all hits."""
    stored_tiles = read_table(spark, source, "stored_tiles")
    hits = (
        _aggregate_tile_demand(spark, source)
        .drop("last_requested_at")
        .join(get_tile_sizes(stored_tiles), list(TILE_KEY))
    )
    totals = {"place": "1", "running_hits": "n_hits", "running_bytes": "n_bytes"}
    ranked = with_running_totals(
        hits, [F.desc("n_hits"), *TILE_KEY], totals, grand_totals={"all_hits": "n_hits"}
    )
    warm_tiles = ranked.filter(
        f"100 * (running_hits - n_hits) < {percent} * all_hits"
    ).join(
        stored_tiles.select(*TILE_KEY, "version_id", "png"), [*TILE_KEY, "version_id"]
    )
    columns = (
        *TILE_KEY,
        "place",
        "n_hits",
        "n_bytes",
        "running_hits",
        "running_bytes",
        "png",
    )
    return (
        Output(spark, output)
        .publish("warm_tiles", warm_tiles.selectExpr(*columns), TILE_KEY)
        .drop("png")
    )


def unused_tiles(
    spark: SparkSession, source: Source, *, idle_days: int = 14
) -> DataFrame:
    """Find eviction candidates: stored tiles with no requests in the last ``idle_days`` days of the log."""
    log_end = (
        read_table(spark, source, "tile_requests")
        .selectExpr("unix_micros(max(requested_at))")
        .scalar()
    )
    return (
        read_table(spark, source, "stored_tiles")
        .groupBy(*TILE_KEY)
        .agg(F.expr("sum(octet_length(png)) AS n_bytes"))
        .join(_aggregate_tile_demand(spark, source), list(TILE_KEY), "left")
        .withColumn("log_end", log_end)
        .filter(
            f"coalesce(log_end - unix_micros(last_requested_at) >= {idle_days * DAY * 1_000_000}, true)"
        )
        .selectExpr(
            *TILE_KEY, "coalesce(n_hits, 0) AS n_hits", "last_requested_at", "n_bytes"
        )
    )


def approx_tile_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct visitors per tile, a popularity metric that is not inflated by reloads."""
    return (
        read_logged_requests(spark, source, "visitor_id")
        .filter(HAS_TILE_KEY)
        .groupBy(*TILE_KEY)
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(visitor_id, {_SKETCH_BITS})) AS n_visitors"
            ),
        )
    )


def approx_hot_tiles(
    spark: SparkSession, source: Source, *, per_mille: int = 5
) -> DataFrame:
    """Find tiles that each account for at least ``per_mille`` of the log rows with a tile key, including duplicates.

    Partial aggregation reduces each task's rows to one count per key, so the estimates are exact at no extra cost.
    """
    counts = (
        resolve_viewer_requests(read_table(spark, source, "tile_requests"))
        .groupBy(*TILE_KEY)
        .agg(F.expr("count(z) AS n_estimate"))
    )
    counts, metrics = checkpoint_and_aggregate(
        counts, n_total=F.expr("coalesce(sum(n_estimate), 0)")
    )
    return counts.selectExpr("*", f"{metrics['n_total']}L AS n_total").filter(
        f"{HAS_TILE_KEY} AND 1000 * n_estimate >= {per_mille} * n_total"
    )


def _aggregate_tile_demand(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_logged_requests(spark, source, "requested_at")
        .groupBy(*TILE_KEY)
        .agg(
            F.expr("count(*) AS n_hits"),
            F.expr("max(requested_at) AS last_requested_at"),
        )
    )


def _read_requests_with_tile_size(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Return each request with its ``request_date`` and its tile's ``n_bytes``, which is null for a miss."""
    size_lookup = Lookup.of(
        get_tile_sizes(read_table(spark, source, "stored_tiles")), TILE_KEY
    )
    requests = read_logged_requests(spark, source, "requested_at", *columns)
    return size_lookup.join(requests, "request_id").withColumn(
        "request_date", utc_date("requested_at")
    )
