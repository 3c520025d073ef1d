"""Streaming jobs that serve and monitor tile requests.

Rows can be duplicated or arrive days late. A watermark would drop some of them, so state is never evicted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hypsomap.functions.clock import HOUR, period_index
from hypsomap.grid import TILE_KEY
from hypsomap.operators.requests import (
    HAS_TILE_KEY,
    status_sql,
    get_tile_sizes,
    resolve_viewer_requests,
)
from hypsomap.operators.skew import Demand, Lookup, deduplicate_locally
from hypsomap.runtime.storage import checkpoint
from hypsomap.sinks.table import Output
from hypsomap.sources.streams import stream_table
from hypsomap.sources.tables import Source, read_table
from hypsomap.streaming._running import (
    append_idempotent,
    run_stream,
    upsert_idempotent,
    make_upsert_sink,
)


def stream_serve_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = 3,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Serve each request exactly once and append the responses to the ``answers`` table."""
    out = Output(spark, output)
    table = out.table("answers")

    def append_responses(responses_df: DataFrame, batch_id: int) -> None:
        columns = (
            "request_id",
            "requested_at",
            "layer",
            "row_key",
            status_sql("version_id"),
            "version_id",
            "n_bytes",
        )
        append_idempotent(table, responses_df.selectExpr(*columns), batch_id)

    run_stream(
        _build_lookup_writer(source, out, batches, append_responses),
        out,
        "answers",
        follow_seconds,
    )
    return table.read()


def stream_miss_rates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_requests: int = 20,
    max_miss_percent: int = 25,
    batches: int = 3,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``miss_rates`` by hour and layer, flagging high-traffic hours that exceed the miss rate threshold."""
    out = Output(spark, output)
    table = out.table("miss_rates", ["hour_start", "layer"])
    count_exprs = {
        "n_requests": "1",
        "n_misses": "version_id IS NULL",
        "n_malformed": "NOT valid",
    }
    sums = [F.sum(name).alias(name) for name in count_exprs]
    alert_expr = f"n_requests >= {min_requests} AND 100 * n_misses > {max_miss_percent} * n_requests AS alert"

    def upsert_hourly_counts(responses_df: DataFrame, batch_id: int) -> None:
        hourly_df = (
            responses_df.withColumn(
                "hour_start",
                F.timestamp_seconds(period_index("requested_at", HOUR) * HOUR),
            )
            .selectExpr(
                *table.key,
                *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
            )
            .groupBy(table.key)
            .agg(*sums)
        )
        if table.exists:
            hourly_df = checkpoint(hourly_df)
            existing_df = (
                table.read().join(hourly_df, table.key, "left_semi").drop("alert")
            )
            hourly_df = hourly_df.unionByName(existing_df).groupBy(table.key).agg(*sums)
        upsert_idempotent(table, hourly_df.selectExpr("*", alert_expr), batch_id)

    run_stream(
        _build_lookup_writer(source, out, batches, upsert_hourly_counts),
        out,
        "miss_rates",
        follow_seconds,
    )
    return table.read()


def stream_bulk_downloads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_tiles: int = 50,
    batches: int = 3,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``alerts`` for visitors who request at least ``min_tiles`` distinct tiles in a ten-minute window.

    Each request is unpivoted into two rows per sliding window: one for the request ID and one for the tile.
    Deduplicating and counting these gives both exact distinct counts, without any state entry growing with a
    visitor's traffic. Counts only increase, so alerts are never retracted.
    """
    out = Output(spark, output)
    table = out.table("alerts", ["visitor_id", "window_start"])
    unpivot_expr = "stack(2, request_id, NULL, NULL, concat(layer, '/', row_key)) AS (request, tile)"
    alerts_df = (
        resolve_viewer_requests(_read_request_stream(spark, source, out, batches))
        .filter(f"{HAS_TILE_KEY} AND visitor_id IS NOT NULL")
        .withColumn("window", F.window("requested_at", "10 minutes", "5 minutes"))
        .selectExpr("visitor_id", "window", unpivot_expr)
        .dropDuplicates()
        .groupBy("visitor_id", "window")
        .agg(F.expr("count(tile) AS n_tiles"), F.expr("count(request) AS n_requests"))
        .filter(f"n_tiles >= {min_tiles}")
        .selectExpr(
            "visitor_id", "window.start AS window_start", "n_tiles", "n_requests"
        )
    )
    run_stream(
        alerts_df.writeStream.outputMode("update").foreachBatch(
            make_upsert_sink(table)
        ),
        out,
        "alerts",
        follow_seconds,
    )
    return table.read()


def _read_request_stream(
    spark: SparkSession, source: Source, out: Output, batches: int
) -> DataFrame:
    return deduplicate_locally(
        stream_table(spark, source, "tile_requests", out, batches), "request_id"
    )


def _build_lookup_writer(
    source: Source, out: Output, batches: int, sink: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that deduplicates requests, joins them to the tile store and passes each batch to ``sink``.

    Requests that match a stored tile get its ``version_id`` and ``n_bytes``. If the store is too large to
    broadcast, it is first filtered to the keys in each batch.
    """
    store_lookup = Lookup.of(
        get_tile_sizes(read_table(out.spark, source, "stored_tiles")), TILE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = checkpoint(resolve_viewer_requests(batch_df))
        batch_lookup = store_lookup
        demand = None
        if not store_lookup.is_small:
            demand = Demand.of(requests_df, TILE_KEY)
            batch_lookup = Lookup.of(demand.only(store_lookup.rows), TILE_KEY)
        sink(batch_lookup.join(requests_df, "request_id", demand=demand), batch_id)

    return (
        _read_request_stream(out.spark, source, out, batches)
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(process_batch)
    )
