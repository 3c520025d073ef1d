"""Streaming jobs whose results depend on event order and can be changed by any late row.

Spark's session windows would put all of a proxy's requests in one task, and a stream-stream join would pair
every request for a hot tile with all of its writes. These jobs instead append each batch to an events table
sorted by time and recompute only the time ranges that the batch affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.functions.clock import HOUR, period_index
from hypsomap.grid import TILE_KEY
from hypsomap.operators.requests import HAS_TILE_KEY, resolve_viewer_requests
from hypsomap.operators.skew import Lookup
from hypsomap.operators.store import get_accepted_writes
from hypsomap.operators.tiling import with_row_key
from hypsomap.operators.traffic import (
    SESSION_GAP,
    sessionize_requests,
    find_invalidations,
)
from hypsomap.runtime.storage import checkpoint, checkpoint_and_aggregate
from hypsomap.sinks.table import Output
from hypsomap.sources.streams import stream_table
from hypsomap.sources.tables import Source
from hypsomap.streaming._running import (
    append_idempotent,
    is_batch_committed,
    run_stream,
    upsert_idempotent,
)

_SESSION_KEY = ["started_at", "visitor_id"]


def stream_map_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batches: int = 3,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Maintain the ``sessions`` table, splitting each visitor's requests at gaps of over 30 minutes.

    A batch recomputes only the sessions that its rows fall in or next to, and writes only those that change. When
    a late row gives a session an earlier start, the old row remains as a tombstone with ``is_merged`` set.
    """
    out = Output(spark, output)
    events = out.table("events", ["period"])
    sessions = out.table("sessions", _SESSION_KEY)

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        append_idempotent(events, requests, batch_id)
        if not is_batch_committed(sessions, batch_id):
            if sessions.exists:
                updated_sessions = _recompute_sessions(
                    _drop_merged_sessions(sessions.read()),
                    events.read(),
                    events.last_written(),
                )
            else:
                updated_sessions = sessionize_requests(
                    events.read().distinct()
                ).withColumn("is_merged", F.lit(False))
            sessions.upsert(updated_sessions, batch=batch_id)

    requests = (
        resolve_viewer_requests(
            stream_table(spark, source, "tile_requests", out, batches)
        )
        .filter("visitor_id IS NOT NULL")
        .selectExpr("visitor_id", "request_id", "requested_at", *TILE_KEY)
        .withColumn("period", period_index("requested_at", SESSION_GAP))
    )
    run_stream(
        requests.writeStream.foreachBatch(process_batch),
        out,
        "sessions",
        follow_seconds,
    )
    return _drop_merged_sessions(sessions.read())


def stream_cache_invalidations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cache_hours: int = 24,
    batches: int = 3,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Maintain the ``notices`` table of requests whose tile was written while the response may have been cached.

    Time is bucketed into periods as long as the cache TTL, so a request can only be invalidated by a write in the
    same period or the next. A notice can be updated to an earlier write but is never deleted.
    """
    out = Output(spark, output)
    cache_ttl = cache_hours * HOUR
    events = out.table("tile_events", ["is_write", "period"])
    notices = out.table("notices", ["request_id"])

    def process_batch(new_events: DataFrame, batch_id: int) -> None:
        append_idempotent(events, new_events, batch_id)
        upsert_idempotent(
            notices,
            _recompute_invalidations(events.read(), events.last_written(), cache_ttl),
            batch_id,
        )

    requests = resolve_viewer_requests(
        stream_table(spark, source, "tile_requests", out, batches)
    ).filter(HAS_TILE_KEY)
    writes = get_accepted_writes(
        stream_table(spark, source, "tile_writes", out, batches)
    )
    event_stream = (
        requests.selectExpr(
            *TILE_KEY,
            "false AS is_write",
            "request_id AS id",
            "requested_at AS at",
            "visitor_id",
        )
        .union(writes.selectExpr(*TILE_KEY, "true", "write_id", "written_at", "NULL"))
        .withColumn("period", period_index("at", cache_ttl))
    )
    run_stream(
        event_stream.writeStream.foreachBatch(process_batch),
        out,
        "notices",
        follow_seconds,
    )
    return notices.read()


def _drop_merged_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter("NOT is_merged").drop("is_merged")


def _collect_periods(df: DataFrame) -> list[int]:
    """Collect the distinct periods for predicate pushdown. The result size is bounded by the time range."""
    return df.agg(F.collect_set("period")).first()[0]


def _recompute_sessions(
    sessions: DataFrame, events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the sessions that ``new_events`` create, update or merge into other sessions.

    An event cannot affect a session if a whole period lies between them.
    """
    join_keys = ["visitor_id", "period"]
    new_keys, stats = checkpoint_and_aggregate(
        new_events.select(join_keys).distinct(), first=F.expr("nvl(min(period), 0)")
    )
    nearby_keys = new_keys.selectExpr(
        "visitor_id", "explode(sequence(period - 1, period + 1)) AS period"
    )
    session_periods = F.explode(
        F.sequence(
            period_index("started_at", SESSION_GAP),
            period_index("ended_at", SESSION_GAP),
        )
    )
    affected_sessions = checkpoint(
        sessions.filter(
            f"ended_at >= timestamp_seconds({(stats['first'] - 1) * SESSION_GAP})"
        )
        .withColumn("period", session_periods)
        .join(nearby_keys, join_keys, "left_semi")
        .select(sessions.columns)
        .distinct()
    )
    affected_keys = Lookup.of(
        new_keys.union(
            affected_sessions.select("visitor_id", session_periods)
        ).distinct(),
        join_keys,
    )
    affected_events = affected_keys.join(
        events.filter(F.col("period").isin(_collect_periods(affected_keys.rows))),
        "request_id",
        "left_semi",
    )
    metrics_struct = f"struct({', '.join(sessions.drop(*_SESSION_KEY).columns)})"
    return (
        sessionize_requests(affected_events.drop("period").distinct())
        .selectExpr(*_SESSION_KEY, f"{metrics_struct} AS new")
        .join(
            affected_sessions.selectExpr(*_SESSION_KEY, f"{metrics_struct} AS old"),
            _SESSION_KEY,
            "full",
        )
        .filter("new IS DISTINCT FROM old")
        .selectExpr(*_SESSION_KEY, "new.*", "new IS NULL AS is_merged")
    )


def _recompute_invalidations(
    events: DataFrame, new_events: DataFrame, cache_ttl: int
) -> DataFrame:
    """Recompute the invalidation notices for the tile keys and periods that ``new_events`` can affect."""
    join_keys = ["period", *TILE_KEY]

    def get_affected_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "explode(sequence(period - int(is_write), period)) AS period", *TILE_KEY
        ).distinct()

    nearby_periods = {
        period + offset
        for period in _collect_periods(new_events)
        for offset in (-1, 0, 1)
    }
    nearby_events = events.filter(F.col("period").isin(nearby_periods))
    writes = nearby_events.filter("is_write")
    affected_keys = Lookup.of(
        get_affected_keys(writes).join(get_affected_keys(new_events), join_keys),
        join_keys,
    )
    requests = affected_keys.join(
        nearby_events.filter("NOT is_write"), "id", "left_semi"
    )
    notices = find_invalidations(
        requests.selectExpr(
            *TILE_KEY, "id AS request_id", "at AS requested_at", "visitor_id"
        ),
        writes.selectExpr(*TILE_KEY, "id AS write_id", "at AS written_at"),
        cache_ttl,
    )
    return with_row_key(notices).selectExpr(
        "request_id", "visitor_id", "layer", "row_key", "write_id", "written_at"
    )
