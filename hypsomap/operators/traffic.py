"""Time-ordered operations on tile requests: as-of joins, cache invalidation and sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.functions.clock import DAY, MINUTE, period_index
from hypsomap.grid import TILE_KEY
from hypsomap.operators.requests import HAS_TILE_KEY
from hypsomap.operators.skew import Lookup, with_nearest_value
from hypsomap.operators.store import PNG_BYTES

SESSION_GAP = 30 * MINUTE


def join_entries_as_of(
    requests: DataFrame, stored_tiles: DataFrame, accepted_writes: DataFrame
) -> DataFrame:
    """Return each ``request_id`` with its key's ``entry`` as of the request time, or null if there was none.

    On timestamp ties, a write supersedes a stored version and both are visible to the request. Requests and
    history are unioned and sorted rather than joined, so a hot tile never produces a requests-by-versions
    cross product.
    """

    def to_history_events(
        df: DataFrame, origin: str, tie_breaker: int, id_column: str
    ) -> DataFrame:
        entry = f"struct('{origin}' AS origin, {id_column} AS entry_id, written_at, {PNG_BYTES}) AS entry"
        return df.selectExpr(
            *TILE_KEY,
            "written_at AS at",
            f"{tie_breaker} AS turn",
            f"{id_column} AS id",
            entry,
        )

    request_events = requests.selectExpr(
        *TILE_KEY, "requested_at AS at", "2 AS turn", "request_id AS id"
    )
    timeline = (
        to_history_events(stored_tiles, "store", 0, "version_id")
        .unionByName(
            to_history_events(accepted_writes, "write", 1, "write_id").distinct()
        )
        .unionByName(request_events, allowMissingColumns=True)
    )
    return (
        with_nearest_value(timeline, "seen", "entry", TILE_KEY, ["at", "turn", "id"])
        .filter("turn = 2")
        .selectExpr("id AS request_id", "seen AS entry")
    )


def find_invalidations(
    requests: DataFrame, accepted_writes: DataFrame, horizon: int = DAY
) -> DataFrame:
    """Match each request to the next write to its tile key, if one occurs within ``horizon`` seconds."""
    request_events = requests.selectExpr(
        *TILE_KEY, "requested_at AS at", "1 AS turn", "request_id AS id", "visitor_id"
    )
    write_events = accepted_writes.selectExpr(
        *TILE_KEY, "written_at AS at", "0 AS turn", "write_id AS id"
    )
    timeline = request_events.unionByName(
        write_events, allowMissingColumns=True
    ).distinct()
    return (
        with_nearest_value(
            timeline,
            "write",
            "if(turn = 0, struct(id, at), NULL)",
            TILE_KEY,
            ["at", "turn", "id"],
            look_ahead=True,
        )
        .filter(
            f"turn = 1 AND unix_micros(write.at) - unix_micros(at) <= {horizon * 1_000_000}"
        )
        .selectExpr(
            "id AS request_id",
            "visitor_id",
            *TILE_KEY,
            "write.id AS write_id",
            "write.at AS written_at",
        )
    )


def sessionize_requests(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate each visitor's distinct requests into sessions, split by inactivity of over ``gap`` seconds.

    Requests in the same ``gap``-long time bucket always share a session, so the per-visitor window sorts only
    one row per bucket: 48 a day by default, even for a proxy that is never idle. The requests themselves are
    sorted in equally sized range partitions.
    """
    bucket_key = ["visitor_id", "slice"]
    window_spec = "PARTITION BY visitor_id ORDER BY slice"
    idle_micros = (
        f"unix_micros(started_at) - lag(unix_micros(ended_at)) OVER ({window_spec})"
    )
    view_expr = f"if({HAS_TILE_KEY}, struct(requested_at, layer, z), NULL)"
    bucketed = with_nearest_value(
        requests, "before", view_expr, ["visitor_id"], ["requested_at", "request_id"]
    ).withColumn("slice", period_index("requested_at", gap))
    session_starts = (
        bucketed.groupBy(bucket_key)
        .agg(
            F.expr("min(requested_at) AS started_at"),
            F.expr("max(requested_at) AS ended_at"),
        )
        .selectExpr(
            "*", f"coalesce({idle_micros} > {gap * 1_000_000}, true) AS is_start"
        )
        .selectExpr(
            *bucket_key,
            f"max(if(is_start, started_at, NULL)) OVER ({window_spec}) AS started_at",
        )
    )
    is_zoom_change = (
        "before.requested_at >= started_at AND before.layer = layer AND before.z != z"
    )
    return (
        Lookup.of(session_starts, bucket_key)
        .join(bucketed, "request_id", "inner")
        .groupBy("visitor_id", "started_at")
        .agg(
            F.expr("max(requested_at) AS ended_at"),
            F.expr("count(*) AS n_requests"),
            F.expr(f"count(DISTINCT {', '.join(TILE_KEY)}) AS n_tiles"),
            F.expr(f"count_if({is_zoom_change}) AS n_zoom_changes"),
        )
    )
