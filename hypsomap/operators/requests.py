"""Parse ``/image/z/y/x`` requests into tile keys and build their responses."""

import hashlib

from pyspark.sql import DataFrame

from hypsomap.functions.keys import fingerprint, is_row_key
from hypsomap.grid import CELL_LEVEL, TILE_KEY
from hypsomap.operators.skew import Demand, Lookup
from hypsomap.operators.store import PNG_BYTES, get_current_tiles
from hypsomap.operators.tiling import with_row_key

# HTTP status codes and content types for hits and misses. The default body for a miss is an empty JPEG.
HIT, MISS = 200, 400
HIT_TYPE, MISS_TYPE = "image/png", "image/jpeg"
FALLBACK_IMAGE = bytes.fromhex("ffd8ffd9")

# The viewer numbers cell layer rows downwards from this value, while the store numbers them upwards.
CELL_ROW_FLIP = 180

HAS_TILE_KEY = "z IS NOT NULL"


def status_sql(match_column: str) -> str:
    """Return SQL for a request's HTTP status, given a column that is null if and only if it is a miss."""
    return f"if({match_column} IS NULL, {MISS}, {HIT}) AS status"


def resolve_requests(
    requests: DataFrame,
    y_flip: int | None = None,
    pin_zoom: int | None = None,
    where: str = "true",
) -> DataFrame:
    """Parse the URL segments ``z``, ``y`` and ``x`` into a tile position and its ``row_key``.

    The results are null, and ``valid`` is false, unless all three are integers. For requests matching ``where``,
    ``y_flip`` sets the tile row to ``y_flip - y`` and ``pin_zoom`` overrides the zoom, if given.
    """
    zoom_sql = "int(z)" if pin_zoom is None else f"if({where}, {pin_zoom}, int(z))"
    row_sql = "int(y)" if y_flip is None else f"if({where}, {y_flip} - int(y), int(y))"
    position_sql = ", ".join(
        f"if(valid, {expr}, NULL)" for expr in (zoom_sql, row_sql, "int(x)")
    )
    # The generator blocks predicate pushdown, so each URL is parsed once regardless of downstream filters.
    positions = requests.withColumn(
        "valid", is_row_key("concat(z, '/', y, '/', x)")
    ).selectExpr(
        "* EXCEPT (z, y, x)", f"stack(1, {position_sql}) AS (z, tile_y, tile_x)"
    )
    return with_row_key(positions)


def resolve_viewer_requests(log: DataFrame) -> DataFrame:
    """Resolve requests from the viewer log, where the cell layer has a fixed zoom and a flipped y axis."""
    return resolve_requests(log, CELL_ROW_FLIP, CELL_LEVEL, where="layer = 'cell'")


def deduplicate_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with its ``request_id``, tile key and ``columns``.

    Rows with the same id are exact duplicates, so partial aggregation removes them map-side.
    """
    return (
        resolve_viewer_requests(log)
        .selectExpr("request_id", *TILE_KEY, *columns)
        .distinct()
    )


def get_tile_sizes(versions: DataFrame) -> DataFrame:
    """Return the ``version_id`` and ``n_bytes`` of each current tile."""
    return get_current_tiles(versions, "version_id", PNG_BYTES)


def lookup_tiles(
    requests: DataFrame,
    tiles: DataFrame,
    fallback: bytes = FALLBACK_IMAGE,
    spread_by: str = "request_id",
    demand: Demand | None = None,
    is_stored: bool = False,
    file_bytes: int = 0,
) -> DataFrame:
    """Build a response for each resolved request by joining to ``tiles``, which has one row per key.

    Adds ``status``, ``content_type``, ``body``, its ``n_bytes`` and ``sha256``, and all tile columns except
    ``png``. Only requested images are fingerprinted and checkpointed, once each. Images are not checkpointed if
    ``is_stored`` marks ``tiles`` as cheap to re-read, or if the requested keys alone are too large to broadcast.
    Pass ``demand`` if the per-key request counts are available more cheaply than by aggregating ``requests``.
    Pass the ``file_bytes`` of stored ``tiles`` to skip the size estimation scan for a large table.
    """
    demand = demand or Demand.of(requests, TILE_KEY)
    if demand.is_small:
        images = demand.only(tiles).withColumns(fingerprint("png"))
        tile_lookup = (
            Lookup.of_stored(images, TILE_KEY, file_bytes)
            if is_stored
            else Lookup.of(images, TILE_KEY)
        )
    else:
        tile_lookup = Lookup(
            demand.sift(tiles).withColumns(fingerprint("png")),
            list(TILE_KEY),
            is_small=False,
        )
    return tile_lookup.join(requests, spread_by, demand=demand).selectExpr(
        "* EXCEPT (png, n_bytes, sha256)",
        status_sql("n_bytes"),
        f"if(n_bytes IS NULL, '{MISS_TYPE}', '{HIT_TYPE}') AS content_type",
        f"coalesce(png, X'{fallback.hex()}') AS body",
        f"coalesce(n_bytes, {len(fallback)}) AS n_bytes",
        f"coalesce(sha256, '{hashlib.sha256(fallback).hexdigest()}') AS sha256",
    )
