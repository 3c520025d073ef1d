"""Next-tile prediction from a visitor's recent moves.

A browser fetches a viewport row by row, so the last two moves and their timing are strong predictors of the
next. The model is a table of the most frequent next moves in each such context, with backoff to shorter
contexts for those that are rare in the training data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.operators.skew import with_adjacent_values

N_PREDICTIONS = 3

# Moves of up to this many tiles are learned as relative offsets; all others as jumps to an absolute tile key.
_MAX_NEAR_OFFSET = 4
_SAME_VIEWPORT_MS = 1000
_SESSION_TIMEOUT_MS = 3_600_000
_MIN_OCCURRENCES = 3

# Fallback offsets for when the model has too few predictions: east, south and west.
_DEFAULT_OFFSETS = ((0, 1), (1, 0), (0, -1))

# Backoff order, from most to least specific.
_CONTEXTS = ("concat(last_move, ' after ', move_before)", "last_move", "'any'")


def add_move_context(requests_df: DataFrame) -> DataFrame:
    """Add the visitor's last two moves (within a one-hour session timeout) and their ``next`` request.

    The input must be deduplicated requests with tile keys.
    """

    def move_sql(origin: str, target: str) -> str:
        gap_ms = (
            f"unix_millis({target}.requested_at) - unix_millis({origin}.requested_at)"
        )
        offset = f"concat({target}.tile_y - {origin}.tile_y, ',', {target}.tile_x - {origin}.tile_x)"
        move_label = f"if({_is_near_sql(origin, f'{target}.')}, {offset}, 'jump')"
        return f"""CASE WHEN {gap_ms} <= {_SAME_VIEWPORT_MS} THEN concat('quick ', {move_label})
                        WHEN {gap_ms} <= {_SESSION_TIMEOUT_MS} THEN concat('slow ', {move_label}) ELSE 'nothing' END"""

    request_struct = "struct(layer, z, tile_y, tile_x, requested_at)"
    order_cols = ["requested_at", "request_id"]
    return with_adjacent_values(
        requests_df,
        request_struct,
        ["visitor_id"],
        order_cols,
        next=1,
        last=-1,
        earlier=-2,
    ).selectExpr(
        "* EXCEPT (visitor_id, last, earlier)",
        f"{move_sql('last', request_struct)} AS last_move",
        f"{move_sql('earlier', 'last')} AS move_before",
    )


def fit_move_model(transitions_df: DataFrame) -> DataFrame:
    """Return the most frequent ``moves`` per ``context``. A move is either an absolute ``tile`` key or an offset."""
    move_sql = f"""if({_is_near_sql('next')},
                  named_struct('tile', '', 'down', next.tile_y - tile_y, 'right', next.tile_x - tile_x),
                  named_struct('tile', {tile_key_sql('next.')}, 'down', 0, 'right', 0))"""
    return (
        transitions_df.filter("next IS NOT NULL")
        .selectExpr(
            f"{move_sql} AS move", f"explode(array({', '.join(_CONTEXTS)})) AS context"
        )
        .groupBy("context", "move")
        .count()
        .filter(f"count >= {_MIN_OCCURRENCES}")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY context ORDER BY count DESC, move) AS place",
        )
        .filter(f"place <= {N_PREDICTIONS}")
        .groupBy("context")
        .agg(F.expr("sort_array(collect_list(struct(place, move))).move AS moves"))
    )


def predict_next_tiles(transitions_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``guesses``, an array of distinct predicted tile keys.

    The near-move limit allows fewer than 30,000 contexts, which bounds the size of the broadcast.
    """
    joined_df = transitions_df
    for level, context in enumerate(_CONTEXTS):
        moves_df = F.broadcast(
            model_df.selectExpr("context", f"moves AS moves_{level}")
        )
        joined_df = (
            joined_df.selectExpr("*", f"{context} AS context")
            .join(moves_df, "context", "left")
            .drop("context")
        )
    backoff_sql = f"coalesce({', '.join(f'moves_{level}' for level in range(len(_CONTEXTS)))}) AS moves"

    def offset_key_sql(dy: object, dx: object) -> str:
        return f"concat(layer, '/', z, '/', tile_y + {dy}, '/', tile_x + {dx})"

    fallback_keys = [offset_key_sql(*offset) for offset in _DEFAULT_OFFSETS]
    predicted_keys = [
        f"coalesce(nullif({move}.tile, ''), {offset_key_sql(f'{move}.down', f'{move}.right')}, {fallback_keys[0]})"
        for move in (f"get(moves, {rank})" for rank in range(N_PREDICTIONS))
    ]
    predictions_sql = f"slice(array_distinct(array({', '.join(predicted_keys + fallback_keys)})), 1, {N_PREDICTIONS})"
    return joined_df.selectExpr("*", backoff_sql).selectExpr(
        *transitions_df.columns, f"stack(1, {predictions_sql}) AS guesses"
    )


def tile_key_sql(prefix: str = "") -> str:
    """Build SQL that formats a tile key as ``layer/z/tile_y/tile_x``."""
    return f"concat({prefix}layer, '/', {prefix}z, '/', {prefix}tile_y, '/', {prefix}tile_x)"


def _is_near_sql(other: str, prefix: str = "") -> str:
    dy, dx = (
        f"abs({other}.{axis} - bigint({prefix}{axis}))" for axis in ("tile_y", "tile_x")
    )
    return f"({other}.layer = {prefix}layer AND {other}.z = {prefix}z AND greatest({dy}, {dx}) <= {_MAX_NEAR_OFFSET})"
