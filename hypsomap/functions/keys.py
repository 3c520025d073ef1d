"""Tile keys and image content hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsomap.grid import LAYERS, MERCATOR_LEVELS, MOSAIC_LEVELS

_INTEGER_PATTERN = "[+-]?[0-9]{1,9}"

VALID_LAYER_SQL = f"layer IN {LAYERS}"
VALID_LEVEL_SQL = (
    f"(layer = 'mosaic' AND z BETWEEN 0 AND {MOSAIC_LEVELS[-1]}"
    f" OR layer = 'mercator' AND z BETWEEN 0 AND {MERCATOR_LEVELS[-1]})"
)
ROW_KEY_SQL = "concat(z, '/', tile_y, '/', tile_x)"

_BAND_ROWS = 32
_MAX_BAND = 63


def row_key() -> Column:
    """Return the row key ``z/tile_y/tile_x`` without zero padding; null if any component is null."""
    return F.expr(ROW_KEY_SQL)


def band_sql() -> str:
    """Build SQL for a tile key's partition. Unknown layers and out-of-range rows map to a bounded set of partitions."""
    band_index_sql = f"least(greatest(tile_y, 0) div {_BAND_ROWS}, {_MAX_BAND})"
    return f"concat(if({VALID_LAYER_SQL}, layer, 'other'), '-', {band_index_sql})"


def band_for_key(layer: str, tile_y: int) -> str:
    """Return the partition value for a single key, matching ``band_sql``."""
    return f"{layer if layer in LAYERS else 'other'}-{min(max(tile_y, 0) // _BAND_ROWS, _MAX_BAND)}"


def is_row_key(key_col: str) -> Column:
    """Check whether a string is three slash-separated integers. Whitespace and exponents are rejected."""
    return F.expr(
        rf"coalesce({key_col} RLIKE r'\A{_INTEGER_PATTERN}/{_INTEGER_PATTERN}/{_INTEGER_PATTERN}\z', false)"
    )


def ancestor_tiles() -> Column:
    """Return an array of a mosaic or Mercator tile and all its coarser ancestors, each with its ``steps_up``."""
    n_ancestors_sql = f"if(layer = 'mosaic', {MOSAIC_LEVELS[-1]} - z, z)"
    return F.expr(f"""transform(sequence(0, {n_ancestors_sql}), k -> named_struct(
                'steps_up', k,
                'z', if(layer = 'mosaic', z + k, z - k),
                'tile_y', shiftright(tile_y, k),
                'tile_x', shiftright(tile_x, k)))""")


def n_bytes(binary_col: str) -> Column:
    return F.expr(f"bigint(octet_length({binary_col}))")


def fingerprint(binary_col: str) -> dict[str, Column]:
    """Return the ``n_bytes`` and ``sha256`` expressions for a binary column."""
    return {
        "n_bytes": n_bytes(binary_col),
        "sha256": F.expr(f"sha2({binary_col}, 256)"),
    }
