"""Parsing and formatting of one-degree cell names, such as ``N44W001`` for the cell north-east of 44 N, 1 W."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hypsomap.grid import Grid

_STRICT_CELL_PATTERN = r"(?:\A|/)([NSns][0-9]{2})([EWew][0-9]{3})(?:\.[^/]*)?\z"
_LENIENT_CELL_PATTERN = r"(?:\A|/)([^/.][+0-9-][0-9])([^/.][+-]?[0-9]+)(?:\.[^/]*)?\z"

VALID_COORDINATES_SQL = "lat BETWEEN -90 AND 89 AND lon BETWEEN -180 AND 179"


def parse_cell_corner(
    path_col: str = "path", lenient: bool = False
) -> dict[str, Column]:
    """Parse ``lat`` and ``lon`` from a path's file name up to its first dot; null if the name does not match.

    Lenient mode treats any letter other than S and W as positive and accepts any number of longitude digits.
    """

    def parse_degrees(group: int, negative_prefix: str) -> Column:
        if not lenient:
            match_sql = (
                f"regexp_extract({path_col}, r'{_STRICT_CELL_PATTERN}', {group})"
            )
            return F.expr(
                f"try_cast(nullif(translate({match_sql}, 'NnEeSsWw', '++++----'), '') AS int)"
            )
        match_sql = f"regexp_extract({path_col}, r'{_LENIENT_CELL_PATTERN}', {group})"
        return F.expr(
            f"try_cast(substr({match_sql}, 2) AS int) * if(lower(left({match_sql}, 1)) = '{negative_prefix}', -1, 1)"
        )

    return {"lat": parse_degrees(1, "s"), "lon": parse_degrees(2, "w")}


def cell_name(lat: str = "lat", lon: str = "lon") -> Column:
    """Return the upper-case name of the cell with this south-west corner; null if either coordinate is null."""
    return F.expr(
        f"concat(if({lat} < 0, 'S', 'N'), lpad(string(abs({lat})), 2, '0'),"
        f" if({lon} < 0, 'W', 'E'), lpad(string(abs({lon})), 3, '0'))"
    )


def cell_name_for_pixel(grid: Grid = Grid(), gy: str = "gy", gx: str = "gx") -> Column:
    """Return the name of the cell that contains a world pixel in the north-up layout."""
    return cell_name(f"(89 - {gy} div {grid.step})", f"({gx} div {grid.step} - 180)")
