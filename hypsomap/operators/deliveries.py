"""Validate delivered rasters and deduplicate them to the latest version per cell.

For every source, the result has one row per cell with ``cell``, ``lat``, ``lon``, ``side`` and the
samples as ``content``. A delivery may contain any number of versions, but the globe has only 64,800 cells,
so the latest versions are selected from metadata alone and broadcast. Superseded content is never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats.samples import COUNT_BYTES
from hypsomap.functions.cells import VALID_COORDINATES_SQL, parse_cell_corner, cell_name
from hypsomap.grid import RASTER_SIDES, require_choice
from hypsomap.runtime.storage import checkpoint
from hypsomap.sources.folders import load_files
from hypsomap.sources.sequence_files import fetch_rasters, index_records
from hypsomap.sources.tables import TRUST_LENGTH_SETTING

_PATH_ERROR_CASES = f"WHEN lat IS NULL THEN 'bad_name' WHEN NOT ({VALID_COORDINATES_SQL}) THEN 'out_of_range'"


class Delivery(NamedTuple):
    """The current raster of each cell, and the rejected rows with their ``reason``."""

    rasters: DataFrame
    rejects: DataFrame


def enforce_constraint(
    df: DataFrame, condition: str, errors: str, message: str, *guarded_columns: str
) -> DataFrame:
    """Handle rows that violate ``condition``: ``raise`` an error, ``drop`` them, or keep them (``lenient``).

    The error is raised when one of the ``guarded_columns`` is evaluated. If the check were a filter, Spark could
    push it down below a join and fail on rows that the join would have discarded.
    """
    require_choice("errors", errors, "raise", "drop", "lenient")
    if errors != "raise":
        return df.filter(condition) if errors == "drop" else df
    raise_error_sql = f"raise_error(concat_ws(': ', '{message}', path))"
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, {name}, {raise_error_sql})")
            for name in guarded_columns
        }
    )


def locate_cells(df: DataFrame, errors: str = "raise") -> DataFrame:
    """Georeference rows by their ``path``: add ``lat``, ``lon``, ``cell``, ``cell_y`` and ``cell_x``."""
    with_corners = df.withColumns(parse_cell_corner(lenient=errors == "lenient"))
    return enforce_constraint(
        with_corners,
        VALID_COORDINATES_SQL,
        errors,
        "not the name of a cell",
        "lat",
        "lon",
    ).withColumns(
        {
            "cell": cell_name(),
            "cell_y": F.expr("lat + 90"),
            "cell_x": F.expr("lon + 180"),
        }
    )


def side_sql(
    size_column: str,
    sample_bytes: int,
    header_bytes: int = 0,
    sides: Sequence[int] = RASTER_SIDES,
) -> str:
    """Build SQL that infers a raster's side length from its size in bytes, or null if no side matches."""
    cases = " ".join(
        f"WHEN {header_bytes + sample_bytes * side * side} THEN {side}"
        for side in sides
    )
    return f"CASE {size_column} {cases} END"


def declared_count_sql(payload_column: str = "payload") -> str:
    """Build SQL that reads the value count in a payload's header as an unsigned integer."""
    return f"bigint(conv(hex(substr({payload_column}, 1, {COUNT_BYTES})), 16, 10))"


def validate_files(files: DataFrame) -> DataFrame:
    """Validate height files, adding ``lat``, ``lon``, ``side`` and a rejection ``reason`` (null if valid)."""
    return files.withColumns(
        {**parse_cell_corner(), "side": F.expr(side_sql("length", 2))}
    ).selectExpr(
        "*", f"CASE {_PATH_ERROR_CASES} WHEN side IS NULL THEN 'bad_size' END AS reason"
    )


def validate_records(records: DataFrame, name_column: str) -> DataFrame:
    """Validate packed records by name, ``n_bytes`` and declared ``n_values``; add the same columns as ``validate_files``."""
    return records.withColumns(
        {
            **parse_cell_corner(name_column),
            "side": F.expr(side_sql("n_bytes", 4, COUNT_BYTES)),
        }
    ).selectExpr(
        "*",
        f"""CASE {_PATH_ERROR_CASES}
                 WHEN side IS NULL THEN 'bad_size'
                 WHEN n_values != side * side THEN 'bad_count' END AS reason""",
    )


def get_latest_per_cell(
    validated: DataFrame, *order_columns: str, held: DataFrame | None = None
) -> DataFrame:
    """Return each cell's latest valid row by ``order_columns``, which are included in the result.

    Cells that already have an equal or later version in ``held`` are omitted.
    """
    columns = ("lat", "lon", "side", *order_columns)
    candidates = validated.filter("reason IS NULL").selectExpr(
        *columns, "false AS is_held"
    )
    if held is not None:
        candidates = candidates.union(held.selectExpr(*columns, "true"))
    return (
        candidates.groupBy("lat", "lon")
        .agg(
            F.expr(f"max(struct({', '.join(order_columns)}, is_held, side)) AS newest"),
            cell_name().alias("cell"),
        )
        .filter("NOT newest.is_held")
        .selectExpr(
            "cell",
            "lat",
            "lon",
            *(f"newest.{name}" for name in (*order_columns, "side")),
        )
    )


def get_current_listing(files: DataFrame) -> DataFrame:
    """Return the metadata of each cell's latest valid height file, breaking ties by greatest path."""
    return get_latest_per_cell(validate_files(files), "modified_at", "path")


def join_file_content(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Load the content of at most one file per cell. The join uses path hashes to keep the key size fixed.

    The files were selected by their listed lengths, so a mismatch with the actual length raises an error.
    """
    keyed_listing = listing.selectExpr("* EXCEPT (path)", "sha2(path, 256) AS file_id")
    keyed_files = files.selectExpr("* EXCEPT (length)", "sha2(path, 256) AS file_id")
    loaded = load_files(
        keyed_files.join(F.broadcast(keyed_listing), ["file_id", "modified_at"]).drop(
            "file_id"
        )
    )
    message = f"not as long as listed (see {TRUST_LENGTH_SETTING})"
    return enforce_constraint(
        loaded, "octet_length(content) = 2 * side * side", "raise", message, "content"
    )


def get_current_rasters(files: DataFrame) -> DataFrame:
    """Return the raster from each cell's current height file, with its ``path`` and ``modified_at``."""
    return join_file_content(get_current_listing(files), files)


def ingest_files(files: DataFrame, held: DataFrame | None = None) -> Delivery:
    """Return the current rasters that are newer than those in ``held``, and the rejected files, validating only once."""
    validated = checkpoint(validate_files(files).drop("content"))
    return Delivery(
        join_file_content(
            get_latest_per_cell(validated, "modified_at", "path", held=held), files
        ),
        validated.filter("reason IS NOT NULL").selectExpr(
            "path", "modified_at", "length", "reason"
        ),
    )


def ingest_records(packed: DataFrame, held: DataFrame | None = None) -> Delivery:
    """Return each cell's latest valid record by ``record_id``, if newer than in ``held``, and the rejected records."""
    validated = checkpoint(_validate_packed_rasters(packed))
    return Delivery(
        _join_record_values(
            get_latest_per_cell(validated, "record_id", held=held), packed
        ),
        validated.filter("reason IS NOT NULL")
        .selectExpr("record_id", "path", "n_bytes", "reason")
        .distinct(),
    )


def ingest_sequence_files(splits: DataFrame) -> Delivery:
    """Return each cell's current record from a set of SequenceFiles, and the rejected files and records.

    Records are ordered by file modification time, then path, then position in the file; the last is current.
    """
    validated = validate_records(checkpoint(index_records(splits)), "record_key")
    return Delivery(
        fetch_rasters(
            splits,
            get_latest_per_cell(validated, "modified_at", "path", "record_no", "start"),
        ),
        validated.filter("reason IS NOT NULL").selectExpr(
            "path", "record_no", "record_key", "coalesce(problem, reason) AS reason"
        ),
    )


def _validate_packed_rasters(packed: DataFrame) -> DataFrame:
    metadata = packed.selectExpr(
        "record_id",
        "path",
        "bigint(octet_length(payload)) AS n_bytes",
        f"{declared_count_sql()} AS n_values",
    )
    return validate_records(metadata, "path")


def _join_record_values(latest_records: DataFrame, packed: DataFrame) -> DataFrame:
    """Fetch the values of at most one record per cell. Partial aggregation deduplicates copies before the shuffle."""
    return (
        packed.join(F.broadcast(latest_records), "record_id")
        .groupBy("cell", "lat", "lon", "side", "record_id")
        .agg(F.expr(f"substr(first(payload), {COUNT_BYTES + 1}) AS content"))
    )
