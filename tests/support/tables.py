"""Helpers for writing input tables and comparing job results with their SQL definitions."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hypsomap.definitions import load_sql_definitions
from hypsomap.sources.tables import SCHEMAS
from tests.support.images import pixel_count_and_checksum, read_png

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def march_timestamp(day: int, **offset: float) -> datetime:
    """Return a UTC timestamp in March 2024. Values of ``day`` below 1 roll back into February."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day - 1, **offset)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, SCHEMAS[table].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the columns of ``expected`` match, ignoring row order. Only floats are compared with a tolerance."""
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert len(actual) == len(expected)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert actual_col.type == expected_col.type, field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{field.name} is {actual_col[mismatch_index]} in {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def assert_matches_sql_definition(result: pa.Table, job: str, data_dir: str) -> None:
    assert_same_rows(result, run_sql(data_dir, load_sql_definitions()[job]))
    if {"png", "checksum"} <= set(result.column_names):
        assert_images_match_metadata(result.to_pylist())


def assert_images_match_metadata(tiles: list[dict]) -> None:
    for tile in tiles:
        image = read_png(tile["png"])
        assert pixel_count_and_checksum(image) == (tile["n_pixels"], tile["checksum"])
        if "side" in tile:
            assert image.shape[:2] == (tile["side"], tile["side"])
