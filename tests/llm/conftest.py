import duckdb
import pyarrow as pa
import pytest


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""

    def make_documents(*rows, **extra_columns):
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
            **{
                name: pa.array([value] * len(pairs), pa.string())
                for name, value in extra_columns.items()
            },
        }
        return spark.createDataFrame(pa.table(columns)).repartition(2)

    return make_documents


@pytest.fixture
def run_sql():
    """Return a function that runs a DuckDB query against one Parquet table and returns the sorted rows."""

    def run_query(query: str, table_dir: str, table: str) -> list[tuple]:
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_dir}/{table}.parquet'"
            )
            return sorted(connection.sql(query).fetchall())

    return run_query
