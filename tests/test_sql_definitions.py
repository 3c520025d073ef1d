"""Tests that every job with a SQL definition returns exactly the result of that SQL."""

import pytest

from hypsomap.definitions import load_sql_definitions
from tests.support.tables import assert_matches_sql_definition

# These jobs choose their query plan based on table size, or sort rows across partitions.
SIZE_DEPENDENT_JOBS = [
    "serve_tile_requests",
    "serve_viewports",
    "serve_with_ancestor",
    "daily_hit_rates",
    "missing_tile_backlog",
    "cache_warm_set",
    "viewport_altitude_range",
    "upsert_tiles",
    "redelivery_changes",
    "stream_map_sessions",
    "stream_miss_rates",
]


@pytest.mark.parametrize("job", load_sql_definitions())
def test_matches_sql_on_edge_case_rows(spark, result_of, odd_tables, job):
    result = result_of(spark, odd_tables)
    assert len(result)
    assert_matches_sql_definition(result, job, odd_tables)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_matches_sql_with_large_table_plans(
    spark_as_if_large, result_of, sample_tables, job
):
    assert_matches_sql_definition(
        result_of(spark_as_if_large, sample_tables), job, sample_tables
    )
