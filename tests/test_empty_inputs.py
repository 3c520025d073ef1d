"""Tests that every job succeeds on empty input tables."""

import pytest

from hypsomap.cli import find_jobs

# These jobs report on the whole store or a full week, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"store_inventory": 1, "forecast_tile_demand": 3 * 168}


@pytest.mark.parametrize("job", find_jobs())
def test_job_runs_on_empty_tables(spark, result_of, empty_tables, job):
    assert len(result_of(spark, empty_tables)) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
