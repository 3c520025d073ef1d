"""Tests for streaming jobs that restart with their last batch uncommitted and receive late or duplicate rows."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from hypsomap.cli import find_jobs
from hypsomap.sinks.table import Table
from hypsomap.streaming import tiles, timelines
from hypsomap.streaming._running import append_idempotent
from tests.support.tables import (
    assert_matches_sql_definition,
    march_timestamp,
    write_rows,
)

STREAM_INPUT_TABLES = {
    "stream_cell_tiles": ["raster_files"],
    "stream_pyramid_refresh": ["packed_rasters"],
    "stream_tile_upserts": ["tile_writes"],
    "stream_serve_requests": ["tile_requests"],
    "stream_miss_rates": ["tile_requests"],
    "stream_bulk_downloads": ["tile_requests"],
    "stream_map_sessions": ["tile_requests"],
    "stream_cache_invalidations": ["tile_requests", "tile_writes"],
}
EXPECTED_REJECTS = {
    "stream_cell_tiles": ("rejected_files", 10),
    "stream_pyramid_refresh": ("rejected_records", 6),
    "stream_tile_upserts": ("rejected_writes", 11),
}


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        ("stream_pyramid_refresh", "records_used"),
        ("stream_map_sessions", "sessions"),
        ("stream_cache_invalidations", "notices"),
    ],
)
def test_restart_completes_batch_that_failed_between_table_writes(
    spark, odd_tables, tmp_path, monkeypatch, job, last_table
):
    original_upsert = Table.upsert

    def failing_upsert(table, df, **metadata):
        if metadata.get("batch") == 1 and table.path.endswith(last_table):
            raise OSError("storage is away")
        return original_upsert(table, df, **metadata)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(Table, "upsert", failing_upsert)
        find_jobs()[job](spark, odd_tables, str(tmp_path), batches=2)
    assert_matches_sql_definition(
        find_jobs()[job](spark, odd_tables, str(tmp_path)).toArrow(), job, odd_tables
    )


def test_later_run_ingests_new_single_file_source(spark, tmp_path):
    for run_number in (1, 2):
        writes = [
            (n, "cell", f"1/1/{n}", b"image", march_timestamp(1))
            for n in range(run_number)
        ]
        write_rows(tmp_path / f"writes-{run_number}.parquet", "tile_writes", writes)
        source = {"tile_writes": f"{tmp_path}/writes-{run_number}.parquet"}
        merged_df = tiles.stream_tile_upserts(
            spark, source, str(tmp_path / "out"), batches=1
        )
        assert [row.n_writes for row in merged_df.collect()] == [1] * run_number


def test_batch_writes_only_changed_sessions(spark, tmp_path):
    def ingest_requests(file_name, *timestamps):
        rows = [
            (hash((file_name, ts)), ts, 7, "mosaic", *"000", 1) for ts in timestamps
        ]
        write_rows(
            tmp_path / "tile_requests.parquet" / f"{file_name}.parquet",
            "tile_requests",
            rows,
        )
        return timelines.stream_map_sessions(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    assert (
        ingest_requests(
            "first",
            *(march_timestamp(day) for day in range(1, 21)),
            march_timestamp(3, minutes=50),
        ).count()
        == 21
    )
    assert ingest_requests("late", march_timestamp(3, minutes=25)).count() == 20
    written_df = Table(spark, tmp_path / "out/sessions").last_written()
    assert sorted(written_df.select("is_merged", "n_requests").collect()) == [
        (False, 3),
        (True, None),
    ]


def test_appended_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hypsomap.streaming._running._APPENDS_PER_MERGE", 2)
    events_table = Table(spark, tmp_path, ["id"])
    for batch_id in (0, 1, 2, 3, 3, 4):
        append_idempotent(events_table, spark.range(batch_id, batch_id + 1), batch_id)
        assert events_table.last_written().collect() == [(batch_id,)]
    assert len(events_table.folders()) == 2 and sorted(
        events_table.read().collect()
    ) == [(batch_id,) for batch_id in range(5)]
