"""Check that multi-step jobs reuse intermediate results and stay correct on edge-case rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from hypsomap.grid import TILE_KEY
from hypsomap.operators import repairs, stored_images
from hypsomap.operators.deliveries import get_current_listing
from hypsomap.plans import incremental, store
from hypsomap.runtime.broadcasts import BROADCAST_SETTING
from hypsomap.sinks.table import Table
from hypsomap.sinks.tiles import TileTable
from hypsomap.sources.tables import read_table
from tests.support.images import write_png
from tests.support.odd_tables import make_height_file_row, make_terrain, make_image
from tests.support.tables import march_timestamp, write_tables

FILES = [
    make_height_file_row("N00E000.hgt", -5, make_terrain(0, 0)),
    make_height_file_row("N00E001.hgt", 5, make_terrain(0, 1)),
]


@pytest.fixture
def passes(spark, monkeypatch):
    """Count the Spark actions that scan each table during the test."""
    dataframe_cls = type(spark.range(0))
    scan_counts = Counter()

    def patch_action(cls, name, get_df):
        original_action = getattr(cls, name)

        def counting_action(self, *args, **kwargs):
            paths = get_df(self).inputFiles()
            scan_counts.update(
                {re.search(r".*/(?:in|map)/(\w+)", path)[1] for path in paths}
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, counting_action)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for name in ("checkpoint", "collect", "isEmpty"):
        patch_action(dataframe_cls, name, lambda df: df)
    return scan_counts


def test_serving_large_map_scans_viewports_and_tiles_once(
    spark, tmp_path, configure, passes
):
    configure({BROADCAST_SETTING: "20000"})
    viewports = [(1, march_timestamp(9), 3, "mosaic", 0.5, 1.0, 0, 2000, 1000, False)]
    tables = write_tables(tmp_path / "in", raster_files=FILES, viewports=viewports)
    incremental.maintain_full_resolution_map(
        spark, tables, str(tmp_path / "map")
    ).collect()
    # The refresh scans the tiles twice; serving and collecting the result scan them once each.
    assert (passes["viewports"], passes["responses"], passes["tiles"]) == (1, 0, 4)


@pytest.mark.parametrize("limit", ["-1", "20000", "50000000"])
def test_view_counts_match_successful_responses(spark, tmp_path, configure, limit):
    configure({BROADCAST_SETTING: limit})
    viewport_fields = (march_timestamp(9), 3, "mosaic", 0.5, 1.0, 0, 300, 100, False)
    viewports = [
        (viewport_id, *viewport_fields) for viewport_id in (1, 1, 2, None, None)
    ]
    viewports += [
        (2, march_timestamp(9), 3, "mosaic", 0.5, 1.0, 0, 2, 2, False),
        (3, march_timestamp(9), *[None] * 8),
    ]
    viewports += [
        (4, march_timestamp(9), 3, "mosaic", 90.0, -180.0, 0, 2, 2, False),
        (5, *viewport_fields[:3], None, *viewport_fields[4:]),
    ]
    tables = write_tables(tmp_path / "in", raster_files=FILES, viewports=viewports)
    tiles = incremental.maintain_full_resolution_map(
        spark, tables, str(tmp_path / "map")
    ).collect()
    responses = Table(spark, tmp_path / "map/responses").read().collect()
    view_counts = {tile[:3]: tile.n_views for tile in tiles if tile.n_views}
    assert view_counts == {(0, 419, 847): 3, (0, 419, 848): 4, (0, 419, 849): 3}
    hit_counts = Counter(
        (row.z, row.tile_y, row.tile_x, row.body)
        for row in responses
        if row.status == 200
    )
    assert hit_counts == {
        (*tile[:3], tile.png): tile.n_views for tile in tiles if tile.n_views
    }
    assert [row.viewport_id for row in responses if row.status != 200] == [4] * 4


def _write_inconsistent_store(directory):
    """Write tiles to keep and to re-render, duplicate and null writes, a raster newer than the run, and an undated file."""
    # The corrupt PNG is synthetic test data.
    valid_png = write_png(make_image(3))
    corrupt_png = b"\x89PNG\r\n\x1a\n\0\0"
    files = [*FILES, make_height_file_row("N00E002.hgt", 40, make_terrain(0, 2))]
    path, _, *other_fields = make_height_file_row(
        "N20E020.hgt", 1, make_terrain(20, 20)
    )
    stored_rows = [
        (1, "mosaic", 0, 41, 84, 256, valid_png, march_timestamp(9)),
        (2, "mosaic", 0, 42, 84, 256, valid_png, march_timestamp(2)),
        (3, "mercator", 9, 1, 1, 256, corrupt_png, march_timestamp(1)),
        (4, "cell", 1, 110, 200, 121, corrupt_png, march_timestamp(1)),
        (5, "mosaic", 0, None, 84, 256, valid_png, march_timestamp(1)),
    ]
    writes = [(1, "cell", "1/90/180", corrupt_png, march_timestamp(9))] * 2
    writes += [
        (2, "mercator", "9/1/2", valid_png, march_timestamp(1)),
        (3, "cell", None, None, march_timestamp(1)),
    ]
    return write_tables(
        directory,
        raster_files=[*files, (path, None, *other_fields)],
        stored_tiles=stored_rows,
        tile_writes=writes,
    )


def test_repair_decodes_each_image_once(spark, tmp_path, monkeypatch, passes):
    original_inspect = stored_images.inspect_images
    decoded_ids = []

    def spy_inspect_images(versions_df):
        decoded_ids.extend(versions_df.toArrow()["version_id"].to_pylist())
        return original_inspect(versions_df)

    monkeypatch.setattr(stored_images, "inspect_images", spy_inspect_images)
    store.repair_tile_store(
        spark, _write_inconsistent_store(tmp_path / "in"), str(tmp_path / "map")
    ).collect()
    assert set(Counter(decoded_ids).values()) == {1}
    # One scan each for the writes, the existing images, the newly rendered images and the result.
    assert passes["tiles"] == 4


def test_repair_audit_and_staleness_reports_cover_full_table(spark, tmp_path):
    tables = _write_inconsistent_store(tmp_path / "in")
    cells_df = get_current_listing(read_table(spark, tables, "raster_files"))
    for _ in range(2):
        store.repair_tile_store(spark, tables, str(tmp_path))
        tiles_df = TileTable(spark, tmp_path / "tiles").read()
        expected = {
            "audit": stored_images.inspect_images(
                tiles_df.select(*TILE_KEY, "version_id", "written_at", "side", "png")
            ),
            "still_stale": repairs.find_outdated_tiles(
                repairs.get_expected_tiles(cells_df, with_mercator=True), tiles_df
            ),
        }
        for name, expected_df in expected.items():
            published_rows = Table(spark, tmp_path / name).read().collect()
            assert published_rows and Counter(published_rows) == Counter(
                expected_df.collect()
            )


def test_inspect_images_is_lazy_on_multi_file_table(spark, tmp_path):
    key_exprs = ("'mosaic' AS layer", "0 AS z", "int(id * 32) AS tile_y", "0 AS tile_x")
    tiles_df = spark.range(6).selectExpr(*key_exprs, "X'00' AS png")
    stored_df = (
        TileTable(spark, tmp_path)
        .replace(tiles_df)
        .upsert(tiles_df.filter("tile_y = 0"))
        .read()
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    n_jobs_before = scheduler.numTotalJobs()
    inspected_df = stored_images.inspect_images(
        stored_df.select("version_id", "side", "png")
    )
    assert scheduler.numTotalJobs() == n_jobs_before
    assert [row.verdict for row in inspected_df.collect()] == ["not_png"] * 6
