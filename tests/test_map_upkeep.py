"""Integration tests for chained jobs and for incremental maintenance of a shared tile table."""

import hashlib
import re
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from hypsomap.grid import TILE_KEY, Grid
from hypsomap.operators.deliveries import get_current_rasters
from hypsomap.operators.mercator import render_mercator_tiles
from hypsomap.operators.tiling import render_cell_tiles, render_mosaic_tiles
from hypsomap.plans import builds, incremental, serving, store
from hypsomap.sinks.archive import TileArchive
from hypsomap.sinks.table import Table
from hypsomap.sinks.tiles import TileTable
from hypsomap.sources.tables import read_table
from hypsomap.streaming import tiles as tile_streams
from tests.support.containers import payload
from tests.support.images import pixel_count_and_checksum, try_read_png, write_png
from tests.support.odd_tables import make_height_file_row, make_terrain, make_image
from tests.support.tables import march_timestamp, read_rows, write_tables

# Two adjacent cells that share mosaic tiles. One is redelivered with different heights after March 1.
FILES = [
    make_height_file_row("a/N00E000.hgt", -5, make_terrain(0, 0) + 7),
    make_height_file_row("a/N00E001.hgt", -5, make_terrain(0, 1)),
    make_height_file_row("b/N00E000.hgt", 5, make_terrain(0, 0)),
    make_height_file_row("b/notes.txt", 5, b""),
]
SHARED_TILE = ("mosaic", 0, 41, 84)

# Synthetic test data: a PNG truncated just after its signature.
TRUNCATED_PNG = b"\x89PNG\r\n\x1a\n\0\0"


def _index_by_key(df):
    rows = df.collect()
    rows_by_key = {tuple(row[name] for name in TILE_KEY): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _checksums_by_key(df):
    return {key: row.checksum for key, row in _index_by_key(df.drop("png")).items()}


def _read_current_files(spark, tables):
    return get_current_rasters(read_table(spark, tables, "raster_files"))


def test_jobs_run_sequentially_on_shared_table(spark, tmp_path, capsys, configure):
    tomorrow = datetime.now(UTC) + timedelta(days=1)
    writes = [
        (1, "mosaic", "0/41/84", TRUNCATED_PNG, tomorrow),
        (2, "mercator", "9/1/1", write_png(make_image(1)), march_timestamp(1)),
    ]
    writes += [
        (3, "cell", "1/90/180", TRUNCATED_PNG, march_timestamp(1)),
        (4, "mercator", "9/1/2", write_png(make_image(1, 8)), march_timestamp(1)),
    ]
    records = [(lon, f"N00E00{lon}", payload(make_terrain(0, lon))) for lon in (0, 1)]
    tables = write_tables(
        tmp_path / "in", raster_files=FILES, tile_writes=writes, packed_rasters=records
    )
    output_dir = str(tmp_path / "map")
    published_tables = {
        "stored_tiles": f"{output_dir}/tiles",
        "raster_files": f"{tables}/raster_files.parquet",
    }
    mosaic_checksums = _checksums_by_key(
        render_mosaic_tiles(_read_current_files(spark, tables))
    )

    def run_and_get_checksums(job, **options):
        job(spark, tables, output_dir, **options)
        return _checksums_by_key(TileTable(spark, f"{output_dir}/tiles").read())

    cell_checksums = run_and_get_checksums(builds.build_cell_tiles)
    cell_files = set(tmp_path.glob("map/tiles/data/*/band=cell-*/*.parquet"))
    built_checksums = run_and_get_checksums(builds.build_mercator_tiles, levels=(5,))
    assert (
        cell_checksums.items() < built_checksums.items()
        and set(tmp_path.glob("map/tiles/data/*/band=cell-*/*.parquet")) == cell_files
    )

    non_mosaic_checksums = built_checksums | {
        ("mercator", 9, 1, 1): None,
        ("mercator", 9, 1, 2): None,
    }
    assert run_and_get_checksums(store.upsert_tiles) == non_mosaic_checksums | {
        SHARED_TILE: None
    }
    for job in (incremental.refresh_changed_tiles, incremental.resume_tile_build):
        assert run_and_get_checksums(job) == non_mosaic_checksums | mosaic_checksums
    assert (
        run_and_get_checksums(tile_streams.stream_cell_tiles, batches=1)
        == non_mosaic_checksums | mosaic_checksums
    )
    assert run_and_get_checksums(
        tile_streams.stream_tile_upserts, batches=1
    ) == non_mosaic_checksums | mosaic_checksums | {SHARED_TILE: None}

    audit_rows = store.audit_stored_tiles(spark, published_tables).collect()
    assert len({row.version_id for row in audit_rows}) == len(
        non_mosaic_checksums | mosaic_checksums
    ) and all(row.is_current for row in audit_rows)
    assert sorted(row.verdict for row in audit_rows if row.verdict != "ok") == [
        "damaged",
        "wrong_size",
    ]
    assert (
        run_and_get_checksums(tile_streams.stream_pyramid_refresh, batches=2)
        == non_mosaic_checksums | mosaic_checksums
    )
    assert store.stale_tiles(spark, published_tables).count() == 0

    configure({"spark.sql.maxMetadataStringLength": "1000"})
    tile_df = store.get_tile(spark, published_tables, layer="mosaic", z=0, y=41, x=84)
    tile_df.explain()
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\], Pushed", capsys.readouterr().out
    )
    assert partition_filters and all(
        "= mosaic-1)" in predicates for predicates in partition_filters
    )
    assert (
        pixel_count_and_checksum(try_read_png(tile_df.first().png))[1]
        == mosaic_checksums[SHARED_TILE]
    )


def test_refresh_rerenders_upserted_tile_from_all_source_cells(spark, tmp_path):
    tile_write = (
        1,
        "mosaic",
        "0/41/84",
        write_png(make_image(2)),
        datetime.now(UTC) + timedelta(days=1),
    )
    initial_tables = write_tables(
        tmp_path / "early", raster_files=FILES[:2], tile_writes=[tile_write]
    )
    updated_tables = write_tables(tmp_path / "late", raster_files=FILES)
    output_dir = str(tmp_path / "map")
    incremental.continue_tile_build(spark, initial_tables, output_dir, max_steps=1)
    with pytest.raises(ValueError, match="must be finished first"):
        incremental.refresh_changed_tiles(spark, updated_tables, output_dir)
    store.upsert_tiles(spark, initial_tables, output_dir)
    incremental.continue_tile_build(spark, initial_tables, output_dir)
    assert {
        row.n_changed_cells
        for row in incremental.refresh_changed_tiles(
            spark, updated_tables, output_dir
        ).collect()
    } == {1}
    assert _checksums_by_key(
        TileTable(spark, f"{output_dir}/tiles").read()
    ) == _checksums_by_key(
        render_mosaic_tiles(_read_current_files(spark, updated_tables))
    )


def test_full_resolution_map_is_stopped_resumed_refreshed_and_served(spark, tmp_path):
    files = [*FILES, make_height_file_row("b/N05E005.hgt", 2, make_terrain(5, 5, 1201))]
    viewport = (1, march_timestamp(9), 3, "mosaic", 0.5, 1.0, 0, 300, 100, True)
    tables = write_tables(
        tmp_path / "in",
        raster_files=files,
        viewports=[viewport, viewport, (2, *viewport[1:])],
    )
    output_dir = str(tmp_path / "map")
    result_df = incremental.maintain_full_resolution_map(
        spark, tables, output_dir
    ).selectExpr("'mosaic' AS layer", "*")
    tiles = _index_by_key(result_df.drop("png"))
    assert _checksums_by_key(result_df) == _checksums_by_key(
        render_mosaic_tiles(_read_current_files(spark, tables), grid=Grid(1201))
    )
    for (_, z, _, x), tile in tiles.items():
        left_gx = (x * 256 << z) + (1 << z) // 2
        assert tile.outcome == (
            "added"
            if left_gx > 183 * 1200
            else "redrawn" if left_gx < 181 * 1200 else "kept"
        )
    view_counts = {key[1:]: tile.n_views for key, tile in tiles.items() if tile.n_views}
    assert view_counts == {(0, 419, x): 2 for x in (847, 848, 849)}
    assert (
        Table(spark, f"{output_dir}/responses").read().filter("status = 200").count()
        == 6
    )

    published_tables = {
        name: f"{tables}/{name}.parquet" for name in ("viewports", "raster_files")
    }
    published_tables["stored_tiles"] = f"{output_dir}/tiles"
    assert [
        row.n_pixels
        for row in serving.render_snapshots(spark, published_tables).collect()
    ] == [300 * 100] * 2
    assert {
        row.layer for row in store.stale_tiles(spark, published_tables).collect()
    } == {"cell"}
    for job in (
        incremental.refresh_changed_tiles,
        incremental.resume_tile_build,
        tile_streams.stream_pyramid_refresh,
    ):
        with pytest.raises(ValueError, match="has side 1201"):
            job(spark, tables, output_dir, side=121)


def test_repair_renders_only_missing_damaged_or_stale_tiles(spark, tmp_path):
    valid_png = write_png(make_image(3))
    small_png = write_png(make_image(3, 121))
    existing_tiles = {
        SHARED_TILE: (valid_png, march_timestamp(2), "stale"),
        ("mosaic", 0, 41, 85): (valid_png, march_timestamp(2), "kept"),
        ("mosaic", 0, 42, 84): (valid_png, march_timestamp(5), "kept"),
        ("mosaic", 1, 20, 42): (small_png, march_timestamp(9), "damaged"),
        ("cell", 1, 90, 181): (small_png, march_timestamp(-5), "kept"),
        ("mercator", 9, 255, 256): (valid_png, march_timestamp(4), "stale"),
        ("Mosaic", 0, 41, 84): (TRUNCATED_PNG, march_timestamp(1), "unrepairable"),
        ("mercator", 9, 1, 1): (small_png, march_timestamp(1), "kept"),
    }
    stored_rows = [
        (version_id, *key, 256, image, written_at)
        for version_id, (key, (image, written_at, _)) in enumerate(
            existing_tiles.items()
        )
    ]
    writes = [
        (1, "cell", "1/90/180", TRUNCATED_PNG, march_timestamp(9)),
        (2, "mercator", "9/1/1", TRUNCATED_PNG, march_timestamp(0)),
    ]
    writes.append((3, "cell", None, valid_png, march_timestamp(1)))
    existing_tiles["cell", 1, 90, 180] = (TRUNCATED_PNG, march_timestamp(9), "damaged")
    tables = write_tables(
        tmp_path / "in",
        raster_files=FILES,
        stored_tiles=stored_rows,
        tile_writes=writes,
    )
    rasters_df = _read_current_files(spark, tables)
    expected_checksums = (
        _checksums_by_key(render_cell_tiles(rasters_df))
        | _checksums_by_key(render_mosaic_tiles(rasters_df))
        | _checksums_by_key(render_mercator_tiles(rasters_df))
    )

    first_run_df = store.repair_tile_store(spark, tables, str(tmp_path)).selectExpr(
        "*", "unix_seconds(written_at) AS second"
    )
    repaired_tiles = _index_by_key(first_run_df)
    assert repaired_tiles.keys() == expected_checksums.keys() | existing_tiles.keys()
    for key, tile in repaired_tiles.items():
        image, written_at, outcome = existing_tiles.get(key, (None, None, "missing"))
        assert tile.outcome == outcome
        if outcome in ("kept", "unrepairable"):
            assert (tile.png, tile.second) == (image, written_at.timestamp())
            assert tile.kept_sha256 == hashlib.sha256(image).hexdigest()
        else:
            assert (tile.checksum, tile.kept_sha256, tile.second) == (
                expected_checksums[key],
                None,
                march_timestamp(32).timestamp(),
            )
    assert Table(spark, tmp_path / "still_stale").read().count() == 0
    assert sorted(
        row.reason for row in Table(spark, tmp_path / "rejects").read().collect()
    ) == ["bad_name", "no_key"]
    assert _checksums_by_key(
        store.repair_tile_store(spark, tables, str(tmp_path))
    ) == _checksums_by_key(first_run_df)
    assert Table(spark, tmp_path / "tiles").last_written().count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_archive_stores_latest_tile_versions_contiguously(
    spark, odd_tables, empty_tables, tmp_path
):
    versions = sorted(
        read_rows(odd_tables, "stored_tiles"),
        key=lambda tile: (tile["written_at"], tile["version_id"]),
    )
    latest_pngs = {
        tuple(tile[name] for name in TILE_KEY): tile["png"] for tile in versions
    }
    result_df = store.build_tile_archive(
        spark, odd_tables, str(tmp_path), file_bytes=5000
    )
    rows = result_df.orderBy("layer", "row_key").collect()
    assert {row[:4]: row.sha256 for row in rows} == {
        k: hashlib.sha256(v).hexdigest() for k, v in latest_pngs.items()
    }

    files = sorted(tmp_path.glob("archive/files-*/*.tiles"))
    assert b"".join(file.read_bytes() for file in files) == b"".join(
        latest_pngs[row[:4]] for row in rows
    )
    assert (
        set(np.diff([-1, *(row.file_no for row in rows)])) == {0, 1}
        and rows[-1].file_no == len(files) - 1
    )
    assert (
        all(row.byte_offset < 5000 for row in rows)
        and len(files) <= 1 + sum(row.n_bytes for row in rows) / 5000
    )
    (fetched,) = (
        TileArchive(spark, tmp_path / "archive").fetch("mosaic", 0, -1, -3).collect()
    )
    assert fetched.png == latest_pngs["mosaic", 0, -1, -3]
    assert store.build_tile_archive(spark, empty_tables, str(tmp_path)).count() == 0
