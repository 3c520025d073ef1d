"""Tests for tile build output, resuming interrupted builds and incremental refresh."""

import os

import numpy as np
import pytest

from hypsomap.cli import main
from hypsomap.plans import builds, incremental, overlays, quality
from hypsomap.sinks.table import Table
from tests.support.containers import payload
from tests.support.images import read_png, pack_rgb, standard_colour
from tests.support.tables import assert_matches_sql_definition, read_rows, write_tables


@pytest.fixture(scope="module")
def raw_folder(odd_tables, tmp_path_factory):
    raster_dir = tmp_path_factory.mktemp("raw") / "height files"
    for file in read_rows(odd_tables, "raster_files"):
        path = raster_dir / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
    return str(raster_dir)


def test_catalog_from_directory_matches_catalog_from_table(
    spark, odd_tables, raw_folder
):
    catalog_df = quality.raster_catalog(spark, {"raster_files": raw_folder})
    assert_matches_sql_definition(catalog_df.toArrow(), "raster_catalog", odd_tables)


def test_cli_builds_tiles_from_directory_and_serves_them(
    spark, odd_tables, raw_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("hypsomap.cli.create_session", lambda name: spark)
    main(
        [
            "build-cell-tiles",
            "--raster-files",
            raw_folder,
            "--output",
            f"{tmp_path}/map",
        ]
    )
    assert_matches_sql_definition(
        Table(spark, tmp_path / "map/tiles").read().toArrow(),
        "build_cell_tiles",
        odd_tables,
    )
    reject_counts_df = (
        Table(spark, tmp_path / "map/rejects").read().groupBy("reason").count()
    )
    assert dict(reject_counts_df.collect()) == {
        "bad_name": 5,
        "out_of_range": 2,
        "bad_size": 3,
    }

    (tmp_path / "sorry.jpg").write_bytes(b"sorry")
    input_args = [
        "--data",
        odd_tables,
        "--stored-tiles",
        f"{tmp_path}/map/tiles",
        "--fallback",
        f"{tmp_path}/sorry.jpg",
    ]
    main(
        [
            "serve-tile-requests",
            *input_args,
            "--output",
            f"{tmp_path}/served",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    responses = Table(spark, tmp_path / "served/responses").read().collect()
    assert {row.row_key for row in responses if row.status == 200} == {
        "1/134/179",
        "1/90/180",
    }
    assert {(row.status, row.body[:5]) for row in responses} == {
        (200, b"\x89PNG\r"),
        (400, b"sorry"),
    }
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(responses)


def test_builds_mosaic_at_full_resolution(spark, tmp_path):
    def altitude_at(gy, gx):
        return (7 * gy + 13 * gx) % 9000 - 500

    row, column = np.mgrid[:1201, :1201]
    records = [
        (
            lon,
            f"N00E00{lon}",
            payload(altitude_at(89 * 1200 + row, (180 + lon) * 1200 + column)),
        )
        for lon in (0, 1)
    ]
    tiles = builds.build_pyramid(
        spark,
        write_tables(tmp_path, packed_rasters=records),
        levels=(0, 3),
        side=1201,
        tile_size=500,
    ).collect()
    assert [sum(tile.n_pixels for tile in tiles if tile.z == z) for z in (0, 3)] == [
        2 * 1200**2,
        2 * 150**2,
    ]
    colour_lookup = np.array(
        [standard_colour(altitude) for altitude in range(-500, 8500)]
    )
    for tile in tiles:
        gy, gx = (
            ((tile_index * 500 + np.arange(500)) << tile.z) + 2**tile.z // 2
            for tile_index in (tile.tile_y, tile.tile_x)
        )
        coverage_mask = (gy // 1200 == 89)[:, None] & np.isin(gx // 1200, (180, 181))
        assert np.array_equal(
            pack_rgb(read_png(tile.png)),
            colour_lookup[altitude_at(gy[:, None], gx) + 500] * coverage_mask,
        )


def test_mercator_build_overwrites_only_its_own_layer(spark, odd_tables, tmp_path):
    builds.build_cell_tiles(spark, odd_tables, str(tmp_path))
    for levels in ((2, 3), (4,)):
        builds.build_mercator_tiles(spark, odd_tables, str(tmp_path), levels=levels)
    stored_levels_df = (
        Table(spark, tmp_path / "tiles").read().select("layer", "z").distinct()
    )
    assert sorted(map(tuple, stored_levels_df.collect())) == [
        ("cell", 1),
        ("mercator", 4),
    ]


def test_interrupted_build_resumes_without_rewriting_committed_data(
    spark, odd_tables, empty_tables, tmp_path
):
    incremental.continue_tile_build(
        spark, odd_tables, str(tmp_path), bands=3, max_steps=2
    )
    committed_dirs = Table(spark, tmp_path / "tiles").folders()

    result = incremental.continue_tile_build(
        spark, empty_tables, str(tmp_path)
    ).toArrow()
    assert_matches_sql_definition(result, "resume_tile_build", odd_tables)
    assert set(result["attempt"].to_pylist()) == {1, 2}
    table = Table(spark, tmp_path / "tiles")
    assert table.folders()[:2] == committed_dirs

    incremental.continue_tile_build(spark, odd_tables, str(tmp_path))
    assert (Table(spark, table.path).commit, table.unused_folders()) == (
        table.commit,
        [],
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    n_refreshed = incremental.refresh_changed_tiles(
        spark, odd_tables, str(tmp_path)
    ).count()
    table = Table(spark, tmp_path / "tiles")
    assert (
        spark.read.parquet(table.folders()[-1]).count()
        == n_refreshed
        < table.read().count()
    )
    assert_matches_sql_definition(
        table.read().toArrow(), "resume_tile_build", odd_tables
    )

    assert (
        incremental.refresh_changed_tiles(spark, odd_tables, str(tmp_path)).count() == 0
    )
    assert Table(spark, table.path).commit == table.commit


def test_lossy_tiles_stay_within_error_tolerance(spark, odd_tables):
    lossless_tiles = incremental.continue_tile_build(
        spark, odd_tables, max_steps=1
    ).collect()
    lossy_tiles = {
        tile[:2]: tile
        for tile in overlays.compress_tiles_lossy(spark, odd_tables).collect()
    }
    assert len(lossy_tiles) == len(lossless_tiles)
    for tile in lossless_tiles:
        lossy_tile = lossy_tiles[tile.tile_y, tile.tile_x]
        lossless_image = read_png(tile.png)
        lossy_image = read_png(lossy_tile.png)
        error = abs(lossy_image - lossless_image)
        opaque_mask = lossless_image[:, :, 3] == 255
        assert lossy_tile.max_error == error.max() <= 4
        assert (
            not error[:, :, 3].any()
            and not error[np.isin(pack_rgb(lossless_image), (0x87CEFA, 0xFF4862))].any()
        )
        assert (lossy_tile.n_pixels, lossy_tile.n_colours) == (
            opaque_mask.sum(),
            len(np.unique(pack_rgb(lossy_image)[opaque_mask])),
        )
        assert (
            int.from_bytes(lossy_tile.png[lossy_tile.png.index(b"PLTE") - 4 :][:4])
            <= 3 * 64
        )
        assert lossy_tile.n_bytes == len(lossy_tile.png) < len(tile.png)
