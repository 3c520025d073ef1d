"""Tests for tile store job outputs. Jobs that decode stored images are checked against a reference decoder."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest

from hypsomap.grid import TILE_KEY
from hypsomap.plans import builds, serving, store, traffic
from hypsomap.sinks.table import Table
from tests.support.images import (
    pixel_count_and_checksum,
    read_png,
    pack_rgb,
    try_read_png,
)
from tests.support.tables import (
    assert_images_match_metadata,
    assert_matches_sql_definition,
    march_timestamp,
    read_rows,
    write_tables,
)


def _tile_key(tile):
    return tuple(tile[name] for name in TILE_KEY)


def _images_by_key(df):
    return {_tile_key(row): row.png for row in df.collect()}


@pytest.fixture(scope="module")
def current(odd_tables):
    versions = sorted(
        read_rows(odd_tables, "stored_tiles"),
        key=lambda tile: (tile["written_at"], tile["version_id"]),
    )
    return {_tile_key(tile): tile for tile in versions}


@pytest.fixture(scope="module")
def usable(current):
    images = {key: try_read_png(tile["png"]) for key, tile in current.items()}
    return {
        key: image
        for key, image in images.items()
        if image is not None and image.shape == (256, 256, 4)
    }


def test_audit_reports_every_tile_version(spark, odd_tables, current):
    expected = []
    for tile in read_rows(odd_tables, "stored_tiles"):
        image = try_read_png(tile["png"])
        if image is None:
            audit_fields = (
                "damaged" if tile["png"][1:4] == b"PNG" else "not_png",
                *[None] * 5,
            )
        else:
            n_colours = len(set(pack_rgb(image)[image[:, :, 3] == 255]))
            verdict = "ok" if len(image) == tile["side"] else "wrong_size"
            audit_fields = (
                verdict,
                *image.shape[:2],
                *pixel_count_and_checksum(image),
                n_colours,
            )
        expected.append(
            (tile["version_id"], tile == current[_tile_key(tile)], *audit_fields)
        )
    assert {row[2] for row in expected} == {"ok", "wrong_size", "damaged", "not_png"}
    assert sorted(store.audit_stored_tiles(spark, odd_tables).collect()) == expected


def test_write_preview_counts_visible_changes_only(spark, odd_tables, usable):
    changes = {
        row[:4]: row[5:]
        for row in store.tile_write_changes(spark, odd_tables).collect()
    }
    old = usable["mercator", 9, 186, 254]
    new = read_png(read_rows(odd_tables, "tile_writes")[1]["png"])
    n_changed = (
        (old[:, :, 3] != new[:, :, 3])
        | ((pack_rgb(old) != pack_rgb(new)) & (new[:, :, 3] > 0))
    ).sum()
    assert changes == {
        ("mercator", 9, 186, 254): (2, "changed", n_changed),
        ("mercator", 9, 186, 255): (4, "incomparable", None),
        ("mercator", 7, 46, 63): (5, "same_bytes", 0),
        ("mosaic", 0, 41, 84): (6, "same_pixels", 0),
        ("mosaic", 0, 40, 84): (7, "incomparable", None),
    }


def test_coarser_levels_are_downsampled_from_valid_stored_tiles(
    spark, odd_tables, current, usable, tmp_path
):
    source_images = {
        key[2:]: image for key, image in usable.items() if key[:2] == ("mosaic", 0)
    }
    tiles = store.shrink_stored_tiles(spark, odd_tables, str(tmp_path)).collect()
    assert sorted(tile[:3] for tile in tiles) == sorted(
        {(z, y >> z, x >> z) for y, x in source_images for z in (1, 2, 3)}
    )
    assert_images_match_metadata([tile.asDict() for tile in tiles])
    for tile in tiles:
        factor = 2**tile.z
        canvas = np.zeros((256 * factor, 256 * factor, 4), np.uint8)
        source_coords = [
            (y, x)
            for y, x in source_images
            if (y // factor, x // factor) == (tile.tile_y, tile.tile_x)
        ]
        for y, x in source_coords:
            canvas[y % factor * 256 :, x % factor * 256 :][:256, :256] = source_images[
                y, x
            ]
        assert tile.n_sources == len(source_coords)
        assert np.array_equal(
            read_png(tile.png), canvas[factor // 2 :: factor, factor // 2 :: factor]
        )
    expected = {key: tile["png"] for key, tile in current.items()} | {
        ("mosaic", *tile[:3]): tile.png for tile in tiles
    }
    assert _images_by_key(Table(spark, tmp_path / "shrunk_tiles").read()) == expected


@pytest.mark.usefixtures("as_if_large")
def test_snapshots_match_viewport_pixels(spark, odd_tables, usable):
    viewports = {
        viewport["viewport_id"]: viewport
        for viewport in read_rows(odd_tables, "viewports")
    }
    snapshots = serving.render_snapshots(spark, odd_tables).toArrow().to_pylist()
    assert sorted(snapshot["viewport_id"] for snapshot in snapshots) == [
        0,
        1,
        2,
        4,
        5,
        8,
        9,
        10,
        11,
        17,
        21,
    ]
    assert_images_match_metadata(snapshots)
    for snapshot in snapshots:
        viewport = viewports[snapshot["viewport_id"]]
        if viewport["layer"] == "mosaic":
            cy, cx = (
                np.array([90 - viewport["lat"], viewport["lon"] + 180])
                * 120
                / 2 ** viewport["z"]
            )
        else:
            northing = math.asinh(math.tan(math.radians(viewport["lat"]))) / math.pi
            cy, cx = (
                np.array([(1 - northing) / 2, (viewport["lon"] + 180) / 360])
                * 256
                * 2 ** viewport["z"]
            )
        y, x = np.mgrid[: viewport["height"], : viewport["width"]]
        y = y + math.floor(cy - viewport["height"] / 2)
        x = x + math.floor(cx - viewport["width"] / 2)
        expected, n_used = np.zeros((*y.shape, 4)), 0
        for (layer, z, tile_y, tile_x), image in usable.items():
            tile_mask = (
                (y // 256 == tile_y)
                & (x // 256 == tile_x)
                & ((layer, z) == (viewport["layer"], viewport["z"]))
            )
            expected[tile_mask] = image[y[tile_mask] % 256, x[tile_mask] % 256]
            n_used += tile_mask.any()
        assert snapshot["n_tiles_used"] == n_used
        assert np.array_equal(read_png(snapshot["png"]), expected)


def test_upsert_tiles_is_idempotent(spark, odd_tables, tmp_path):
    first_run, second_run = (
        sorted(store.upsert_tiles(spark, odd_tables, str(tmp_path)).collect())
        for _ in range(2)
    )
    assert first_run == second_run
    assert Table(spark, tmp_path / "tiles").last_written().count() == 0
    verdict_counts_df = (
        Table(spark, tmp_path / "rejects").read().groupBy("verdict").count()
    )
    assert dict(verdict_counts_df.collect()) == {
        "no_key": 2,
        "bad_key": 6,
        "bad_layer": 1,
        "no_image": 2,
    }


def test_upserts_into_built_tile_table_can_be_read_back(spark, odd_tables, tmp_path):
    built_images = {
        tile.row_key: tile.png
        for tile in builds.build_cell_tiles(spark, odd_tables, str(tmp_path)).collect()
    }
    writes = [
        (1, "cell", "1/134/179", b"redrawn", datetime.now(UTC)),
        (2, "cell", "1/2/3", b"new", march_timestamp(1)),
    ]
    writes.append((3, "cell", "1/90/180", b"older than the build", march_timestamp(1)))
    source = {
        "tile_writes": f"{write_tables(tmp_path / 'in', tile_writes=writes)}/tile_writes.parquet"
    }
    outcome_counts_df = (
        store.upsert_tiles(spark, source, str(tmp_path)).groupBy("outcome").count()
    )
    assert dict(outcome_counts_df.collect()) == {
        "kept": len(built_images) - 1,
        "updated": 1,
        "inserted": 1,
    }

    for y, x, png in ((134, 179, b"redrawn"), (90, 180, built_images["1/90/180"])):
        (tile,) = store.get_tile(
            spark, {"stored_tiles": f"{tmp_path}/tiles"}, layer="cell", z=1, y=y, x=x
        ).collect()
        assert tile.png == png


def test_replace_creates_missing_table_from_writes(spark, odd_tables):
    replaced_df = store.replace_tile_table(
        spark, {"tile_writes": f"{odd_tables}/tile_writes.parquet"}
    )
    assert_matches_sql_definition(
        replaced_df.toArrow(), "replace_tile_table", odd_tables
    )


def test_joining_keys_to_deduplicated_images_restores_current_tiles(
    spark, odd_tables, current, tmp_path
):
    store.dedupe_tile_images(spark, odd_tables, str(tmp_path))
    joined_df = (
        Table(spark, tmp_path / "keys")
        .read()
        .join(Table(spark, tmp_path / "images").read(), "sha256")
    )
    assert _images_by_key(joined_df) == {
        key: tile["png"] for key, tile in current.items()
    }


def test_export_replaces_previous_and_interrupted_exports(
    spark, odd_tables, empty_tables, current, tmp_path
):
    first_run = sorted(
        store.export_tile_folder(spark, odd_tables, str(tmp_path)).collect()
    )
    (site_dir,) = tmp_path.glob("site/files-*")
    assert (site_dir / "mosaic/0/-1/-3.png").read_bytes() == current[
        "mosaic", 0, -1, -3
    ]["png"]
    (site_dir / "mercator/9/186/.draft-of-a-lost-task").write_bytes(b"half")
    assert (
        sorted(store.export_tile_folder(spark, odd_tables, str(tmp_path)).collect())
        == first_run
    )
    assert store.export_tile_folder(spark, empty_tables, str(tmp_path)).count() == 0


def test_cache_warm_set_is_written_with_images(spark, odd_tables, current, tmp_path):
    warm_keys = [
        _tile_key(row)
        for row in traffic.cache_warm_set(spark, odd_tables, str(tmp_path)).collect()
    ]
    assert _images_by_key(Table(spark, tmp_path / "warm_tiles").read()) == {
        key: current[key]["png"] for key in warm_keys
    }
