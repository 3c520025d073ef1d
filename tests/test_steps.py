"""Tests that compare the array and image outputs of step jobs with their source bytes and the build jobs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hypsomap.definitions import load_sql_definitions
from hypsomap.plans import steps
from tests.support.tables import (
    assert_matches_sql_definition,
    assert_same_rows,
    read_rows,
    run_sql,
)


def test_decodes_every_file_with_valid_size(spark, odd_tables):
    content_by_path = {
        file["path"]: file["content"]
        for file in read_rows(odd_tables, "raster_files")
        if file["length"] == 29282
    }
    decoded = steps.decode_samples(spark, odd_tables).collect()
    assert {
        row.path: np.array(row.samples, ">i2").tobytes() for row in decoded
    } == content_by_path


@pytest.mark.parametrize(
    ("step", "dtype"),
    [(steps.unpack_rasters, np.int32), (steps.narrow_samples, np.int16)],
)
def test_unpacks_every_complete_record_once(spark, odd_tables, step, dtype):
    payloads = {
        record["record_id"]: record["payload"]
        for record in read_rows(odd_tables, "packed_rasters")
    }
    rows = step(spark, odd_tables).collect()
    assert sorted(row.record_id for row in rows) == [1, 2, 3, 4, 5, 6, 7, 10, 12]
    for row in rows:
        assert (
            row.samples
            == np.frombuffer(payloads[row.record_id], ">i4")[1:].astype(dtype).tolist()
        )


def test_rebalance_distributes_all_cells_across_partitions(spark, sample_tables):
    rows = steps.rebalance_rasters(spark, sample_tables, partitions=2).collect()
    catalog = run_sql(
        sample_tables, load_sql_definitions()["raster_catalog"]
    ).to_pylist()
    assert sorted(row.cell for row in rows) == sorted(
        file["cell"] for file in catalog if file["verdict"] == "current"
    )
    assert max(Counter(row.partition for row in rows).values()) < 0.8 * len(rows)


def test_merged_fragments_contain_every_world_pixel_once_in_order(spark, odd_tables):
    tiles = steps.merge_fragments(spark, odd_tables).toArrow().to_pylist()
    assert all(
        tile["points"] == sorted(tile["points"], key=lambda p: (p["py"], p["px"]))
        for tile in tiles
    )
    expected = run_sql(odd_tables, load_sql_definitions()["assign_tiles"]).drop_columns(
        ["gy", "gx"]
    )
    points = [{**tile, **point} for tile in tiles for point in tile["points"]]
    assert_same_rows(pa.Table.from_pylist(points, expected.schema), expected)


@pytest.mark.parametrize(
    ("step", "build", "z"),
    [
        (steps.rasterize_tiles, "resume_tile_build", 0),
        (steps.shrink_tiles, "resume_tile_build", 1),
        (steps.rasterize_cells, "build_cell_tiles", 1),
    ],
)
def test_canvas_checksums_match_built_tiles(spark, odd_tables, step, build, z):
    def checksum(argb):
        return (
            np.arange(1, len(argb) + 1) * (np.array(argb) & 0xFFFFFF) % 1000000007
        ).sum()

    built_tiles = run_sql(odd_tables, load_sql_definitions()[build]).to_pylist()
    expected = [
        (tile["tile_y"], tile["tile_x"], tile["side"], tile["checksum"])
        for tile in built_tiles
        if tile["z"] == z
    ]
    actual = [
        (row.tile_y, row.tile_x, row.side, checksum(row.argb))
        for row in step(spark, odd_tables).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_encode_tiles_matches_build_cell_tiles(spark, odd_tables):
    assert_matches_sql_definition(
        steps.encode_tiles(spark, odd_tables).toArrow(), "build_cell_tiles", odd_tables
    )
