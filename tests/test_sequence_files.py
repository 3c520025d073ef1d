import hashlib
import io

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hypsomap.formats import sequence_file
from hypsomap.plans.builds import build_cell_tiles_from_sequence, build_pyramid
from hypsomap.plans.conversions import (
    narrow_packed_rasters,
    pack_rasters,
    scan_sequence_rasters,
)
from hypsomap.sinks.table import Table
from hypsomap.sources.sequence_files import compute_folder_splits, scan_records
from tests.support.containers import build_sequence_file, payload
from tests.support.images import read_png, pack_rgb, standard_colour
from tests.support.odd_tables import make_terrain
from tests.support.tables import (
    assert_images_match_metadata,
    assert_matches_sql_definition,
    read_rows,
)

COMPRESSION_MODES = st.sampled_from(["none", "record", "block"])
RECORDS = st.lists(
    st.tuples(st.text(max_size=150), st.binary(max_size=200)), max_size=9
)


def _read_records(content, *byte_range):
    records = []
    try:
        records.extend(
            sequence_file.SequenceFileReader(io.BytesIO(content), len(content)).records(
                *byte_range
            )
        )
    except sequence_file.SequenceFileError as error:
        return records, str(error)
    return records, None


@settings(deadline=None, database=None)
@given(RECORDS, COMPRESSION_MODES, st.integers(1, 400))
def test_splits_of_any_size_read_each_record_exactly_once(records, mode, split_size):
    content = build_sequence_file(records, mode)
    assert _read_records(content) == (records, None)
    assert [
        r
        for start in range(0, len(content), split_size)
        for r in _read_records(content, start, start + split_size)[0]
    ] == records


@pytest.mark.parametrize(("mode", "unit"), [("none", 1), ("record", 1), ("block", 2)])
def test_truncated_file_yields_only_complete_records(mode, unit):
    records = [(f"key {i}", bytes([i]) * 20) for i in range(6)]
    end_offsets = {
        count: len(build_sequence_file(records[:count], mode))
        for count in range(unit, 7, unit)
    }
    content = build_sequence_file(records, mode)
    for truncated_size in range(len(content)):
        n_complete = max(
            (count for count, end in end_offsets.items() if end <= truncated_size),
            default=0,
        )
        assert _read_records(content[:truncated_size])[0] == records[:n_complete]


@pytest.mark.parametrize("compress", [False, True])
def test_written_files_are_readable_by_hadoop(spark, tmp_path, compress):
    records = [("N44W001", b"\0\0\0\2ab"), ("é" * 200, b"\0\0\0\0")]
    with open(tmp_path / "part.seq", "wb") as stream:
        sequence_file.write(
            stream, records, "org.apache.hadoop.io.BytesWritable", compress
        )
    assert spark.sparkContext.sequenceFile(str(tmp_path)).collect() == [
        (key, value[4:]) for key, value in records
    ]


@pytest.mark.parametrize("mode", ["NONE", "RECORD", "BLOCK"])
def test_reads_files_written_by_hadoop(spark, tmp_path, mode):
    records = [(f"cell {i}", bytearray([i]) * 9000) for i in range(40)]
    spark.sparkContext.parallelize(records, 1).saveAsNewAPIHadoopFile(
        str(tmp_path / "out"),
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        conf={
            "mapreduce.output.fileoutputformat.compress": str(mode != "NONE").lower(),
            "mapreduce.output.fileoutputformat.compress.type": mode,
        },
    )
    actual, error = _read_records((tmp_path / "out" / "part-r-00000").read_bytes())
    assert ([(key, value[4:]) for key, value in actual], error) == (records, None)


def test_scan_numbers_records_across_splits_and_stops_at_corruption(spark, tmp_path):
    records = [(f"key {i:02d}", bytes(range(i, i + 90))) for i in range(30)]
    (tmp_path / "whole.seq").write_bytes(build_sequence_file(records, "block"))
    # Corrupt one byte in the compressed value of record 17.
    corrupted = bytearray(build_sequence_file(records, "record"))
    corrupted[corrupted.index(b"key 17") + 40] ^= 0xFF
    (tmp_path / "damaged.seq").write_bytes(corrupted)

    splits_df = compute_folder_splits(spark, str(tmp_path), split_bytes=300)
    rows = scan_records(splits_df).collect()
    assert splits_df.count() > 10
    assert {(row.path, row.problem) for row in rows if row.problem} == {
        ("damaged.seq", "damaged")
    }
    for path, count in (("whole.seq", 30), ("damaged.seq", 17)):
        actual = [
            (row.record_no, (row.record_key, row.payload))
            for row in rows
            if row.path == path and not row.problem
        ]
        assert sorted(actual) == list(enumerate(records[:count]))


def test_scan_lists_every_record_and_reports_bad_files(spark, odd_tables, tmp_path):
    rows = {
        (row.path, row.record_no): row
        for row in scan_sequence_rasters(spark, odd_tables, str(tmp_path)).collect()
    }
    counts = {
        "a/plain.seq": 5,
        "b/record.seq": 2,
        "a/block.seq": 3,
        "c/cut-plain.seq": 2,
        "c/cut-block.seq": 2,
    }
    assert rows.keys() == {
        (path, record_no)
        for path, count in counts.items()
        for record_no in range(count)
    }
    digest = hashlib.sha256(payload(make_terrain(0, 0) + 8)).hexdigest()
    assert rows["a/block.seq", 1][2:] == (
        "block",
        "S05W005",
        14641,
        58568,
        digest,
        True,
    )
    uncompressed_rows = [rows["a/plain.seq", record_no] for record_no in range(1, 5)]
    assert [row.n_values for row in uncompressed_rows] == [14641, None, 14641, -5]
    assert [row.is_valid for row in uncompressed_rows] == [True, False, False, False]
    assert dict(Table(spark, tmp_path / "rejects").read().collect()) == {
        "c/cut-plain.seq": "cut_off",
        "c/cut-block.seq": "cut_off",
        "c/codec.seq": "unknown_codec",
        "c/export.log": "not_a_sequence_file",
        "c/marker": "not_a_sequence_file",
    }
    written_df = Table(spark, tmp_path / "records").read()
    assert written_df.filter("sha2(payload, 256) = sha256").count() == len(rows)


def test_cell_tiles_render_current_record_without_downcasting(
    spark, odd_tables, tmp_path
):
    tiles = (
        build_cell_tiles_from_sequence(spark, odd_tables, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    elevation_offsets = {
        "90/180": 65536,
        "91/180": 5,
        "85/175": 8,
        "84/175": -70000,
        "100/190": 1,
        "101/190": 2,
        "102/190": 3,
    }
    assert sorted(tile["row_key"] for tile in tiles) == sorted(
        f"1/{position}" for position in elevation_offsets
    )
    assert_images_match_metadata(tiles)
    for tile in tiles:
        expected = np.vectorize(standard_colour)(
            make_terrain(0, 0) + elevation_offsets[tile["row_key"][2:]]
        )
        assert np.array_equal(pack_rgb(read_png(tile["png"])), expected)
    reasons = {
        row.reason for row in Table(spark, tmp_path / "rejects").read().collect()
    }
    assert reasons == {
        "cut_off",
        "unknown_codec",
        "not_a_sequence_file",
        "bad_name",
        "bad_size",
    }


def test_pack_and_narrow_round_trips_hgt_files(spark, odd_tables, tmp_path):
    pack_rasters(spark, odd_tables, str(tmp_path), compress=True)
    packed_source = {"packed_rasters": str(tmp_path / "packed")}
    narrow_packed_rasters(spark, packed_source, str(tmp_path))
    content_by_path = {
        file["path"]: file["content"] for file in read_rows(odd_tables, "raster_files")
    }
    (heights_dir,) = tmp_path.glob("heights/files-*")
    assert (heights_dir / "N00E000.hgt").read_bytes() == content_by_path[
        "d.v2/s00w000.hgt.zip"
    ]
    assert (heights_dir / "S01E000.hgt").read_bytes() == content_by_path["é/S01E000"]

    mosaic = build_pyramid(spark, packed_source, levels=(0, 1, 2, 3)).toArrow()
    assert_matches_sql_definition(mosaic, "resume_tile_build", odd_tables)
