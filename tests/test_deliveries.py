"""Tests for ingesting rasters from directories, overwriting exports and merging multiple sources."""

import hashlib

import numpy as np
import pytest
from pyspark.errors import PySparkException

from hypsomap.grid import VOID
from hypsomap.plans import altitudes, conversions, overlays, quality, steps
from hypsomap.sinks.table import Table
from hypsomap.sources.tables import TRUST_LENGTH_SETTING, MissingInput
from hypsomap.streaming.tiles import stream_cell_tiles, stream_pyramid_refresh
from hypsomap.terrain.graphs import min_weight_edges
from tests.support.containers import build_sequence_file, payload
from tests.support.odd_tables import make_height_file_row, make_terrain
from tests.support.tables import march_timestamp, write_tables


def test_directory_source_includes_hidden_paths_and_empty_files(spark, tmp_path):
    raster = make_terrain(2, 2).astype(">i2").tobytes()
    files = {
        "_incoming/N02E002.hgt": raster,
        ".old/N03E003.hgt": raster,
        "_SUCCESS": b"",
        "N04E004.hgt": b"",
    }
    for name, content in (files | {".draft-of-a-lost-task": b"half"}).items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    source = {"raster_files": str(tmp_path / "in")}
    expected_verdicts = dict(zip(files, ("current", "current", "bad_name", "bad_size")))
    assert (
        dict(quality.raster_catalog(spark, source).select("path", "verdict").collect())
        == expected_verdicts
    )

    rendered_df = stream_cell_tiles(spark, source, str(tmp_path / "out")).selectExpr(
        "path", "'current'"
    )
    rejected_df = (
        Table(spark, tmp_path / "out/rejected_files").read().select("path", "reason")
    )
    assert dict(rendered_df.union(rejected_df).collect()) == expected_verdicts


def test_length_mismatch_raises_unless_trust_length_is_disabled(
    spark, tmp_path, configure
):
    data_dir = write_tables(
        tmp_path,
        raster_files=[
            ("N01E001.hgt", march_timestamp(1), 2 * 121 * 121, b"far too short")
        ],
    )
    with pytest.raises(PySparkException, match="not as long as listed"):
        altitudes.cell_altitude_stats(spark, data_dir).collect()
    configure({TRUST_LENGTH_SETTING: "false"})
    assert quality.raster_catalog(spark, data_dir).first().verdict == "bad_size"


def test_export_overwrites_previous_and_is_readable_as_packed_rasters(
    spark, odd_tables, tmp_path
):
    files = [
        make_height_file_row(f"N00E00{lon}.hgt", 1, make_terrain(0, lon))
        for lon in range(3)
    ]
    data_dir = write_tables(tmp_path / "in", raster_files=files)
    conversions.pack_rasters(spark, odd_tables, str(tmp_path))
    assert (
        conversions.pack_rasters(
            spark, data_dir, str(tmp_path), degrees=2, value_class="my.Grid"
        ).count()
        == 3
    )
    assert b"my.Grid" in next(tmp_path.glob("packed/*/N00E002.seq")).read_bytes()[:100]

    source = {
        "raster_files": f"{data_dir}/raster_files.parquet",
        "packed_rasters": str(tmp_path / "packed"),
    }
    assert [
        row.verdict for row in quality.reconcile_sources(spark, source).collect()
    ] == ["equal"] * 3
    assert steps.unpack_rasters(spark, source).count() == 3
    with pytest.raises(MissingInput, match="only as a table"):
        stream_pyramid_refresh(spark, source)


def test_merge_fills_voids_in_highest_resolution_source_in_priority_order(
    spark, tmp_path
):
    file_samples = np.full((121, 121), 1)
    high_res_samples = np.full((1201, 1201), 65536 + 2)
    sequence_samples = np.full((121, 121), 3)
    file_samples[0, 1:3] = sequence_samples[0, 2] = high_res_samples[0, :30] = VOID
    sequence_file = build_sequence_file(
        [
            ("N00E000", payload(sequence_samples)),
            ("N01E000", payload(sequence_samples)),
            ("N02E000", payload(file_samples)),
        ]
    )
    data_dir = write_tables(
        tmp_path / "in",
        raster_files=[
            make_height_file_row(name, 1, file_samples)
            for name in ("N00E000.hgt", "N01E000.hgt", "nameless")
        ],
        packed_rasters=[(1, "N00E000", payload(high_res_samples))] * 2
        + [(2, "N00E000", None)],
        sequence_files=[
            make_height_file_row("part-0", 1, sequence_file),
            make_height_file_row("_SUCCESS", 1, b""),
        ],
    )
    high_res_samples = np.full((1201, 1201), 2)
    filled_samples = file_samples.copy()
    high_res_samples[0, :30], filled_samples[0, 1] = [1] * 5 + [3] * 10 + [
        VOID
    ] * 10 + [1] * 5, 3
    expected = [
        ("N00E000", "packed_rasters", 1201, 3, 20, 10, high_res_samples),
        ("N01E000", "raster_files", 121, 2, 1, 1, filled_samples),
        ("N02E000", "sequence_files", 121, 1, 0, 2, file_samples),
    ]
    assert sorted(
        conversions.merge_terrain_sources(spark, data_dir, str(tmp_path)).collect()
    ) == [
        (*row, "heights.PackedGrid", hashlib.sha256(payload(samples)).hexdigest())
        for *row, samples in expected
    ]
    rejects = Table(spark, tmp_path / "rejects").read().collect()
    assert sorted(row.source for row in rejects) == [
        "packed_rasters",
        "raster_files",
        "sequence_files",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_renders_many_palettes_when_distributed(spark, tmp_path):
    stops = [(i, f"plain {i}", 0, i) for i in range(1, 41)]
    data_dir = write_tables(
        tmp_path,
        raster_files=[make_height_file_row("N89W180.hgt", 1, make_terrain(0, 0))],
        palettes=stops,
    )
    checksum_weight = sum(
        256 * row + column + 1 for row in range(120) for column in range(120)
    )
    checksums = (
        overlays.build_palette_tiles(spark, data_dir)
        .select("palette", "checksum")
        .collect()
    )
    assert sorted(checksums) == sorted(
        (name, rgb * checksum_weight) for _, name, _, rgb in stops
    )


def test_min_weight_edges_handles_large_node_ids():
    u, v, weight = np.random.default_rng(0).integers(0, 12, (3, 200))
    small_id_edges = min_weight_edges(u, v, weight)
    large_id_edges = min_weight_edges(u + (1 << 24), v + (1 << 24), weight)
    assert np.array_equal(
        np.subtract(large_id_edges, [[1 << 24], [1 << 24], [0]]), small_id_edges
    )
