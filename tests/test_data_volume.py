"""Tests that limit shuffle count, shuffle size and storage size for terrain and image data."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from hypsomap.grid import MOSAIC_LEVELS, TILE_KEY, Grid
from hypsomap.operators.patches import Patch, paste, extract_world_patch
from hypsomap.operators.requests import lookup_tiles
from hypsomap.plans import incremental
from hypsomap.plans._outputs import publish_responses
from hypsomap.runtime.broadcasts import BROADCAST_SETTING
from hypsomap.sinks.table import Output
from hypsomap.sinks.tiles import TileTable
from tests.support.odd_tables import make_height_file_row, make_terrain
from tests.support.tables import march_timestamp, write_tables


def _count_image_shuffles(df) -> int:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(r"\) Exchange\nInput .*\bpng#", plan))


def _make_tiles(spark, condition: str, png_prefix: str):
    """Build a tile grid 200 columns wide, centred on column 0, with placeholder text as image data."""
    key_exprs = (
        "'mosaic' AS layer",
        "0 AS z",
        "int(id div 200) AS tile_y",
        "int(id % 200 - 100) AS tile_x",
    )
    return (
        spark.range(2000)
        .filter(condition)
        .selectExpr("id", *key_exprs, f"binary(concat('{png_prefix}', id)) AS png")
    )


@pytest.mark.parametrize("z", MOSAIC_LEVELS)
def test_upsampled_raster_shuffle_size_stays_near_source_size(z):
    content = (
        np.random.default_rng(1).integers(0, 2000, (121, 121)).astype(">i2").tobytes()
    )
    patch = extract_world_patch(
        {"lat": 3, "lon": 7, "side": 121, "content": content}, Grid(1201)
    )
    assert sum(
        len(piece["data"]) for piece in patch.thin(1 << z).tile_pieces(z, 256)
    ) < 1.3 * len(content)


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (9, 1), (40, 33)])
@pytest.mark.parametrize("most_repeats", [1, 2, 12])
def test_patch_serialization_round_trips_any_altitudes(shape, most_repeats):
    rng = np.random.default_rng(2)
    values = rng.choice(
        [-32768, 32767, -1, 0, *rng.integers(-32768, 32768, 9)], shape
    ).astype(np.int16)
    for axis, length in enumerate(shape):
        values = values.repeat(rng.integers(1, most_repeats + 1, length), axis)
    pieces = pa.Table.from_pylist([Patch(0, 0, values).record()])
    np.testing.assert_array_equal(paste(pieces, np.ones_like(values), np.int16), values)


def test_map_maintenance_shuffles_images_only_to_patch_and_serve(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {BROADCAST_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df_class = type(spark.range(0))
    shuffle_counts = {"tiles": [], "responses": []}
    checkpointed_columns = set()
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def spy_write(writer, path, **options):
        shuffle_counts.get(Path(path).parents[1].name, []).append(
            _count_image_shuffles(writer._df)
        )
        original_write(writer, path, **options)

    def spy_checkpoint(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    files = [
        make_height_file_row("N00E000.hgt", -5, make_terrain(0, 0)),
        make_height_file_row("N00E001.hgt", 5, make_terrain(0, 1)),
    ]
    viewports = [(1, march_timestamp(9), 3, "mosaic", 0.5, 1.0, 0, 2000, 1000, False)]
    data_dir = write_tables(tmp_path / "in", raster_files=files, viewports=viewports)
    assert (
        _count_image_shuffles(
            incremental.maintain_full_resolution_map(
                spark, data_dir, str(tmp_path / "map")
            )
        )
        == 0
    )
    assert shuffle_counts == {"tiles": [0, 0, 1], "responses": [1]}
    assert "png" not in checkpointed_columns


@pytest.mark.parametrize("limit", ["-1", "90000"])
def test_lookup_shuffles_images_once_regardless_of_key_count(
    spark, configure, monkeypatch, limit
):
    configure({BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    df_class = type(spark.range(0))
    checkpoint_shuffles = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoint_shuffles.append(_count_image_shuffles(df))
        or original_checkpoint(df),
    )
    requests_df = _make_tiles(spark, "id % 2 = 0", "").drop("png")
    tiles_df = _make_tiles(spark, "id % 3 > 0", "tile").drop("id")
    responses_df = lookup_tiles(requests_df, tiles_df, b"none", "id")
    assert sum(checkpoint_shuffles) + _count_image_shuffles(responses_df) == 1
    expected = [(n, b"tile%d" % n if n % 3 else b"none") for n in range(0, 2000, 2)]
    assert sorted((row.id, row.body) for row in responses_df.collect()) == expected


def test_read_after_large_upsert_does_not_shuffle_images(spark, tmp_path, configure):
    configure(
        {BROADCAST_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    table = TileTable(spark, str(tmp_path)).replace(_make_tiles(spark, "true", "old"))
    tiles_df = (
        table.upsert(_make_tiles(spark, "id % 3 = 0", "new"))
        .read()
        .select("id", *TILE_KEY, "png")
    )
    assert _count_image_shuffles(tiles_df) == 0
    expected = [(n, (b"old%d" if n % 3 else b"new%d") % n) for n in range(2000)]
    assert sorted((row.id, row.png) for row in tiles_df.collect()) == expected


def test_response_images_are_deduplicated_despite_parquet_dictionary_fallback(
    spark, tmp_path
):
    # The bodies are random bytes. The first ones are unique, which makes Parquet disable dictionary encoding.
    rng = np.random.default_rng(3)
    bodies = pa.table(
        {"body": [rng.bytes(70_000) for _ in range(60)], "n": [1] * 30 + [8] * 30}
    )
    responses_df = (
        spark.createDataFrame(bodies)
        .coalesce(1)
        .selectExpr("body", "explode(sequence(1, n)) AS request_id")
    )
    assert publish_responses(Output(spark, str(tmp_path)), responses_df).count() == 270
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 2 * 60 * 70_000
    )
