"""Unit tests for the row-level operators, using inputs small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from hypsomap.functions import colours
from hypsomap.grid import Grid
from hypsomap.operators import images, pixels, rasters
from hypsomap.operators.deliveries import locate_cells
from hypsomap.operators.requests import lookup_tiles, resolve_requests
from hypsomap.operators.tiling import (
    render_cell_tiles,
    render_mosaic_tiles,
    explode_cells_to_tiles,
    with_row_key,
)
from hypsomap.operators.viewports import build_viewport_requests
from tests.support.images import read_png, pack_rgb, standard_colour

FOUR_CELLS = {
    "N01E000": [0, 100, 200, 1000, 1100, 1200, 2000, 2100, 2200],
    "N01E001": [200, 300, 400, 1200, 1300, 1400, 2200, 2300, 2400],
    "N00E000": [2000, 2100, 2200, 3000, 3100, 3200, 4000, 4100, 4200],
    "N00E001": [2200, 2300, 2400, 3200, 3300, 3400, 4200, 4300, 4400],
}


@pytest.fixture(scope="module")
def four_files(spark):
    files = [
        (name, 3, np.array(samples, ">i2").tobytes())
        for name, samples in FOUR_CELLS.items()
    ]
    return locate_cells(
        spark.createDataFrame(files, "path string, side int, content binary")
    )


def _collect_column(df, column):
    return [row[column] for row in df.collect()]


def _decode_tile_images(tiles_df):
    return {tile.row_key: read_png(tile.png).tolist() for tile in tiles_df.collect()}


@pytest.mark.parametrize(
    ("sample_type", "samples"),
    [("int16", [0, 100, 1, 2, -32768, 0, 7]), ("int32", [100, 65538, -2147483648])],
)
def test_decodes_big_endian_samples_and_drops_trailing_bytes(
    spark, sample_type, samples
):
    content = bytes.fromhex("0000 0064 0001 0002 8000 0000 0007 ff")
    files_df = spark.createDataFrame(
        [("a", content), ("b", b""), ("c", None)], "path string, content binary"
    )
    decoded_df = rasters.decode_samples(
        files_df, sample_type=sample_type, errors="lenient"
    )
    assert _collect_column(decoded_df, "samples") == [samples, [], None]


def test_invalid_raster_size_raises_or_is_dropped(spark):
    files_df = spark.createDataFrame(
        [("good", bytes(8)), ("short", bytes(7))], "path string, content binary"
    )
    assert _collect_column(
        rasters.decode_samples(files_df, sides=[2], errors="drop"), "path"
    ) == ["good"]
    with pytest.raises(PySparkException, match="not the size of a raster: short"):
        rasters.decode_samples(files_df, sides=[2]).collect()
    with pytest.raises(ValueError, match="errors must be one of"):
        rasters.decode_samples(files_df, errors="ignore")


def test_pack_unpack_round_trip(spark):
    samples_df = spark.createDataFrame(
        [("a", [1, -1, 8000]), ("b", []), ("c", None)],
        "path string, samples array<int>",
    )
    packed_df = rasters.pack_rasters(samples_df)
    assert _collect_column(packed_df, "payload") == [
        bytes.fromhex("00000003 00000001 FFFFFFFF 00001F40"),
        bytes(4),
        bytes(4),
    ]
    assert _collect_column(
        rasters.unpack_rasters(packed_df, errors="lenient"), "samples"
    ) == [[1, -1, 8000], [], []]


def test_narrowing_wraps_on_overflow(spark):
    int32_df = spark.createDataFrame(
        [([32767, 32768, 40000, 65536, -32769, 2**31 - 1],)], "samples array<int>"
    )
    assert _collect_column(rasters.narrow_samples(int32_df), "samples") == [
        [32767, -32768, -25536, 0, 32767, -1]
    ]


def test_parses_grid_coordinates_from_cell_names(spark):
    valid_cases = {
        "/d/N44W001.hgt": (134, 179),
        "/d.v2/s09e120.hgt.zip": (81, 300),
        "N00E000": (90, 180),
        "S90W180.hgt": (0, 0),
        "N89E179.hgt": (179, 359),
    }
    invalid_cases = {
        "X10Y020.hgt": (100, 200),
        "N99E999.hgt": (189, 1179),
        "README.txt": (None, None),
        "N4": (None, None),
    }
    paths_df = spark.createDataFrame(
        [(path,) for path in valid_cases | invalid_cases], "path string"
    )
    for errors, expected in (
        ("drop", valid_cases),
        ("lenient", valid_cases | invalid_cases),
    ):
        assert {
            row.path: (row.cell_y, row.cell_x)
            for row in locate_cells(paths_df, errors).collect()
        } == expected
    with pytest.raises(PySparkException, match="not the name of a cell"):
        locate_cells(paths_df).collect()


def test_bands_and_colours_at_boundary_values(spark):
    expected = [
        (-32768, "water", 0x87CEFA, 0x87CEFA),
        (0, "water", 0x87CEFA, 0x87CEFA),
        (1, "low", 0x16640D, 0x16640D),
        (1000, "low", 0x4E8932, 0x4E8932),
        (2000, "low", 0x86AD58, 0x86AD58),
        (4000, "low", 0xF6F6A2, 0xF6F6A2),
        (4001, "high", 0xF6F6A2, 0xF6F6A2),
        (6000, "high", 0xBCAE65, 0xF6F6A2),
        (7999, "high", 0x826628, 0xF6F6A2),
        (8000, "high", 0x826628, 0x826628),
        (8001, "error", 0xFF4862, 0xFF4862),
        (None, None, None, None),
    ]
    df = pixels.classify_elevation(
        spark.createDataFrame([case[:1] for case in expected], "altitude int")
    )
    df = pixels.colorize(
        pixels.colorize(df).withColumnRenamed("argb", "linear"), upper_band="step"
    )
    assert (
        df.selectExpr(
            "altitude", "band", "linear + 16777216", "argb + 16777216"
        ).collect()
        == expected
    )


@pytest.mark.parametrize(
    "stops",
    [
        colours.standard_stops(),
        colours.standard_stops("step"),
        ((-50, 0x0000FF), (7, 0xFF8001)),
        ((3, 0x123456),),
    ],
)
def test_colour_expression_matches_lookup_table_for_all_altitudes(spark, stops):
    raster_df = spark.range(1).selectExpr("sequence(-32768, 32767) AS samples")
    (argb,) = _collect_column(pixels.colorize(raster_df, stops), "argb")
    assert np.array_equal(
        np.add(argb, 1 << 24),
        colours.colourise_altitudes(np.arange(-32768, 32768), stops) >> 8,
    )


def test_four_cells_merge_into_one_north_up_tile(four_files):
    tiles = _decode_tile_images(render_mosaic_tiles(four_files, (0, 1), Grid(3, 4)))
    assert tiles.keys() == {"0/44/90", "1/22/45"}
    expected = np.array(
        [[standard_colour(1000 * py + 100 * px) for px in range(4)] for py in range(4)]
    )
    assert np.array_equal(pack_rgb(np.array(tiles["0/44/90"])), expected)
    assert np.array_equal(
        pack_rgb(np.array(tiles["1/22/45"])), np.pad(expected[1::2, 1::2], (0, 2))
    )


def test_stacked_layout_preserves_shared_cell_edges(four_files):
    samples_df = pixels.explode_pixels(rasters.decode_samples(four_files, sides=[3]))
    tiled_df = pixels.assign_tiles(
        pixels.place_pixels(samples_df, Grid(3, layout="stacked")), 4
    )
    merged_rows = pixels.merge_fragments(
        pixels.build_tile_fragments(tiled_df)
    ).collect()
    assert sorted(
        (row.tile_y, row.tile_x, len(row.points), row.n_cells) for row in merged_rows
    ) == [
        (67, 135, 8, 2),
        (67, 136, 4, 1),
        (68, 135, 16, 4),
        (68, 136, 8, 2),
    ]


@pytest.mark.parametrize(
    ("layout", "method"),
    [("north_up", "nearest"), ("stacked", "nearest"), ("stacked", "crop")],
)
def test_per_pixel_and_rectangle_rendering_produce_same_tiles(
    four_files, layout, method
):
    grid, levels = Grid(3, 4, layout), (0, 1, 2, 3)
    placed_df = pixels.place_pixels(
        pixels.explode_pixels(rasters.decode_samples(four_files, sides=[3])), grid
    )
    fragments_df = pixels.build_tile_fragments(
        pixels.assign_tiles(pixels.expand_levels(placed_df, levels), 4)
    )
    canvases_df = images.rasterize_tiles(pixels.merge_fragments(fragments_df), 4)
    pixel_tiles_df = images.encode_tiles(
        images.downsample_tiles(canvases_df, 4, method), "mosaic"
    )
    rectangle_tiles = _decode_tile_images(
        render_mosaic_tiles(four_files, levels, grid, method=method)
    )
    assert (
        _decode_tile_images(
            pixel_tiles_df
            if method == "crop"
            else pixel_tiles_df.filter("n_pixels > 0")
        )
        == rectangle_tiles
    )
    if method == "nearest":
        assert (
            set(
                _collect_column(
                    with_row_key(explode_cells_to_tiles(four_files, levels, grid)),
                    "row_key",
                )
            )
            == rectangle_tiles.keys()
        )


@pytest.mark.parametrize(
    ("sample_type", "transpose"), [("int16", True), ("int32", False)]
)
def test_array_and_binary_rendering_produce_same_cell_tiles(
    four_files, sample_type, transpose
):
    coloured_df = pixels.colorize(rasters.decode_samples(four_files, [3], sample_type))
    array_tiles_df = images.encode_tiles(
        images.rasterize_cells(coloured_df, transpose), "cell"
    )
    assert _decode_tile_images(array_tiles_df) == _decode_tile_images(
        render_cell_tiles(four_files, sample_type, transpose)
    )


def test_row_key_is_null_when_a_key_column_is_null(spark):
    keys_df = spark.createDataFrame(
        [(1, 134, 179), (1, None, 179)], "z int, tile_y int, tile_x int"
    )
    assert _collect_column(with_row_key(keys_df), "row_key") == ["1/134/179", None]


def test_every_request_gets_one_response(spark):
    expected = {
        "1/46/179": ("1/134/179", 200, b"tile"),
        "9/046/179": ("1/134/179", 200, b"tile"),
        "1/0/0": ("1/180/0", 400, b"sorry"),
        "9/186/254": ("1/-6/254", 400, b"sorry"),
        "1/abc/179": (None, 400, b"sorry"),
    }
    requests_df = spark.createDataFrame(
        [(url, "cell", *url.split("/")) for url in expected],
        ["request_id", "layer", *"zyx"],
    )
    tiles_df = spark.createDataFrame(
        [("cell", 1, 134, 179, b"tile")], ["layer", "z", "tile_y", "tile_x", "png"]
    )
    responses = lookup_tiles(
        resolve_requests(requests_df, y_flip=180, pin_zoom=1), tiles_df, b"sorry"
    ).collect()
    actual = [
        (row.request_id, (row.row_key, row.status, row.body)) for row in responses
    ]
    assert sorted(actual) == sorted(expected.items())


def test_initial_viewport_requests_fifteen_tiles(spark):
    schema = "viewport_id long, layer string, lat double, lon double, z int, width int, height int"
    viewport_df = spark.createDataFrame(
        [(1, "mercator", 44.0, -1.0, 9, 1024, 600)], schema
    )
    expected_urls = [
        f"/image/9/{y}/{x}" for y in range(185, 188) for x in range(252, 257)
    ]
    assert (
        sorted(_collect_column(build_viewport_requests(viewport_df), "url"))
        == expected_urls
    )
