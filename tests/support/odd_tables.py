"""Small input tables covering edge cases. All rows, including the corrupt ones, are synthetic."""

import functools
import math
import random
import zlib

import numpy as np

from tests.support.containers import build_sequence_file, payload
from tests.support.images import assemble_png, write_png
from tests.support.tables import march_timestamp

INITIAL_VIEW_TILE = ("mercator", 9, 186, 254)
PROXY = 7


def make_terrain(lat: int, lon: int, side: int = 121) -> np.ndarray:
    """Generate one cell of a continuous terrain with sea, both land altitude bands and implausible altitudes."""
    y, x = np.meshgrid(
        89 - lat + np.linspace(0, 1, side),
        180 + lon + np.linspace(0, 1, side),
        indexing="ij",
    )
    return np.rint(
        2500
        + 4700 * np.sin(5 * y) * np.cos(4 * x)
        + 1100 * np.sin(31 * x) * np.sin(23 * y + x)
    ).astype(int)


def make_height_file_row(path: str, day: int, samples: np.ndarray | bytes) -> tuple:
    content = samples if isinstance(samples, bytes) else samples.astype(">i2").tobytes()
    return path, march_timestamp(day), len(content), content


@functools.cache
def odd_rows() -> dict[str, list[tuple]]:
    return {
        "raster_files": _raster_file_rows(),
        "packed_rasters": _packed_raster_rows(),
        "sequence_files": _sequence_file_rows(),
        "stored_tiles": _stored_tile_rows(),
        "tile_writes": _tile_write_rows(),
        "tile_requests": _tile_request_rows(),
        "viewports": _viewport_rows(),
        "palettes": [
            (5, "ramp", 3000, 0x102030),
            (1, "ramp", -40000, 0x0000FF),
            (2, "ramp", 3000, 0xFFFFFF),
            (3, "ramp", 7, -0x7F0100),
            (4, "ramp", 2_000_000_000, 0x00FF00),
            (6, "één kleur", 100, 0xABCDEF),
        ],
    }


def _make_defective_terrain(lat: int, lon: int) -> np.ndarray:
    samples = make_terrain(lat, lon)
    samples[40:47, 115:] = samples[:3, 60:64] = samples[77, 33] = -32768
    samples[0, 0] = samples[119, 50] = 32767
    samples[20, 119] -= 3000
    samples[120, 5:9] += 11
    return samples


def _raster_file_rows() -> list[tuple]:
    sea = np.zeros((121, 121))
    content = make_terrain(5, 5).astype(">i2").tobytes()
    bad_names = ("N90E000", "N00E180", "X10Y020", "N4", "N０1E001", "N01E001\n")
    return [
        make_height_file_row("a/N00E000.hgt", -20, make_terrain(0, 0)),
        make_height_file_row("d.v2/s00w000.hgt.zip", 2, _make_defective_terrain(0, 0)),
        make_height_file_row("a/N00W001.hgt", -20, _make_defective_terrain(0, -1)),
        make_height_file_row("again/N00W001.hgt", 3, _make_defective_terrain(0, -1)),
        make_height_file_row("cut off/N00W001.hgt", 9, content[:500]),
        make_height_file_row("z/S01E000", -5, make_terrain(-1, 0) + 3),
        make_height_file_row("é/S01E000", -5, make_terrain(-1, 0)),
        make_height_file_row("a/S01W001.hgt", 1, _make_defective_terrain(-1, -1)),
        make_height_file_row("a/N01E000.hgt", -3, sea - 32768),
        make_height_file_row("a/N44W001.hgt", -9, make_terrain(44, -1)),
        make_height_file_row("copy/N45W001.hgt", -10, make_terrain(44, -1)),
        make_height_file_row("a/S90W180.hgt", -2, make_terrain(-90, -180)),
        make_height_file_row("a/N89E179.hgt", 4, make_terrain(89, 179)),
        make_height_file_row("a/N89W180.hgt", 4, make_terrain(89, -180)),
        make_height_file_row("a/S17E179.hgt", -1, sea),
        make_height_file_row("a/S17W180.hgt", 5, sea),
        make_height_file_row("a/N10E010.hgt", 1, b""),
        make_height_file_row("b/N10E010.hgt", 1, content + b"\0"),
        make_height_file_row("N20E020.hgt/notes.txt", 1, b"no raster"),
        *(make_height_file_row(f"bad/{name}", 8, content) for name in bad_names),
    ]


def _packed_raster_rows() -> list[tuple]:
    overflow_samples = make_terrain(0, 0)
    overflow_samples[1, :6] = [32768, 40000, 65536, -32769, 2**31 - 1, -(2**31)]
    overflow_samples[4, 4] = 65536 + 5000
    current_row = (7, "export/n00e000.bin", payload(overflow_samples))
    return [
        current_row,
        (1, "N00E000", payload(make_terrain(3, 3))),
        (2, "N00W001.hgt", payload(_make_defective_terrain(0, -1))),
        (3, "S01E000", payload(make_terrain(-1, 0) + 1)),
        (4, "N89E179", payload(make_terrain(89, 179))),
        (5, "S90W180", payload(make_terrain(-90, -180))),
        (6, "N01E001", payload(make_terrain(1, 1))),
        (8, "N00E000", payload(make_terrain(0, 0), count=-14641)),
        (9, "N00E000", None),
        (9, "N00E000", None),
        (10, None, payload(make_terrain(0, 0))),
        (11, "N00E000", b"\0\0"),
        (12, "N99E000", payload(make_terrain(0, 0))),
        (13, "N02E002", payload(make_terrain(2, 2))[:-4]),
        current_row,
    ]


def _sequence_file_rows() -> list[tuple]:
    def make_records(*cells: tuple[str, int]) -> list[tuple[str, bytes]]:
        return [(name, payload(make_terrain(0, 0) + offset)) for name, offset in cells]

    valid_records = make_records(("N10E010", 1), ("N11E010", 2), ("N12E010", 3))
    invalid_records = [
        ("N13E010", b"\1"),
        ("nowhere", payload(make_terrain(0, 0))),
        ("N00E000", payload(np.arange(3), count=-5)),
    ]
    return [
        make_height_file_row(
            "a/plain.seq",
            1,
            build_sequence_file(
                make_records(("N00E000", 4), ("long/" * 40 + "n01e000.hgt", 5))
                + invalid_records
            ),
        ),
        make_height_file_row(
            "b/record.seq",
            2,
            build_sequence_file(
                make_records(("N00E000", 6), ("N00E000", 65536)), "record"
            ),
        ),
        make_height_file_row(
            "a/block.seq",
            2,
            build_sequence_file(
                make_records(("N00E000", 7), ("S05W005", 8), ("S06W005", -70000)),
                "block",
            ),
        ),
        make_height_file_row(
            "c/cut-plain.seq", 3, build_sequence_file(valid_records)[:-9]
        ),
        make_height_file_row(
            "c/cut-block.seq", 4, build_sequence_file(valid_records[::-1], "block")[:-9]
        ),
        make_height_file_row(
            "c/codec.seq",
            9,
            build_sequence_file(valid_records, "record", codec="example.OtherCodec"),
        ),
        make_height_file_row("c/no-records.seq", 9, build_sequence_file([])),
        make_height_file_row("c/export.log", 9, b"finished\n"),
        make_height_file_row("c/marker", 9, b""),
    ]


def make_image(seed: int, side: int = 256) -> np.ndarray:
    """Generate an image of random colour blocks, some of them transparent or semi-transparent."""
    blocks = np.random.default_rng(seed).integers(
        0, 256, (side // 13 + 1, side // 7 + 1, 4)
    )
    blocks[:, :, 3] = np.array([0, 128, 255, 255])[blocks[:, :, 3] % 4]
    return blocks.repeat(13, axis=0).repeat(7, axis=1)[:side, :side]


def _stored_tile_rows() -> list[tuple]:
    valid_png = write_png(make_image(1))
    bad_crc_png = valid_png[:-20] + bytes([valid_png[-20] ^ 1]) + valid_png[-19:]
    tiles = [
        (INITIAL_VIEW_TILE, -9, write_png(make_image(2))),
        (INITIAL_VIEW_TILE, -2, write_png(make_image(3))),
        (INITIAL_VIEW_TILE, -2, write_png(make_image(4), (1, 2))),
        (INITIAL_VIEW_TILE, -5, valid_png),
        (("mercator", 9, 186, 255), -8, valid_png),
        (("mercator", 9, 186, 255), -7, valid_png[:200]),
        (
            ("mercator", 9, 185, 254),
            -7,
            write_png(make_image(5), (2,) * 60 + (0, 1, 3, 4)),
        ),
        (("mercator", 7, 46, 63), -7, valid_png),
        (("mercator", 2, 1, 1), -7, write_png(make_image(6))),
        (("mercator", 12, 1, 1), -7, b""),
        (("mosaic", 0, 41, 84), -7, write_png(make_image(7))),
        (("mosaic", 0, 42, 84), 2, write_png(make_image(8))),
        (("mosaic", 0, 42, 83), -30, valid_png),
        (("mosaic", 0, 41, 83), -7, bad_crc_png),
        (("mosaic", 0, 40, 84), -7, write_png(make_image(9, 100))),
        (("mosaic", 0, -1, -3), -7, write_png(make_image(10))),
        (("mosaic", 0, 9, 9), -7, write_png(make_image(1) * 0)),
        (
            ("mosaic", 2, 10, 21),
            -7,
            assemble_png(2, 1, zlib.compress(bytes(7)), colour_type=2),
        ),
        (("mosaic", 3, 0, 0), -7, assemble_png(2, 2, b"not deflated")),
        (("cell", 1, 134, 179), -9, b"\xff\xd8\xff\xd9"),
        (("cell", 1, 90, 180), -9, valid_png),
        (("Mosaic", 0, 41, 84), -9, valid_png),
    ]
    return [
        (row_id, *key, 256, png, march_timestamp(day))
        for row_id, (key, day, png) in enumerate(tiles, 1)
    ]


def _tile_write_rows() -> list[tuple]:
    visually_identical_image = np.where(
        make_image(7)[:, :, 3:] == 0, [9, 9, 9, 0], make_image(7)
    )
    valid_png = write_png(make_image(1))
    writes = [
        ("mercator", "9/186/254", write_png(make_image(11)), march_timestamp(3)),
        ("mercator", "09/+186/0254", write_png(make_image(12)), march_timestamp(3)),
        ("mercator", "9/186/254", valid_png, march_timestamp(2)),
        ("mercator", "9/186/255", valid_png, march_timestamp(-7)),
        ("mercator", "7/46/63", valid_png, march_timestamp(-8)),
        (
            "mosaic",
            "0/41/84",
            write_png(visually_identical_image, (2,)),
            march_timestamp(1, hours=5),
        ),
        ("mosaic", "0/40/84", valid_png, march_timestamp(20)),
        ("mosaic", "-1/-0/999999999", b"damaged", march_timestamp(2)),
        ("cell", "1/134/178", valid_png, march_timestamp(2, minutes=1)),
        ("cell", "1/134/179", None, march_timestamp(5)),
        ("cell", "1/134/179", b"", march_timestamp(5)),
        ("Cell", "1/134/179", valid_png, march_timestamp(5)),
        *(
            ("cell", key, valid_png, march_timestamp(5))
            for key in (
                None,
                "",
                "1/2",
                "1/2/3/",
                " 1/2/3",
                "1/2/3\n",
                "1/2/1234567890",
            )
        ),
        ("nowhere", "1/2e0/3", None, march_timestamp(5)),
    ]
    rows = [(write_id, *write) for write_id, write in enumerate(writes, 1)]
    return rows + [rows[0], rows[1], rows[-1]]


def _tile_request_rows() -> list[tuple]:
    rng = random.Random(1)
    initial_view_url = ("mercator", "9", "186", "254")
    urls = [
        *[initial_view_url] * 8,
        ("mercator", "+9", "0186", "254"),
        *(
            ("mercator", "9", str(y), str(x))
            for y in (184, 186, 300)
            for x in (253, 255)
        ),
        ("mercator", "8", "93", "127"),
        ("mercator", "0", "0", "0"),
        ("mercator", "9", "-1", "254"),
        ("mercator", "999999999", "1", "1"),
        *(("mosaic", str(z), "41", "84") for z in (-1, 0, 1, 4)),
        ("mosaic", "0", "43", "87"),
        ("Mosaic", "0", "41", "84"),
        ("cell", "9", "046", "179"),
        ("cell", "1", "46", "178"),
        ("cell", "1", "90", "180"),
        ("cell", "1", "0", "0"),
        ("cell", "1", "-999999999", "0"),
        *(
            ("cell", "1", y, "179")
            for y in (None, "", " 46", "46.0", "1e1", "４６", "46\n", "4/6", "9" * 30)
        ),
        ("cell", None, "46", "179"),
    ]
    requests = [
        (
            march_timestamp(
                rng.choice((1, 1, 2, 3, 23)), minutes=10 * rng.randrange(40)
            ),
            visitor_id,
            *rng.choice(urls),
        )
        for visitor_id in (PROXY, PROXY, 1, 2, None)
        for _ in range(120)
    ]
    requests += [
        (
            march_timestamp(5, minutes=30 * step, microseconds=step // 3),
            3,
            *urls[3 * step],
        )
        for step in range(9)
    ]
    requests += [
        (march_timestamp(6, seconds=7 * step), 4, "mosaic", "0", "20", str(step % 70))
        for step in range(130)
    ]
    requests += [
        (march_timestamp(day, microseconds=offset), 5, *initial_view_url)
        for day in (-10, -2, 1, 2, 3)
        for offset in (-1, 0)
    ]
    requests += [
        (march_timestamp(24), 6, *initial_view_url),
        (march_timestamp(10), 6, "mercator", "2", "1", "1"),
    ]
    rng.shuffle(requests)
    rows = [
        (request_id, *request, rng.choice((None, -1, 0, *range(5, 900, 37))))
        for request_id, request in enumerate(requests)
    ]
    return rows + rng.sample(rows, 60)


def _viewport_rows() -> list[tuple]:
    viewports = [
        *[("mercator", 44.0, -1.0, 9, 1024, 600, True)] * 3,
        ("mercator", 44.0, -1.0, 9, 1024, 600, None),
        ("mercator", 85.0, 180.0, 2, 901, 333, True),
        ("mercator", 0.0, 0.0, 0, 8192, 1, True),
        ("mercator", 85.01, 0.0, 3, 100, 100, True),
        ("mercator", 10.0, 10.0, 10, 100, 100, False),
        *(("mosaic", 0.123, -0.456, z, 333, 217, True) for z in range(5)),
        ("mosaic", 0.5, 0.5, 1, 7, 3, False),
        ("mosaic", 0.6458, 0.9625, 0, 1, 1, False),
        ("mosaic", 1.5, 0.5, 0, 20, 20, False),
        ("mosaic", 0.0, 0.0, 3, 8192, 8192, False),
        ("mosaic", 90.0, -180.0, 0, 1400, 512, True),
        ("mosaic", -90.0, -180.0, 0, 512, 512, False),
        ("mosaic", 89.999, 179.999, 2, 100, 100, False),
        ("mosaic", -1e-20, -1e-20, 0, 256, 256, False),
        ("mosaic", 30.0, 30.0, 0, 640, 480, True),
        *(
            ("mosaic", lat, 0.5, 0, 100, 100, True)
            for lat in (None, math.nan, math.inf, -1e300)
        ),
        *(
            ("mosaic", 0.5, lon, 0, 100, 100, True)
            for lon in (None, math.nan, -math.inf, 180.5)
        ),
        *(
            ("mosaic", 0.25, 0.25, 0, width, 100, True)
            for width in (None, 0, -5, 8193, 2**31 - 1)
        ),
        ("mosaic", 0.25, 0.25, None, 100, 100, True),
        ("mosaic", 0.25, 0.25, 56, 100, 100, True),
        ("cell", 44.5, -0.5, 1, 100, 100, True),
        (None, 44.25, -0.75, 1, 100, 100, True),
    ]
    rows = [
        (viewport_id, march_timestamp(2), None, *viewport)
        for viewport_id, viewport in enumerate(viewports)
    ]
    return rows + rows[::5]
