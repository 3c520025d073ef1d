import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hypsomap.formats import png
from tests.support.images import (
    pixel_count_and_checksum,
    read_png,
    assemble_png,
    write_png,
)

IMAGES = arrays(np.uint8, st.tuples(st.integers(1, 9), st.integers(1, 9), st.just(4)))
VALID_PNG = write_png(np.full((3, 2, 4), 255))

# Deliberately malformed or unsupported images that the decoder must reject.
INVALID_PNGS = {
    "empty": b"",
    "signature only": png.SIGNATURE,
    "cut off": VALID_PNG[:-1],
    "no end": VALID_PNG[:-12],
    "wrong CRC": VALID_PNG[:45] + b"?" + VALID_PNG[46:],
    "no alpha": assemble_png(1, 1, zlib.compress(bytes(4)), colour_type=2),
    "interlaced": assemble_png(1, 1, zlib.compress(bytes(5)), interlace=1),
    "no width": assemble_png(0, 1, zlib.compress(bytes(1))),
    "not deflated": assemble_png(1, 1, b"not deflated"),
    "too few pixels": assemble_png(2**31 - 1, 2**31 - 1, zlib.compress(bytes(5))),
    "too many pixels": assemble_png(1, 1, zlib.compress(bytes(10))),
    "unfinished stream": assemble_png(1, 1, zlib.compress(bytes(5))[:-2]),
    "unknown filter": assemble_png(1, 1, zlib.compress(b"\5" + bytes(4))),
}


def _pack_rgba(channels):
    return (channels.astype(np.uint32) << np.array([24, 16, 8, 0], np.uint32)).sum(
        axis=2, dtype=np.uint32
    )


@settings(deadline=None, database=None)
@given(IMAGES, st.lists(st.integers(0, 4), min_size=1, max_size=5))
def test_decode_reverses_all_scanline_filters(channels, filters):
    assert np.array_equal(
        png.decode(write_png(channels, tuple(filters))), _pack_rgba(channels)
    )


@settings(deadline=None, database=None)
@given(IMAGES)
def test_encode_preserves_all_channels(channels):
    assert np.array_equal(read_png(png.encode(_pack_rgba(channels))), channels)


def test_encode_and_image_stats_cover_all_row_bands():
    channels = np.random.default_rng(0).integers(250, 256, (700, 333, 4))
    assert np.array_equal(read_png(png.encode(_pack_rgba(channels))), channels)
    assert tuple(
        png.compute_image_stats(_pack_rgba(channels)).values()
    ) == pixel_count_and_checksum(channels)


def test_scanline_filters_apply_across_band_boundaries(monkeypatch):
    monkeypatch.setattr(png, "_DECODED_BAND_PIXELS", 10)
    channels = np.random.default_rng(1).integers(0, 256, (23, 5, 4))
    assert np.array_equal(
        png.decode(write_png(channels, (0, 1, 2, 3, 4))), _pack_rgba(channels)
    )


def test_decompression_bomb_is_decoded_with_bounded_memory():
    compressor = zlib.compressobj(1)
    content = assemble_png(
        6000,
        6000,
        b"".join(compressor.compress(bytes(24001)) for _ in range(6000))
        + compressor.flush(),
    )
    tracemalloc.start()
    assert png.decode_square(content, 256) is None
    assert sum(map(len, png.decode_bands(content))) == 6000
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 6000 * 6000 * 4 / 2


@pytest.mark.parametrize("fault", INVALID_PNGS)
def test_decode_rejects_invalid_images(fault):
    with pytest.raises(png.InvalidPngError):
        png.decode(INVALID_PNGS[fault])


def test_java_imageio_reads_rgba_and_indexed_images(spark):
    palette = np.array([0, 0x87CEFAFF, 0x16640DFF], np.uint32)
    indices = np.array([[0, 1, 2], [2, 2, 1]])
    for content in (png.encode(palette[indices]), png.encode_indexed(indices, palette)):
        image = spark._jvm.javax.imageio.ImageIO.read(
            spark._jvm.java.io.ByteArrayInputStream(content)
        )
        argb = [[image.getRGB(x, y) & 0xFFFFFFFF for x in range(3)] for y in range(2)]
        assert argb == [
            [0, 0xFF87CEFA, 0xFF16640D],
            [0xFF16640D, 0xFF16640D, 0xFF87CEFA],
        ]
