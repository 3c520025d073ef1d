"""PNG encoding and decoding for NumPy arrays.

An image is a two-dimensional ``uint32`` array whose values are ``rgb * 256 + alpha``.
"""

import struct
import sys
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
OPAQUE = 255
CHECKSUM_MODULUS = 1_000_000_007

_HEADER = struct.Struct(">IIBBBBB")
_INDEXED, _RGBA = 3, 6
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
_BAND_PIXELS = 1 << 16
_DECODED_BAND_PIXELS = 1 << 21


class InvalidPngError(ValueError):
    """Raised when the bytes are not a complete, non-interlaced 8-bit RGBA PNG."""


def opaque_mask(image: np.ndarray) -> np.ndarray:
    return image.astype(np.uint8) == OPAQUE


def compute_image_stats(
    image: np.ndarray, top: int = 0, left: int = 0, width: int | None = None
) -> dict:
    """Return the opaque pixel count and a position-weighted colour checksum, both independent of the encoding.

    Given an offset and a ``width``, return this image's contribution to the statistics of a larger image.
    """
    n_pixels = checksum = 0
    columns = np.arange(left + 1, left + image.shape[1] + 1, dtype=np.uint64)
    for band in _split_bands(image):
        opaque = opaque_mask(band)
        terms = (
            np.arange(top, top + len(band), dtype=np.uint64)[:, None]
            * (width or len(columns))
            + columns
        )
        terms *= (band >> 8) * opaque
        terms -= terms // CHECKSUM_MODULUS * CHECKSUM_MODULUS
        n_pixels += int(np.count_nonzero(opaque))
        checksum += int(terms.sum())
        top += len(band)
    return {"n_pixels": n_pixels, "checksum": checksum}


def encode(image: np.ndarray) -> bytes:
    """Encode an RGBA PNG with the Up filter and the fastest compression level, which suit smooth terrain."""
    compressor = zlib.compressobj(1)
    compressed_parts = []
    previous_row = np.zeros(image.shape[1] * 4, np.uint8)
    for band in _split_bands(image):
        channels = band.astype(">u4", order="C").view(np.uint8)
        scanlines = np.empty((len(band), len(previous_row) + 1), np.uint8)
        scanlines[:, 0] = _UP
        scanlines[0, 1:] = channels[0] - previous_row
        np.subtract(channels[1:], channels[:-1], out=scanlines[1:, 1:])
        compressed_parts.append(compressor.compress(scanlines))
        previous_row = channels[-1]
    return _assemble_png(
        image.shape, _RGBA, (b"IDAT", b"".join(compressed_parts) + compressor.flush())
    )


def encode_indexed(indices: np.ndarray, palette: np.ndarray) -> bytes:
    """Encode ``palette[indices]`` as an indexed-colour PNG with one byte per pixel."""
    entries = palette.astype(">u4").view(np.uint8).reshape(-1, 4)
    scanlines = np.pad(
        indices.astype(np.uint8), ((0, 0), (1, 0)), constant_values=_NONE
    )
    return _assemble_png(
        indices.shape,
        _INDEXED,
        (b"PLTE", entries[:, :3].tobytes()),
        (b"tRNS", entries[:, 3].tobytes()),
        (b"IDAT", zlib.compress(scanlines.tobytes())),
    )


def read_shape(content: bytes) -> tuple[int, int]:
    """Return the height and width declared in an 8-bit RGBA PNG header, or raise ``InvalidPngError``."""
    chunk_type, header = next(_iter_chunks(content))
    if chunk_type != b"IHDR" or len(header) != _HEADER.size:
        raise InvalidPngError("no header")
    width, height, *pixel_format = _HEADER.unpack(header)
    if not width or not height or pixel_format != [8, _RGBA, 0, 0, 0]:
        raise InvalidPngError("unsupported pixel format")
    return height, width


def decode_bands(content: bytes) -> Iterator[np.ndarray]:
    """Decode an image in bands of rows, since a small file can decompress to a huge image.

    The image is only known to be valid once the iterator is exhausted without raising.
    """
    height, width = read_shape(content)
    rows_per_band = max(1, _DECODED_BAND_PIXELS // width)
    scanline_bytes = 4 * width + 1
    band_sizes = (
        min(rows_per_band, height - top) * scanline_bytes
        for top in range(0, height, rows_per_band)
    )
    previous_scanline = None
    for data in _inflate(
        b"".join(
            body for chunk_type, body in _iter_chunks(content) if chunk_type == b"IDAT"
        ),
        band_sizes,
    ):
        scanlines = np.frombuffer(
            (previous_scanline or bytes(scanline_bytes)) + data, np.uint8
        ).reshape(-1, scanline_bytes)
        filters = scanlines[:, 0]
        residuals = scanlines[:, 1:].reshape(-1, width, 4)
        if filters.max() > _PAETH:
            raise InvalidPngError("unknown line filter")
        channels = (
            _unfilter_by_lines if filters.max() < _AVERAGE else _unfilter_by_diagonals
        )(filters, residuals)
        previous_scanline = bytes([_NONE]) + channels[-1].tobytes()
        yield channels[1:].view(">u4")[:, :, 0].astype(np.uint32)


def decode(content: bytes) -> np.ndarray:
    """Decode a full 8-bit RGBA image that is known to fit in memory, or raise ``InvalidPngError``."""
    return np.concatenate(list(decode_bands(content)))


def decode_square(content: bytes, side: int) -> np.ndarray | None:
    """Return the image if it is valid and ``side`` x ``side`` pixels, else None. Other sizes are never decoded."""
    try:
        return decode(content) if read_shape(content) == (side, side) else None
    except InvalidPngError:
        return None


def _split_bands(image: np.ndarray) -> Iterator[np.ndarray]:
    rows_per_band = max(1, _BAND_PIXELS // image.shape[1])
    return (
        image[top : top + rows_per_band] for top in range(0, len(image), rows_per_band)
    )


def _assemble_png(
    shape: tuple[int, int], colour_type: int, *chunks: tuple[bytes, bytes]
) -> bytes:
    header = _HEADER.pack(shape[1], shape[0], 8, colour_type, 0, 0, 0)
    parts = [SIGNATURE]
    for chunk_type, body in ((b"IHDR", header), *chunks, (b"IEND", b"")):
        parts += [
            len(body).to_bytes(4, "big"),
            chunk_type,
            body,
            zlib.crc32(body, zlib.crc32(chunk_type)).to_bytes(4, "big"),
        ]
    return b"".join(parts)


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    if not content.startswith(SIGNATURE):
        raise InvalidPngError("no signature")
    start, chunk_type = len(SIGNATURE), None
    while chunk_type != b"IEND":
        end = start + 8 + int.from_bytes(content[start : start + 4], "big")
        if content[end : end + 4] != zlib.crc32(content[start + 4 : end]).to_bytes(
            4, "big"
        ):
            raise InvalidPngError("cut off or wrong CRC")
        chunk_type = content[start + 4 : start + 8]
        yield chunk_type, content[start + 8 : end]
        start = end + 4


def _inflate(data: bytes, sizes: Iterable[int]) -> Iterator[bytes]:
    """Decompress ``data`` into blocks of the given sizes, which must add up to its exact decompressed length."""
    decompressor = zlib.decompressobj()
    try:
        for size in sizes:
            block, data = (
                decompressor.decompress(data, min(size, sys.maxsize)),
                decompressor.unconsumed_tail,
            )
            if len(block) < size:
                raise InvalidPngError("too little pixel data")
            yield block
        if decompressor.decompress(data, 1) or not decompressor.eof:
            raise InvalidPngError("pixel data does not end with the image")
    except zlib.error as error:
        raise InvalidPngError("pixel data does not decompress") from error


def _unfilter_by_lines(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    channels = residuals.copy()
    channels[filters == _SUB] = residuals[filters == _SUB].cumsum(
        axis=1, dtype=np.uint8
    )
    scanlines = list(channels.reshape(len(channels), -1))
    for previous_index in np.flatnonzero(filters[1:] == _UP).tolist():
        scanlines[previous_index + 1] += scanlines[previous_index]
    return channels


def _unfilter_by_diagonals(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Unfilter one anti-diagonal at a time, vectorised since a pixel depends only on those left of and above it."""
    height, width, _ = residuals.shape
    padded = np.pad(residuals.astype(np.int16), ((1, 0), (1, 0), (0, 0)))
    pixels = padded.reshape(-1, 4)
    for diagonal in range(height + width - 1):
        first_row, last_row = max(0, diagonal - width + 1), min(height - 1, diagonal)
        upper_left, above, left, current = (
            pixels[
                diagonal
                + offset
                + first_row * width : diagonal
                + offset
                + last_row * width
                + 1 : width
            ]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(above - upper_left)
        dist_above = abs(left - upper_left)
        dist_upper_left = abs(left + above - 2 * upper_left)
        paeth = np.where(dist_above <= dist_upper_left, above, upper_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_above, dist_upper_left), left, paeth
        )
        current += np.choose(
            filters[first_row : last_row + 1, None],
            (0, left, above, (left + above) >> 1, paeth),
        )
        current &= 255
    return padded[1:, 1:].astype(np.uint8)
