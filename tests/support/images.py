"""Independent reference PNG codec for tests. Images are RGBA arrays of shape (height, width, 4)."""

import struct
import zlib

import numpy as np


def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def assemble_png(
    width: int, height: int, data: bytes, colour_type: int = 6, interlace: int = 0
) -> bytes:
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, interlace)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"Title\0test"),
        (b"IDAT", data[:7]),
        (b"IDAT", data[7:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encode_chunk(*chunk) for chunk in chunks)


def write_png(image: np.ndarray, filters: tuple[int, ...] = (0,)) -> bytes:
    """Encode an image as a PNG, cycling through the given scanline filter types."""
    height, width, _ = image.shape
    padded = np.pad(image.astype(int), ((1, 0), (1, 0), (0, 0)))
    scanlines = []
    for y in range(height):
        filter_type = filters[y % len(filters)]
        predicted = _predict_scanline(
            filter_type, padded[y + 1, :-1], padded[y, 1:], padded[y, :-1]
        )
        scanlines.append(
            bytes([filter_type])
            + (padded[y + 1, 1:] - predicted).astype(np.uint8).tobytes()
        )
    return assemble_png(width, height, zlib.compress(b"".join(scanlines)))


def read_png(content: bytes) -> np.ndarray:
    """Decode an RGBA or indexed PNG. Raise ``ValueError`` if it is malformed or unsupported."""
    chunks, offset = {}, 8
    while b"IEND" not in chunks:
        length = int.from_bytes(content[offset : offset + 4])
        chunk_type = content[offset + 4 : offset + 8]
        data = content[offset + 8 : offset + 8 + length]
        if content[:8] != b"\x89PNG\r\n\x1a\n" or content[
            offset : offset + 12 + length
        ] != encode_chunk(chunk_type, data):
            raise ValueError("not a whole PNG")
        chunks[chunk_type] = chunks.get(chunk_type, b"") + data
        offset += 12 + length
    width, height, bit_depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or interlace or colour_type not in (3, 6):
        raise ValueError("another pixel format")
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    padded = np.pad(
        scanlines[:, 1:].reshape(height, width, -1).astype(int),
        ((1, 0), (1, 0), (0, 0)),
    )
    for y, filter_type in enumerate(scanlines[:, 0], 1):
        if filter_type == 1:
            padded[y] = padded[y].cumsum(axis=0) % 256
        elif filter_type == 2:
            padded[y] = (padded[y] + padded[y - 1]) % 256
        elif filter_type:
            for x in range(1, width + 1):
                padded[y, x] += _predict_scanline(
                    filter_type,
                    padded[y, x - 1],
                    padded[y - 1, x],
                    padded[y - 1, x - 1],
                )
                padded[y, x] %= 256
    if colour_type == 6:
        return padded[1:, 1:]
    palette = np.column_stack(
        [np.reshape(list(chunks[b"PLTE"]), (-1, 3)), list(chunks[b"tRNS"])]
    )
    return palette[padded[1:, 1:, 0]]


def try_read_png(content: bytes) -> np.ndarray | None:
    try:
        return read_png(content)
    except (ValueError, zlib.error):
        return None


def pack_rgb(image: np.ndarray) -> np.ndarray:
    return image[:, :, :3] @ [65536, 256, 1]


def pixel_count_and_checksum(image: np.ndarray) -> tuple[int, int]:
    """Return the number of opaque pixels and their checksum."""
    opaque_indices = np.flatnonzero(image[:, :, 3] == 255)
    return len(opaque_indices), int(
        (
            (opaque_indices + 1) * pack_rgb(image).ravel()[opaque_indices] % 1000000007
        ).sum()
    )


def standard_colour(altitude: int) -> int:
    if not 0 < altitude <= 8000:
        return 0x87CEFA if altitude <= 0 else 0xFF4862
    start, end, offset = (
        ("16640d", "f6f6a2", altitude)
        if altitude <= 4000
        else ("f6f6a2", "826628", altitude - 4000)
    )
    channel_pairs = zip(bytes.fromhex(start), bytes.fromhex(end))
    return int.from_bytes(
        bytes(
            (a * (4000 - offset) + b * offset + 2000) // 4000 for a, b in channel_pairs
        )
    )


def _predict_scanline(
    filter_type: int, left: np.ndarray, above: np.ndarray, upper_left: np.ndarray
) -> np.ndarray:
    if filter_type < 4:
        return (0, left, above, (left + above) // 2)[filter_type]
    candidates = np.stack([left, above, upper_left])
    return np.choose(
        abs(left + above - upper_left - candidates).argmin(axis=0), candidates
    )
