"""Helpers for building Hadoop SequenceFiles in tests."""

import struct
import zlib

import numpy as np

SYNC_MARKER = bytes(range(16, 32))
ZLIB_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def payload(samples: np.ndarray, count: int | None = None) -> bytes:
    return (
        struct.pack(">i", samples.size if count is None else count)
        + samples.astype(">i4").tobytes()
    )


def build_sequence_file(
    records: list[tuple[str, bytes]],
    mode: str = "none",
    codec: str = ZLIB_CODEC,
    sync_interval: int = 2,
) -> bytes:
    """Serialize records as a SequenceFile, with a sync marker or new block every ``sync_interval`` records."""
    parts = [
        b"SEQ\x06",
        _encode_text("org.apache.hadoop.io.Text"),
        _encode_text("example.LostClass"),
    ]
    parts += (
        [b"\0\0"]
        if mode == "none"
        else [b"\1", bytes([mode == "block"]), _encode_text(codec)]
    )
    parts += [
        struct.pack(">i", 1),
        _encode_text("unit"),
        _encode_text("metre"),
        SYNC_MARKER,
    ]
    for start in range(0, len(records), sync_interval):
        keys, values = zip(
            *(
                (_encode_text(key), value)
                for key, value in records[start : start + sync_interval]
            )
        )
        if start or mode == "block":
            parts += [struct.pack(">i", -1), SYNC_MARKER]
        if mode == "block":
            parts.append(_encode_vint(len(keys)))
            for items in (
                map(_encode_vint, map(len, keys)),
                keys,
                map(_encode_vint, map(len, values)),
                values,
            ):
                compressed = zlib.compress(b"".join(items))
                parts += [_encode_vint(len(compressed)), compressed]
        else:
            for key, value in zip(
                keys, map(zlib.compress, values) if mode == "record" else values
            ):
                parts += [
                    struct.pack(">ii", len(key) + len(value), len(key)),
                    key,
                    value,
                ]
    return b"".join(parts)


def _encode_vint(value: int) -> bytes:
    value_bytes = value.to_bytes(8).lstrip(b"\0")
    return (
        bytes([value]) if value < 128 else bytes([144 - len(value_bytes)]) + value_bytes
    )


def _encode_text(value: str) -> bytes:
    return _encode_vint(len(value.encode())) + value.encode()
