"""Reader and writer for version 6 Hadoop SequenceFiles with Text keys and opaque values.

Hadoop's own reader rejects a file whose value class is not on the classpath, and raster exports reference
classes that no longer exist. This module treats values as raw bytes, so the class is not needed.
"""

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

MAGIC = b"SEQ\x06"
TEXT_CLASS = "org.apache.hadoop.io.Text"
ZLIB_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"

_SYNC_ESCAPE = b"\xff\xff\xff\xff"
_SYNC_BYTES = 16
_SEARCH_BYTES = 1 << 20


class SequenceFileError(ValueError):
    """Unrecoverable read error. The message is a reason code, such as ``cut_off`` or ``unknown_codec``."""


class _Cursor:
    """Bounds-checked reader for Hadoop primitive types over a stream of known size."""

    def __init__(self, stream: BinaryIO, size: int, overrun_reason: str):
        self.stream = stream
        self.size = size
        self.overrun = overrun_reason

    @classmethod
    def inside(cls, content: bytes) -> "_Cursor":
        return cls(io.BytesIO(content), len(content), "damaged")

    def take(self, n_bytes: int) -> bytes:
        if n_bytes < 0:
            raise SequenceFileError("damaged")
        if self.stream.tell() + n_bytes > self.size:
            raise SequenceFileError(self.overrun)
        return self.stream.read(n_bytes)

    def signed(self, n_bytes: int = 4) -> int:
        return int.from_bytes(self.take(n_bytes), "big", signed=True)

    def length(self) -> int:
        """Read a variable-length integer (VInt), rejecting negative values."""
        first_byte = self.signed(1)
        if first_byte >= 0:
            return first_byte
        if not -120 <= first_byte < -112:
            raise SequenceFileError("damaged")
        return int.from_bytes(self.take(-112 - first_byte), "big")

    def text(self) -> str:
        return self.take(self.length()).decode(errors="replace")


class SequenceFileReader:
    """Parses the header on construction and reads the records of any byte range on demand."""

    def __init__(self, stream: BinaryIO, size: int):
        self._cursor = cursor = _Cursor(stream, size, "cut_off")
        if stream.read(len(MAGIC)) != MAGIC:
            raise SequenceFileError("not_a_sequence_file")
        key_class = cursor.text()
        self.value_class = cursor.text()
        if key_class != TEXT_CLASS:
            raise SequenceFileError("unknown_key_class")
        is_compressed, is_block_compressed = cursor.take(2)
        if is_compressed and cursor.text() != ZLIB_CODEC:
            raise SequenceFileError("unknown_codec")
        for _metadata in range(2 * cursor.signed()):
            cursor.text()
        self._sync = cursor.take(_SYNC_BYTES)
        self._body = stream.tell()
        self.mode = (
            "block" if is_block_compressed else "record" if is_compressed else "none"
        )

    def records(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[str, bytes]]:
        """Yield key-value pairs from the first sync marker at or after ``start`` to the first at or after ``stop``.

        Adjacent splits therefore partition a file's records without gaps or overlaps.
        """
        cursor, stream = self._cursor, self._cursor.stream
        stop = cursor.size if stop is None else stop
        stream.seek(
            self._find_sync(max(start, self._body), stop) if start else self._body
        )
        while (position := stream.tell()) < cursor.size:
            record_length = cursor.signed()
            if record_length != -1:
                yield self._record(record_length)
            elif cursor.take(_SYNC_BYTES) != self._sync:
                raise SequenceFileError("damaged")
            elif position >= stop:
                return
            elif self.mode == "block" and stream.tell() < cursor.size:
                yield from self._block()

    def _record(self, record_length: int) -> tuple[str, bytes]:
        key_length = self._cursor.signed()
        if self.mode == "block" or key_length > record_length:
            raise SequenceFileError("damaged")
        key = self._cursor.take(key_length)
        value = self._cursor.take(record_length - key_length)
        return _Cursor.inside(key).text(), (
            _inflate(value) if self.mode == "record" else value
        )

    def _block(self) -> list[tuple[str, bytes]]:
        cursor = self._cursor
        n_records = cursor.length()
        key_lengths, keys, value_lengths, values = (
            _Cursor.inside(_inflate(cursor.take(cursor.length()))) for _ in range(4)
        )
        return [
            (
                _Cursor.inside(keys.take(key_lengths.length())).text(),
                values.take(value_lengths.length()),
            )
            for _ in range(n_records)
        ]

    def _find_sync(self, start: int, stop: int) -> int:
        stream = self._cursor.stream
        marker = _SYNC_ESCAPE + self._sync
        for offset in range(start, min(stop, self._cursor.size), _SEARCH_BYTES):
            stream.seek(offset)
            match_index = stream.read(_SEARCH_BYTES + len(marker)).find(marker)
            if match_index >= 0:
                return offset + match_index
        return self._cursor.size


def write(
    stream: BinaryIO,
    records: Iterable[tuple[str, bytes]],
    value_class: str,
    compress: bool,
) -> None:
    """Write records separated by sync markers, so that the file is splittable at any record boundary."""
    sync = uuid.uuid4().bytes
    codec = _encode_text(ZLIB_CODEC) if compress else b""
    stream.write(
        MAGIC
        + _encode_text(TEXT_CLASS)
        + _encode_text(value_class)
        + bytes([compress, 0])
        + codec
        + bytes(4)
        + sync
    )
    for index, (key_text, value) in enumerate(records):
        key = _encode_text(key_text)
        value = zlib.compress(value, 1) if compress else value
        separator = _SYNC_ESCAPE + sync if index else b""
        stream.write(
            separator
            + struct.pack(">ii", len(key) + len(value), len(key))
            + key
            + value
        )


def _encode_text(value: str) -> bytes:
    encoded = value.encode()
    if len(encoded) < 128:
        return bytes([len(encoded)]) + encoded
    n_length_bytes = (len(encoded).bit_length() + 7) // 8
    return (
        struct.pack("b", -112 - n_length_bytes)
        + len(encoded).to_bytes(n_length_bytes, "big")
        + encoded
    )


def _inflate(data: bytes) -> bytes:
    try:
        return zlib.decompress(data)
    except zlib.error as error:
        raise SequenceFileError("damaged") from error
