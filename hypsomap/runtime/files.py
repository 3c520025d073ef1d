"""File access from executor tasks, where the session's Hadoop client is unavailable."""

import contextlib
import functools
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

TEMP_PREFIX = ".draft-"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    uri_match = _URI_PATTERN.fullmatch(uri)
    if uri_match is None:
        raise ValueError(f"not a qualified path: {uri}")
    file_system, root = _get_file_system(
        uri_match["scheme"], uri_match["authority"] or ""
    )
    return file_system, root + uri_match["path"]


@functools.cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/")


@contextlib.contextmanager
def create_whole(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a hidden temporary file and renaming it on completion.

    A task that fails midway leaves no partial file at the final path, and its retry rewrites the file.
    """
    file_system, path = resolve_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/{TEMP_PREFIX}{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
