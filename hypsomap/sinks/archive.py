"""Indexed archives of concatenated tiles, so that a static host can serve each tile with one range request."""

import itertools
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.grid import TILE_KEY
from hypsomap.operators.skew import with_running_totals
from hypsomap.runtime.files import create_whole, resolve_uri
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import map_groups, map_partitions, derive_schema
from hypsomap.sinks.folders import Export

_SORT_COLUMNS = ["layer", "row_key"]


class TileArchive:
    """Numbered files of images sorted by layer and row key, with an index committed through an ``Export``."""

    def __init__(self, spark: SparkSession, path: str):
        self._export = Export(spark, path, _SORT_COLUMNS)

    def replace(self, tiles: DataFrame, file_bytes: int) -> "TileArchive":
        """Overwrite the archive with ``tiles``, which must have one row per key with its ``row_key`` and ``png``.

        Tiles share a file when their cumulative start offsets fall in the same ``file_bytes`` range. The assignment
        is computed from tile sizes alone, and bounds how much data a task holds in memory.
        """
        sizes = checkpoint(
            tiles.selectExpr(
                *TILE_KEY, "row_key", "bigint(octet_length(png)) AS n_bytes"
            )
        )
        file_boundaries = with_running_totals(
            sizes, _SORT_COLUMNS, {"end": "n_bytes"}
        ).selectExpr(
            "* EXCEPT (end)",
            f"int(end div {file_bytes} > (end - n_bytes) div {file_bytes}) AS is_last",
        )
        file_assignments = with_running_totals(
            file_boundaries, _SORT_COLUMNS, {"n_closed": "is_last"}
        ).selectExpr(*TILE_KEY, "n_bytes", "n_closed - is_last AS file_no")
        assigned_tiles = tiles.join(file_assignments, list(TILE_KEY))
        folder = self._export.new_folder()

        def write_archive_file(key, file_tiles):
            offset = 0
            with create_whole(
                f"{folder}/{_format_file_name(key['file_no'])}"
            ) as stream:
                for tile in file_tiles.sort_by(
                    [(name, "ascending") for name in _SORT_COLUMNS]
                ).to_pylist():
                    stream.write(tile["png"])
                    yield {**tile, "byte_offset": offset}
                    offset += tile["n_bytes"]

        entries = checkpoint(
            map_groups(
                assigned_tiles,
                ["file_no"],
                write_archive_file,
                derive_schema(assigned_tiles, ["png"], "byte_offset bigint"),
            )
        )
        self._export.commit(folder, entries.repartitionByRange(*_SORT_COLUMNS))
        return self

    def index(self) -> DataFrame:
        """Return each tile key with its ``row_key``, ``file_no``, ``byte_offset`` and ``n_bytes``."""
        return self._export.index()

    def fetch(self, layer: str, z: int, y: int, x: int) -> DataFrame:
        """Return the matching tile, if any. The index is sorted by key, so statistics let the scan skip most of it."""
        return self.read(
            self.index().filter(
                (F.col("layer") == layer) & (F.col("row_key") == f"{z}/{y}/{x}")
            )
        )

    def read(self, entries: DataFrame) -> DataFrame:
        """Add the ``png`` column to index entries. Consecutive entries for the same file reuse one file handle."""
        folder = self._export.folder()

        def read_images(rows):
            for file_no, file_entries in itertools.groupby(rows, itemgetter("file_no")):
                file_system, path = resolve_uri(
                    f"{folder}/{_format_file_name(file_no)}"
                )
                with file_system.open_input_file(path) as stream:
                    for entry in file_entries:
                        yield {
                            **entry,
                            "png": stream.read_at(
                                entry["n_bytes"], entry["byte_offset"]
                            ),
                        }

        return map_partitions(
            entries, read_images, derive_schema(entries, plus="png binary")
        )


def _format_file_name(file_no: int) -> str:
    return f"{file_no:010d}.tiles"
