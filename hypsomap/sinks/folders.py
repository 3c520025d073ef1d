"""Exports of plain files, written directly from executor tasks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hypsomap.formats import sequence_file
from hypsomap.formats.samples import pack, decode_raster
from hypsomap.functions.cells import cell_name
from hypsomap.runtime.files import create_whole
from hypsomap.runtime.storage import Folder
from hypsomap.runtime.tasks import map_groups, map_rows
from hypsomap.sinks.table import Table

PACKED_VALUE_CLASS = "hypsomap.PackedRaster"


class Export:
    """An atomically replaced set of files. Each export writes to a new folder, which its index commit points to."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self._root = Folder(spark, path).uri()
        self._index = Table(spark, f"{self._root}/index", key)

    def folder(self) -> str:
        """Return the folder of the latest committed export, or the root path if there is none."""
        return (
            f"{self._root}/{self._index.notes['files']}"
            if self._index.exists
            else self._root
        )

    def index(self) -> DataFrame:
        return self._index.read()

    def new_folder(self) -> str:
        return (
            Folder(self._index.spark, f"{self._root}/files-{uuid.uuid4().hex}")
            .create()
            .uri()
        )

    def commit(self, folder: str, index: DataFrame) -> None:
        """Materialize ``index``, which may write the files as a side effect, then make ``folder`` current."""
        self._index.replace(index, files=folder.rpartition("/")[2])


def write_files(files: DataFrame, path: str) -> str:
    """Write each row's ``content`` to its relative ``path``, which must be unique, and return the export folder."""
    export = Export(files.sparkSession, path)
    root = export.new_folder()

    def write_file(row):
        if ".." in row["path"].split("/"):
            raise ValueError(f"{row['path']} would lie outside the folder")
        with create_whole(f"{root}/{row['path']}") as stream:
            stream.write(row["content"])
        yield row

    export.commit(
        root, map_rows(files.select("path", "content"), write_file, "path string")
    )
    return root


def write_sequence_files(
    rasters: DataFrame,
    path: str,
    degrees: int = 5,
    compress: bool = False,
    value_class: str = PACKED_VALUE_CLASS,
) -> str:
    """Write rasters (one per cell) to one SequenceFile per ``degrees``-wide square, and return the export folder."""
    export = Export(rasters.sparkSession, path)
    root = export.new_folder()

    def write_sequence_file(key, cells):
        records = (
            (cell["cell"], pack(decode_raster(cell)))
            for cell in cells.sort_by("cell").to_pylist()
        )
        with create_whole(f"{root}/{key['square']}.seq") as stream:
            sequence_file.write(stream, records, value_class, compress)
        yield {"path": f"{key['square']}.seq", "n_records": len(cells)}

    square_name = cell_name(
        f"(lat - pmod(lat, {degrees}))", f"(lon - pmod(lon, {degrees}))"
    )
    rasters_with_square = rasters.select(
        "cell", "side", "content", square_name.alias("square")
    )
    export.commit(
        root,
        map_groups(
            rasters_with_square,
            ["square"],
            write_sequence_file,
            "path string, n_records int",
        ),
    )
    return root
