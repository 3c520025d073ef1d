"""Distributed listing and reading of directory trees as DataFrames.

Spark's built-in file source skips empty files and names that start with ``.`` or ``_``. Ingestion must be able
to process or report those too, so this module only skips temporary files left by this library's failed tasks.
"""

import fnmatch

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hypsomap.runtime.files import TEMP_PREFIX, resolve_uri
from hypsomap.runtime.tasks import map_rows, derive_schema, repartition_for_compute
from hypsomap.sinks.folders import Export

FILE_LISTING_SCHEMA = "path string, modified_at timestamp, length bigint, uri string"

# Directories up to this depth are redistributed across tasks; deeper ones are listed by the task that found them.
SHARED_DEPTH = 2


def list_files(
    spark: SparkSession, folder: str, glob: str = "*", depth: int = SHARED_DEPTH
) -> DataFrame:
    """List the relative ``path``, ``modified_at``, ``length`` and ``uri`` of each file in a directory or export."""
    root = Export(spark, folder).folder()
    schema = f"{FILE_LISTING_SCHEMA}, is_folder boolean"

    def list_children(entry):
        if not entry["is_folder"]:
            yield entry
            return
        filesystem, path = resolve_uri(f"{root}/{entry['path']}".rstrip("/"))
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            is_folder = info.type == fs.FileType.Directory
            if is_folder or (
                fnmatch.fnmatchcase(info.base_name, glob)
                and not info.base_name.startswith(TEMP_PREFIX)
            ):
                relative_path = f"{entry['path']}/{info.base_name}".lstrip("/")
                yield {
                    "path": relative_path,
                    "modified_at": (
                        None if is_folder else info.mtime_ns // 1_000_000 * 1000
                    ),
                    "length": info.size,
                    "uri": f"{root}/{relative_path}",
                    "is_folder": is_folder,
                }

    def list_recursively(entry):
        for child in list_children(entry):
            yield from list_recursively(child) if child["is_folder"] else (child,)

    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder"
    )
    for _ in range(depth):
        entries_df = repartition_for_compute(
            map_rows(entries_df, list_children, schema), "path"
        )
    return map_rows(entries_df, list_recursively, schema).drop("is_folder")


def load_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``uri`` with its ``content``. A listing without ``uri`` is returned unchanged."""

    def read_file(row):
        filesystem, path = resolve_uri(row["uri"])
        with filesystem.open_input_file(path) as stream:
            yield {**row, "content": stream.read()}

    if "uri" not in files_df.columns:
        return files_df
    return map_rows(
        repartition_for_compute(files_df, "uri"),
        read_file,
        derive_schema(files_df, without=["uri"], plus="content binary"),
    )


def scan_files(
    spark: SparkSession, folder: str, glob: str = "*", depth: int = SHARED_DEPTH
) -> DataFrame:
    """Read the relative ``path``, ``modified_at``, ``length`` and ``content`` of each file under ``folder``."""
    return load_files(list_files(spark, folder, glob, depth))
