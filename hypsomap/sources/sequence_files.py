"""Read packed rasters from SequenceFiles.

The unit of work is a *split*: a byte range of one file, plus the number of its first record. A split
holds either the file's ``content``, as in a listing table, or a ``uri`` for the task to read from.
"""

import hashlib
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.formats.samples import COUNT_BYTES
from hypsomap.formats.sequence_file import SequenceFileError, SequenceFileReader
from hypsomap.runtime.files import resolve_uri
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import (
    Record,
    map_rows,
    derive_schema,
    repartition_for_compute,
)
from hypsomap.sources.folders import SHARED_DEPTH, list_files
from hypsomap.sources.tables import Source, is_parquet, read_table, get_table_path

SPLIT_BYTES = 128 << 20

_ENTRY_SCHEMA = (
    "path string, modified_at timestamp, start bigint, record_no int, codec_mode string, record_key string,"
    " value_class string, n_values int, n_bytes bigint, problem string"
)
_NULL_RECORD = dict.fromkeys(
    (
        "record_no",
        "codec_mode",
        "record_key",
        "value_class",
        "n_values",
        "n_bytes",
        "payload",
    )
)


def read_splits(
    spark: SparkSession, source: Source, name: str = "sequence_files"
) -> DataFrame:
    """Return the input splits for a listing table, a directory of SequenceFiles or a SequenceFile export."""
    if is_parquet(source, name):
        return get_listing_splits(read_table(spark, source, name))
    return compute_folder_splits(spark, get_table_path(source, name))


def get_listing_splits(files_df: DataFrame) -> DataFrame:
    """Return one split per row of a listing table, since each row is already loaded by a single task."""
    return files_df.selectExpr(
        "path",
        "modified_at",
        "0L AS start",
        "bigint(NULL) AS stop",
        "0L AS first_no",
        "content",
    )


def compute_folder_splits(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    depth: int = SHARED_DEPTH,
) -> DataFrame:
    """Split the files in a directory into byte ranges so that large files can be read in parallel.

    A first pass counts the records in all but the last split of each file. This is used to number records across
    splits and to drop splits that follow a corrupt one, which a sequential reader would never reach.
    """
    ranges_df = (
        list_files(spark, folder, depth=depth)
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes}L)) AS start",
        )
        .selectExpr("*", f"start + {split_bytes} AS stop", "0L AS first_no")
    )

    def count_records(split):
        errors = (
            [entry["problem"] for entry in _read_entries(split)]
            if split["stop"] < split["length"]
            else []
        )
        yield {**split, "n_records": errors.count(None), "is_damaged": any(errors)}

    counts_df = map_rows(
        repartition_for_compute(ranges_df, "path", "start"),
        count_records,
        derive_schema(
            ranges_df,
            without=["length", "first_no"],
            plus="n_records bigint, is_damaged boolean",
        ),
    )
    preceding_window = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    splits_df = counts_df.selectExpr(
        "* EXCEPT (n_records, is_damaged)",
        f"coalesce(sum(n_records) {preceding_window}, 0) AS first_no",
        f"coalesce(max(is_damaged) {preceding_window}, false) AS is_lost",
    )
    return checkpoint(
        repartition_for_compute(
            splits_df.filter("NOT is_lost").drop("is_lost"), "path", "start"
        )
    )


def index_records(splits_df: DataFrame) -> DataFrame:
    """Return one metadata row per record, plus a row with ``problem`` set for each file that cannot be fully read."""
    return map_rows(splits_df, _read_entries, _ENTRY_SCHEMA)


def scan_records(splits_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return the rows of ``index_records`` with each record's ``sha256`` and, optionally, its ``payload``."""

    def scan_split(split):
        for entry in _read_entries(split):
            yield {
                **entry,
                "sha256": (
                    None
                    if entry["problem"]
                    else hashlib.sha256(entry["payload"]).hexdigest()
                ),
            }

    return map_rows(
        splits_df,
        scan_split,
        f"{_ENTRY_SCHEMA}, sha256 string"
        + (", payload binary" if with_payload else ""),
    )


def fetch_rasters(splits_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Read the records selected from the index, skipping splits that contain none of them.

    ``selected_df`` must have at most one record per cell, which bounds the broadcast to the globe's 64,800 cells.
    """
    records_by_split_df = selected_df.groupBy(
        F.expr("sha2(path, 256) AS file_id"), "start"
    ).agg(F.expr("collect_list(struct(record_no, cell, lat, lon, side)) AS wanted"))

    def read_selected_records(split):
        pending = {cell["record_no"]: cell for cell in split["wanted"]}
        for entry in _read_entries(split):
            if entry["record_no"] in pending:
                yield {
                    **entry,
                    **pending.pop(entry["record_no"]),
                    "content": entry["payload"][COUNT_BYTES:],
                }
            if not pending:
                return
        raise OSError(f"{split['path']} has changed since it was indexed")

    return map_rows(
        splits_df.selectExpr("*", "sha2(path, 256) AS file_id").join(
            F.broadcast(records_by_split_df), ["file_id", "start"]
        ),
        read_selected_records,
        "cell string, lat int, lon int, side int, content binary, path string, record_no int",
    )


def _read_entries(split: Record) -> Iterator[Record]:
    split_metadata = {name: split[name] for name in ("path", "modified_at", "start")}
    with _open_split(split) as stream:
        size = stream.seek(0, io.SEEK_END)
        stream.seek(0)
        try:
            reader = SequenceFileReader(stream, size)
            for record_no, (key, payload) in enumerate(
                reader.records(split["start"], split["stop"]), split["first_no"]
            ):
                count_prefix = payload[:COUNT_BYTES]
                yield {
                    **split_metadata,
                    "record_no": record_no,
                    "codec_mode": reader.mode,
                    "record_key": key,
                    "value_class": reader.value_class,
                    "n_values": (
                        int.from_bytes(count_prefix, "big", signed=True)
                        if len(count_prefix) == COUNT_BYTES
                        else None
                    ),
                    "n_bytes": len(payload),
                    "payload": payload,
                    "problem": None,
                }
        except SequenceFileError as error:
            yield {**split_metadata, **_NULL_RECORD, "problem": str(error)}


def _open_split(split: Record) -> io.BufferedIOBase:
    if "content" in split:
        return io.BytesIO(split["content"])
    filesystem, path = resolve_uri(split["uri"])
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)
