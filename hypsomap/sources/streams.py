"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.runtime.session import get_parallelism
from hypsomap.runtime.storage import Folder, checkpoint_and_aggregate
from hypsomap.sinks.table import Output, Table
from hypsomap.sources.folders import FILE_LISTING_SCHEMA, list_files
from hypsomap.sources.tables import (
    SCHEMAS,
    Source,
    is_parquet,
    get_parquet_path,
    get_table_path,
    with_actual_length,
)

MAX_FILES_PER_BATCH = 1000

_MIN_FILE_BYTES = 256 << 10

# By default, the file source ignores files over a week older than the newest one, which could drop late data.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, source: Source, name: str, out: Output, batches: int
) -> DataFrame:
    """Stream an input with its declared schema: existing data in about ``batches`` micro-batches, then new files.

    Micro-batches consist of whole files, so a single-file table is first split, preserving row order, into
    ``arrivals`` under the job's output. This is repeated if a later run is given a different file. A directory of
    elevation rasters is streamed as the file listing that ``register_new_files`` writes to ``arrivals``.
    """
    path = get_parquet_path(source, name)
    if name == "raster_files" and not is_parquet(source, name):
        register_new_files(source, out)
        return spark.readStream.schema(FILE_LISTING_SCHEMA).parquet(
            out.folder("arrivals/files")
        )
    latest_input = Folder(spark, path)
    if not latest_input.is_folder():
        staging_table = out.table(f"arrivals/{name}")
        if staging_table.notes.get("stamp") != latest_input.stamp():
            staging_table = _write_batch_files(
                spark.read.schema(SCHEMAS[name]).parquet(path),
                staging_table.path,
                batches,
                latest_input.stamp(),
            )
        latest_input = Folder(spark, staging_table.folders()[-1])
        path = f"{staging_table.path}/data/*"
    n_files = latest_input.count_files()
    files_per_batch = (
        min(math.ceil(n_files / batches), MAX_FILES_PER_BATCH)
        if n_files
        else MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return with_actual_length(reader.schema(SCHEMAS[name]).parquet(path))


def register_new_files(source: Source, out: Output) -> None:
    """If ``raster_files`` is a directory, append its new and modified files to the listing that its stream reads."""
    if is_parquet(source, "raster_files"):
        return
    listing_dir = Folder(out.spark, out.folder("arrivals/files")).create()
    registered_df = out.spark.read.schema(FILE_LISTING_SCHEMA).parquet(listing_dir.path)
    files_df = list_files(out.spark, get_table_path(source, "raster_files"))
    new_files_df, metrics = checkpoint_and_aggregate(
        files_df.join(registered_df, ["path", "modified_at", "length"], "left_anti"),
        n_files=F.count("*"),
    )
    if metrics["n_files"] or not listing_dir.names():
        new_files_df.write.mode("append").parquet(listing_dir.path)


def _write_batch_files(
    df: DataFrame, path: str, batches: int, fingerprint: str
) -> Table:
    """Write one file per micro-batch, or up to one per core per micro-batch if there is enough data."""
    n_rows, n_bytes = df.selectExpr(
        "count(*)", "coalesce(max(_metadata.file_size), 1)"
    ).first()
    n_files = batches * min(
        math.ceil(n_bytes / batches / _MIN_FILE_BYTES), get_parallelism(df.sparkSession)
    )
    staging_table = Table(
        df.sparkSession,
        path,
        options={"maxRecordsPerFile": math.ceil(n_rows / n_files)},
    )
    return staging_table.append(df, stamp=fingerprint)
