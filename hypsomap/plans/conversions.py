"""Jobs that convert rasters between height files, packed records, SequenceFiles and pixel rows."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypsomap.formats.samples import decode_raster
from hypsomap.functions.colours import band_indices
from hypsomap.functions.columns import union_with_source
from hypsomap.grid import VOID, Grid
from hypsomap.operators.comparisons import merge_sources
from hypsomap.operators.deliveries import validate_records, ingest_sequence_files
from hypsomap.operators.pixels import (
    assign_tiles,
    classify_elevation,
    colorize,
    get_world_pixels,
)
from hypsomap.plans._inputs import read_file_delivery, read_packed_delivery, terrain
from hypsomap.runtime.session import run_concurrently
from hypsomap.runtime.storage import checkpoint
from hypsomap.runtime.tasks import map_rows, derive_schema
from hypsomap.sinks.folders import PACKED_VALUE_CLASS, write_files, write_sequence_files
from hypsomap.sinks.table import Output
from hypsomap.sources.sequence_files import (
    compute_folder_splits,
    read_splits,
    scan_records,
)
from hypsomap.sources.tables import Source


def scan_sequence_rasters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Unpack SequenceFiles into the ``records`` table, without needing their JVM value class.

    Unreadable, truncated or corrupt files are listed in ``rejects``; their complete records are kept.
    To avoid parsing files twice, ``records`` also contains a row with the ``problem`` of each such file.
    """
    out = Output(spark, output)
    validated = validate_records(scan_records(read_splits(spark, source)), "record_key")
    records = out.publish("records", validated.drop("start", "lat", "lon"))
    out.set_aside(
        records.filter("problem IS NOT NULL").selectExpr("path", "problem AS reason")
    )
    return records.filter("problem IS NULL").selectExpr(
        "path",
        "record_no",
        "codec_mode",
        "record_key",
        "n_values",
        "n_bytes",
        "sha256",
        "reason IS NULL AS is_valid",
    )


def pack_rasters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    degrees: int = 5,
    compress: bool = False,
    value_class: str = PACKED_VALUE_CLASS,
) -> DataFrame:
    """Compact the current height files into a few SequenceFiles under ``packed``, and read the records back.

    ``value_class`` is the class that JVM readers will use to deserialise the values.
    """
    path = Output(spark, output).folder("packed")
    folder = write_sequence_files(
        terrain(spark, source), path, degrees, compress, value_class
    )
    return _read_exported_records(spark, folder).selectExpr(
        "cell", "n_values", "n_bytes", "sha256"
    )


def merge_terrain_sources(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    degrees: int = 5,
    compress: bool = False,
    value_class: str = "heights.PackedGrid",
) -> DataFrame:
    """Merge height files, packed records and SequenceFiles into one terrain dataset, exported as ``merged``.

    Each cell uses its highest-resolution source, with voids filled from the others. Returns the records
    read back from the export.
    """
    out = Output(spark, output)
    deliveries = run_concurrently(
        spark,
        lambda: read_file_delivery(spark, source),
        lambda: read_packed_delivery(spark, source),
        lambda: ingest_sequence_files(read_splits(spark, source)),
    )
    by_source = dict(
        zip(("raster_files", "packed_rasters", "sequence_files"), deliveries)
    )
    merged = checkpoint(
        merge_sources({name: delivery.rasters for name, delivery in by_source.items()})
    )
    folder, _ = run_concurrently(
        spark,
        lambda: write_sequence_files(
            merged, out.folder("merged"), degrees, compress, value_class
        ),
        lambda: out.set_aside(
            union_with_source(
                {name: delivery.rejects for name, delivery in by_source.items()}
            )
        ),
    )
    # Safe to broadcast: there is one row per cell, so the size is bounded by the global cell count.
    return (
        _read_exported_records(spark, folder)
        .join(F.broadcast(merged.drop("content")), "cell")
        .selectExpr(
            "cell",
            "source",
            "side",
            "n_sources",
            "n_patched",
            "n_void",
            "value_class",
            "sha256",
        )
    )


def narrow_packed_rasters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export each cell's packed raster as a 16-bit height file in ``heights``, and report overflow counts."""

    def downcast_to_int16(record):
        samples = decode_raster(record)
        narrowed = samples.astype(">i2")
        overflowed = samples != narrowed
        yield {
            **record,
            "content": narrowed.tobytes(),
            "n_wrapped": np.count_nonzero(overflowed),
            "n_recoloured": np.count_nonzero(
                band_indices(samples[overflowed]) != band_indices(narrowed[overflowed])
            ),
            "sha256": hashlib.sha256(narrowed).hexdigest(),
        }

    delivery = read_packed_delivery(spark, source)
    out = Output(spark, output)
    records = delivery.rasters.selectExpr(
        "cell", "record_id", "concat(cell, '.hgt') AS file_name", "side", "content"
    )
    files = checkpoint(
        map_rows(
            records,
            downcast_to_int16,
            derive_schema(
                records, plus="n_wrapped bigint, n_recoloured bigint, sha256 string"
            ),
        )
    )
    run_concurrently(
        spark,
        lambda: write_files(
            files.selectExpr("file_name AS path", "content"), out.folder("heights")
        ),
        lambda: out.set_aside(delivery.rejects),
    )
    return files.drop("content")


def export_pixel_table(
    spark: SparkSession, source: Source, output: str | None = None, *, side: int = 121
) -> DataFrame:
    """Write one row per world pixel to ``pixels``, with its tile position, band and colour, for use in SQL."""
    pixels = assign_tiles(
        colorize(
            classify_elevation(get_world_pixels(terrain(spark, source), Grid(side)))
        )
    )
    rows = pixels.selectExpr(
        "gy",
        "gx",
        "cell",
        f"nullif(altitude, {VOID}) AS altitude",
        "band",
        "argb",
        "tile_y",
        "tile_x",
        "py",
        "px",
    )
    return Output(spark, output).publish("pixels", rows)


def _read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    records = scan_records(
        compute_folder_splits(spark, folder, depth=0), with_payload=False
    )
    return records.withColumnRenamed("record_key", "cell")
