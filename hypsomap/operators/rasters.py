"""Convert rasters between raw bytes and ``samples`` arrays, in row-major order from the north-west corner."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypsomap.formats.samples import COUNT_BYTES, pack, decode_raster, resample
from hypsomap.grid import RASTER_SIDES, require_choice
from hypsomap.operators.deliveries import (
    declared_count_sql,
    enforce_constraint,
    side_sql,
)
from hypsomap.runtime.session import limit_arrow_batch_size, get_parallelism
from hypsomap.runtime.tasks import map_rows, ship_package

SAMPLE_BYTES = {"int16": 2, "int32": 4}


def decode_samples(
    files: DataFrame,
    sides: Sequence[int] = RASTER_SIDES,
    sample_type: str = "int16",
    errors: str = "raise",
) -> DataFrame:
    """Decode the ``content`` of height files into ``side`` and ``samples``.

    Height files contain 16-bit samples; reading them as ``int32`` combines each pair into one value, as
    legacy tile stores did. An incomplete trailing sample is dropped.
    """
    require_choice("sample_type", sample_type, *SAMPLE_BYTES)
    with_side = files.withColumn(
        "side", F.expr(side_sql("octet_length(content)", 2, sides=sides))
    )
    validated = enforce_constraint(
        with_side,
        "side IS NOT NULL",
        errors,
        "not the size of a raster",
        "side",
        "content",
    )
    return _decode_sample_column(validated, "content", SAMPLE_BYTES[sample_type])


def unpack_rasters(
    packed: DataFrame, sides: Sequence[int] = RASTER_SIDES, errors: str = "raise"
) -> DataFrame:
    """Decode each ``payload``, a length-prefixed array of 32-bit values, into ``side`` and ``samples``."""
    with_side = packed.withColumn(
        "side", F.expr(side_sql("octet_length(payload)", 4, COUNT_BYTES, sides))
    )
    validated = enforce_constraint(
        with_side,
        f"{declared_count_sql()} = side * side",
        errors,
        "not a packed raster",
        "side",
        "payload",
    )
    return _decode_sample_column(validated, "payload", 4, COUNT_BYTES)


def pack_rasters(rasters: DataFrame) -> DataFrame:
    """Encode ``samples`` as a ``payload``, the inverse of ``unpack_rasters``. Null ``samples`` get a count of 0."""
    ship_package(rasters.sparkSession)
    limit_arrow_batch_size(rasters.sparkSession)

    @F.arrow_udf("binary")
    def pack_samples(samples: pa.Array) -> pa.Array:
        arrays = samples.to_numpy(zero_copy_only=False)
        return pa.array(
            [pack(np.empty(0) if array is None else array) for array in arrays],
            pa.binary(),
        )

    return rasters.withColumn("payload", pack_samples("samples")).drop(
        "side", "samples"
    )


def narrow_samples(rasters: DataFrame) -> DataFrame:
    """Cast ``samples`` to 16-bit integers, wrapping around on overflow."""
    return rasters.withColumn(
        "samples",
        F.expr("transform(samples, v -> smallint(pmod(v + 32768L, 65536) - 32768))"),
    )


def resample_rasters(rasters: DataFrame, side: int) -> DataFrame:
    """Decode a delivery's current rasters into ``samples``, resampled to a common ``side``."""

    def decode_and_resample(raster):
        yield {
            **raster,
            "side": side,
            "samples": resample(decode_raster(raster), side).astype(np.int32).ravel(),
        }

    schema = "cell string, lat int, lon int, side int, samples array<int>"
    return map_rows(
        rasters.select("cell", "lat", "lon", "side", "content"),
        decode_and_resample,
        schema,
    )


def rebalance_rasters(
    rasters: DataFrame, partitions: int | None = None, by: str = "cell"
) -> DataFrame:
    """Repartition rasters across the cluster before expensive per-raster work.

    Hash partitioning on a unique column is deterministic across task retries, and avoids the sort of the
    raster content that a round-robin ``repartition`` would need.
    """
    return rasters.repartition(partitions or get_parallelism(rasters.sparkSession), by)


def _decode_sample_column(
    df: DataFrame, column: str, sample_bytes: int, header_bytes: int = 0
) -> DataFrame:
    """Replace a binary ``column`` with its decoded ``samples``, copying the data only once.

    The UDF is marked nondeterministic so that Spark does not evaluate it again for a filter before an explode.
    """
    limit_arrow_batch_size(df.sparkSession)

    @F.arrow_udf("array<int>")
    def decode_blobs(blobs: pa.Array) -> pa.Array:
        buffers = (
            memoryview(blob.as_buffer() if blob.is_valid else b"")[header_bytes:]
            for blob in blobs
        )
        views = [
            np.frombuffer(buffer, f">i{sample_bytes}", len(buffer) // sample_bytes)
            for buffer in buffers
        ]
        offsets = np.cumsum([0, *map(len, views)], dtype=np.int32)
        values = np.concatenate([np.empty(0, np.int32), *views], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values, mask=blobs.is_null())

    return df.withColumn("samples", decode_blobs.asNondeterministic()(column)).drop(
        column
    )
