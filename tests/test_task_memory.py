"""Tests that the peak memory of a Python worker does not grow with partition size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hypsomap.operators import rasters
from hypsomap.terrain import prominence

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _make_flat_rasters(session, count: int):
    """Return one partition of synthetic 121x121 rasters, each encoded as both an HGT file and a packed record."""
    return session.range(count, numPartitions=1).selectExpr(
        "string(id) AS path",
        "unhex(repeat(lpad(hex(id), 4, '0'), 14641)) AS content",
        "concat(X'00003931', unhex(repeat(lpad(hex(id), 8, '0'), 14641))) AS payload",
    )


@pytest.mark.parametrize("decode", [rasters.unpack_rasters, rasters.decode_samples])
def test_rasters_are_decoded_in_bounded_batches(spark, monkeypatch, decode):
    original_arrow_udf = rasters.F.arrow_udf

    def size_limited_arrow_udf(return_type):
        def decorator(func):
            def wrapper(blobs: pa.Array) -> pa.Array:
                if blobs.nbytes > 4 << 20:
                    raise MemoryError(f"a batch of {blobs.nbytes} bytes")
                return func(blobs)

            return original_arrow_udf(return_type)(wrapper)

        return decorator

    monkeypatch.setattr(rasters.F, "arrow_udf", size_limited_arrow_udf)
    decoded_df = decode(_make_flat_rasters(spark.newSession(), 300)).selectExpr(
        "size(samples)", "samples[14640]"
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (14641, i) for i in range(300)
    ]


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "12345")
    rasters.unpack_rasters(_make_flat_rasters(session, 1))
    assert session.conf.get(BATCH_SETTING) == "12345"


def test_prominence_processes_rasters_in_bounded_batches(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def size_limited_map_in_arrow(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", size_limited_map_in_arrow)
    files_df = _make_flat_rasters(spark.newSession(), 320)
    stepped_terrain_df = files_df.selectExpr(
        "0 AS lat", "int(path) - 180 AS lon", "121 AS side", "content"
    )
    assert [
        tuple(row)
        for row in prominence.find_prominent_peaks(stepped_terrain_df).collect()
    ] == [(89 * 120, 319 * 120, 319, 0, 319)]


def test_merge_summits_avoids_allocating_python_object_per_summit():
    summits = np.arange(50_000)
    saddles = summits[1:] % 5000
    tracemalloc.start()
    try:
        merges, is_open = prominence._merge_summits(
            summits, 0 * saddles, summits[1:], saddles, summits == 7
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert merges["saddle"].tolist() == [0, *saddles] and np.flatnonzero(
        is_open
    ).tolist() == [0, 7]
    assert peak_bytes < 125 * len(summits)
