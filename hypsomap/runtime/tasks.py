"""Helpers for applying small NumPy functions to rows or groups inside Spark tasks.

A task function yields *records*: mappings from output column names to values. A record of scalars
produces one row. A record containing NumPy arrays is exploded into one row per element, with scalars
repeated and masked elements converted to nulls. For an array-typed field, an array is a single value.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from threading import Lock
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hypsomap.runtime.session import limit_arrow_batch_size, get_parallelism
from hypsomap.runtime.storage import Folder, new_scratch_folder

Record = Mapping[str, Any]
Columns = dict[str, np.ndarray]

_BATCH_BYTES = 8 << 20
_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: set[SparkContext] = set()
_ship_lock = Lock()


class ListColumn(NamedTuple):
    """A column with one list per row of a record, stored as flat ``values`` split at the offsets in ``starts``."""

    values: np.ndarray
    starts: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.values.nbytes


def map_rows(
    df: DataFrame, function: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``function`` to each row. Uses small batches, as rows are expected to hold a whole raster or image."""
    limit_arrow_batch_size(df.sparkSession)
    return map_partitions(
        df, lambda rows: (record for row in rows for record in function(row)), schema
    )


def map_partitions(
    df: DataFrame, function: Callable[[Iterator[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``function``."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        return _to_batches(
            function(row for batch in batches for row in _iter_batch_rows(batch)),
            arrow_schema,
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``function``, which yields the columns of each output batch."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in function(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[Record, pa.Table], Iterable[Record]],
    schema: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function(key, rows)`` to each group. The caller must ensure that group sizes are bounded.

    If ``partition_by`` is a subset of ``keys``, groups with the same values in those columns go to the same task.
    """
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(key, group):
        return _to_table(function(_to_key_record(keys, key), group), arrow_schema)

    return _repartition_and_group(df, keys, partition_by).applyInArrow(
        process_group, spark_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[Record, pa.Table, pa.Table], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply ``function(key, left_rows, right_rows)`` to each key present on either side."""
    spark_schema, arrow_schema = _prepare_arrow_task(left.sparkSession, schema)

    def process_cogroup(key, left_group, right_group):
        return _to_table(
            function(_to_key_record(keys, key), left_group, right_group), arrow_schema
        )

    return (
        _repartition_and_group(left, keys)
        .cogroup(_repartition_and_group(right, keys))
        .applyInArrow(process_cogroup, spark_schema)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all task slots before work that is expensive relative to its input size."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def to_numpy_columns(table: pa.Table) -> Columns:
    """Return the columns of an Arrow table as NumPy arrays."""
    return {name: table[name].to_numpy() for name in table.column_names}


def derive_schema(df: DataFrame, without: Iterable[str] = (), plus: str = "") -> str:
    """Return the DDL schema of ``df``, dropping the ``without`` columns and adding or replacing those in ``plus``."""
    added_fields = StructType.fromDDL(plus).fields if plus else []
    dropped_names = {*without, *(field.name for field in added_fields)}
    fields = [
        field for field in df.schema if field.name not in dropped_names
    ] + added_fields
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        folder, name = (
            Folder(spark, new_scratch_folder(spark)),
            f"{_PACKAGE}-{uuid.uuid4().hex}.zip",
        )
        folder.publish(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{name}")
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    ship_package(spark)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return spark_schema, to_arrow_schema(
        spark_schema, prefers_large_types=use_large_types
    )


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.schema.names
    return (
        dict(zip(names, values))
        for values in zip(*map(_to_python_values, batch.columns))
    )


def _to_python_values(column: pa.Array) -> Sequence:
    """Convert to Python values, using NumPy arrays for integer lists and epoch microseconds for timestamps."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_pylist()


def _repartition_and_group(
    df: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
):
    return repartition_for_compute(df, *(partition_by or keys)).groupBy(*keys)


def _to_key_record(keys: Sequence[str], values: Sequence[pa.Scalar]) -> Record:
    return {name: value.as_py() for name, value in zip(keys, values)}


def _to_table(records: Iterable[Record], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(_to_batches(records, schema), schema)


def _to_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending = []
    pending_bytes = 0
    names = schema.names
    for record in records:
        pending.append({name: record[name] for name in names})
        pending_bytes += sum(map(_estimate_size, pending[-1].values()))
        if pending_bytes >= _BATCH_BYTES:
            yield _to_batch(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield _to_batch(pending, schema)


def _estimate_size(value: Any) -> int:
    return (
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 32)
    )


def _to_batch(records: list[Record], schema: pa.Schema) -> pa.RecordBatch:
    exploded_columns = [
        field.name
        for field in schema
        if isinstance(records[0][field.name], np.ndarray)
        and not pa.types.is_nested(field.type)
    ]
    record_indices = (
        np.repeat(
            np.arange(len(records)),
            [len(record[exploded_columns[0]]) for record in records],
        )
        if exploded_columns
        else None
    )

    def build_column(field: pa.Field) -> pa.Array:
        values = [record[field.name] for record in records]
        if field.name in exploded_columns or isinstance(values[0], ListColumn):
            return pa.concat_arrays([_to_array(value, field.type) for value in values])
        array = pa.array(values, field.type)
        return array.take(record_indices) if exploded_columns else array

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def _to_array(column: np.ndarray | ListColumn, data_type: pa.DataType) -> pa.Array:
    if not isinstance(column, ListColumn):
        return pa.array(column, data_type)
    offsets = pa.array(np.append(column.starts, len(column.values)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(column.values, data_type.value_type), data_type
    )
