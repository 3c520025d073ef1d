"""Size checks for broadcasting tables that have no known upper bound on their size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hypsomap.runtime.storage import checkpoint_and_aggregate

BROADCAST_SETTING = "spark.hypsomap.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 64


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate estimating the size of ``df`` as a hash table, in bytes. Map columns are not supported."""
    column_sizes = (
        _column_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(column_sizes)}), 0)"
    )


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a size from ``estimate_broadcast_size`` is within the session's broadcast limit."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it is within the size limit, or a sort-merge join otherwise."""
    checkpointed, metrics = checkpoint_and_aggregate(
        df, n_bytes=estimate_broadcast_size(df)
    )
    return (
        F.broadcast(checkpointed)
        if can_broadcast(df.sparkSession, metrics["n_bytes"])
        else checkpointed.hint("merge")
    )


def _column_size_sql(column_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _column_size_sql(f"{column_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({column_sql}, 24L, (total, item) -> total + {_column_size_sql('item', data_type.elementType)}), 8)"
    return "8"
