"""Helpers for creating a session and running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
WIDE_ROW_BATCH_BYTES = 2 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A full-size raster takes megabytes per row, so the default of 4096 rows per batch is far too many.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Unlike the default timestamp encoding, this one has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep partitions small: a narrow shuffle row often triggers an image fetch or render in the next stage.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # Streaming state that is never evicted grows without bound, so keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    name: str = "hypsomap", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for wide binary rows. The jobs also run on any other session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which adaptive execution would otherwise size by bytes.

    A cluster may still be scaling up at planning time, so its shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_SETTING))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Rasters and images fill a default-sized batch, and each worker holds several copies of a batch. Spark reads
    the setting only at execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, WIDE_ROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
