"""Helpers for running streaming queries and writing micro-batches exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hypsomap.runtime.session import SHUFFLE_SETTING, get_parallelism
from hypsomap.sinks.table import Output, Table

# Tiered compaction: this many appends in one tier are merged into a single one in the next tier.
_APPENDS_PER_MERGE = 8

_start_lock = Lock()


def run_stream(
    writer: DataStreamWriter,
    out: Output,
    name: str,
    follow_seconds: int | None,
    poll: Callable[[], None] | None = None,
) -> None:
    """Process all available input, or with ``follow_seconds`` run indefinitely, calling ``poll`` to discover more.

    Each stream checkpoints to ``checkpoints/<name>``, so several streams can write to one output, one at a time.
    """
    trigger = (
        {"availableNow": True}
        if follow_seconds is None
        else {"processingTime": f"{follow_seconds} seconds"}
    )
    with _override_state_partitions(out.spark):
        query = (
            writer.option("checkpointLocation", out.folder(f"checkpoints/{name}"))
            .trigger(**trigger)
            .start()
        )
    try:
        while follow_seconds and poll and not query.awaitTermination(follow_seconds):
            poll()
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_committed(
    table: Table, batch_id: int, metadata_key: str = "batch"
) -> bool:
    """Return whether a batch is already committed. Spark replays the last batch if it was not checkpointed."""
    return table.notes.get(metadata_key, -1) >= batch_id


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Atomically append ``df`` and record its batch ID, skipping batches that are already committed.

    Tiered compaction keeps both the directory count and write amplification logarithmic in the number of batches.
    """
    if is_batch_committed(table, batch_id):
        return
    n_appends = table.notes.get("n_appends", 0) + 1
    table.append(df, batch=batch_id, n_appends=n_appends)
    while n_appends % _APPENDS_PER_MERGE == 0:
        table.merge_appends(_APPENDS_PER_MERGE)
        n_appends //= _APPENDS_PER_MERGE


def upsert_idempotent(
    table: Table, df: DataFrame, batch_id: int, metadata_key: str = "batch"
) -> None:
    """Atomically upsert ``df`` and record its batch ID, skipping batches that are already committed.

    Streams that share a table must each use a distinct ``metadata_key``.
    """
    if not is_batch_committed(table, batch_id, metadata_key):
        table.upsert(df, **{metadata_key: batch_id})


def make_upsert_sink(table: Table) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that upserts streaming aggregation updates, which are safe to replay."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch=batch_id)

    return upsert_batch


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the number of shuffle partitions to the session's parallelism.

    A stream's partition count is fixed when it starts, and every partition commits its state in every batch.
    """
    with _start_lock:
        original_partitions = spark.conf.get(SHUFFLE_SETTING)
        spark.conf.set(SHUFFLE_SETTING, get_parallelism(spark))
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_SETTING, original_partitions)
