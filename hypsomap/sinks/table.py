"""Parquet tables with atomic commits and snapshot reads.

Each write goes to a new directory under ``data``. Only after Spark finishes is a small, numbered commit
file added to ``commits``, listing the directories in the new snapshot. A failed run therefore leaves the
table unchanged, and files that a reader may be using are never overwritten or deleted.
"""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hypsomap.runtime.broadcasts import estimate_broadcast_size, can_broadcast
from hypsomap.runtime.session import run_concurrently
from hypsomap.runtime.storage import Folder, new_scratch_folder

# Compact the table once this many upsert patches have accumulated.
MAX_PATCHES = 16

# Partition discovery only works across multiple directories if they also use Hive-style partition names.
_CHANGE_COLUMN = "change"

_WRITE_OPTIONS = {
    # Rows can be several megabytes, so check the page size more often than the default of every 100 rows.
    "parquet.page.size.row.check.min": "4",
    # Unlike the default codec, zstd has a large enough window to deduplicate repeated images within a page.
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot. Rows in ``patches`` supersede earlier rows with the same key."""

    number: int = 0
    made_at: float = 0.0
    schema: dict | None = None
    key: Sequence[str] = ()
    partition: str | None = None
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    patch_key_bytes: int = 0
    newest: str = ""
    notes: dict = field(default_factory=dict)


class Table:
    """A single-writer table at ``path``. ``options`` are passed to the Parquet writer.

    Write methods accept keyword ``notes``: metadata committed atomically with the data, which lets a restarted
    job recover its progress. If ``partition`` is set, each value of that column gets a subdirectory. Rows are
    rebalanced by it to avoid small files, unless ``arranged`` indicates they are already suitably partitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        options: Mapping | None = None,
        partition: str | None = None,
        arranged: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._options = {**_WRITE_OPTIONS, **(options or {})}
        self._arranged = arranged
        self._commits = Folder(spark, f"{self.path}/commits")
        latest_file = max(
            (name for name in self._commits.names() if name.endswith(".json")),
            default=None,
        )
        self.commit = (
            Commit(**json.loads(self._commits.read(latest_file)))
            if latest_file
            else Commit()
        )
        self.key, self.partition = (
            list(key or self.commit.key),
            partition or self.commit.partition,
        )

    @property
    def exists(self) -> bool:
        return self.commit.number > 0

    @property
    def notes(self) -> dict:
        return self.commit.notes

    def read(self) -> DataFrame:
        """Return the snapshot at the last commit seen by this instance. Later commits do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        schema = StructType.fromJson(self.commit.schema)
        base_df = self._scan(self.commit.folders, schema)
        if not self.commit.patches:
            return base_df
        patches_df = self._scan(
            self.commit.patches, StructType(list(schema)).add("_commit", "long")
        )
        latest_df = patches_df.groupBy(self.key).agg(F.expr("max(_commit) AS _commit"))
        keys_df = patches_df.select(self.key)
        if can_broadcast(self.spark, self.commit.patch_key_bytes):
            latest_df = F.broadcast(latest_df)
            unchanged_df = base_df.join(F.broadcast(keys_df), self.key, "left_anti")
        else:
            unchanged_df = self._without_many(base_df, keys_df)
        if len({name.partition("/")[0] for name in self.commit.patches}) > 1:
            patches_df = patches_df.join(latest_df, [*self.key, "_commit"], "left_semi")
        return unchanged_df.unionByName(patches_df.drop("_commit")).selectExpr(
            *schema.names
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the most recent write."""
        return self._scan([self.commit.newest], StructType.fromJson(self.commit.schema))

    def replace(self, df: DataFrame, **notes) -> "Table":
        """Overwrite the table with ``df``, creating it if necessary."""
        df = self.complete(df)
        folder = self._write(df)
        schema = df.schema.jsonValue()
        return self._commit(
            folder,
            schema=schema,
            folders=[folder],
            patches=[],
            patch_key_bytes=0,
            notes=notes,
        )

    def replace_partitions(self, prefix: str, df: DataFrame, **notes) -> "Table":
        """Overwrite the partitions whose values start with ``prefix`` with ``df``, without rewriting the others."""
        if not self.exists:
            return self.replace(df, **notes)
        df = self.complete(df)
        schema = self._schema_with(df)
        folder = self._write(df)
        folders, patches = (
            self._apart_from(prefix, names)
            for names in (self.commit.folders, self.commit.patches)
        )
        notes = self.notes | notes
        return self._commit(
            folder,
            schema=schema,
            folders=[*folders, folder],
            patches=patches,
            notes=notes,
        )

    def append(self, df: DataFrame, **notes) -> "Table":
        """Append ``df``. If the table has a key, the appended keys must not already exist."""
        if not self.exists:
            return self.replace(df, **notes)
        df = self.complete(df)
        schema = self._schema_with(df)
        folder = self._write(df)
        return self._commit(
            folder,
            schema=schema,
            folders=[*self.commit.folders, folder],
            notes=self.notes | notes,
        )

    def upsert(self, df: DataFrame, **notes) -> "Table":
        """Upsert ``df``, replacing all rows with matching keys. Only ``df`` is written, as a merge-on-read patch."""
        if not self.key:
            raise ValueError("a table without a key cannot take upserts")
        if not self.exists:
            return self.replace(df, **notes)
        if len(self.commit.patches) >= MAX_PATCHES:
            self._fold_patches()
        df = self.complete(df)
        schema = self._schema_with(df)
        observation = Observation()
        versioned_df = df.selectExpr("*", f"{self.commit.number + 1}L AS _commit")
        patch = self._write(versioned_df, observation)
        return self._commit(
            patch,
            schema=schema,
            patches=[*self.commit.patches, patch],
            patch_key_bytes=self.commit.patch_key_bytes + observation.get["key_bytes"],
            notes=self.notes | notes,
        )

    def merge_appends(self, count: int) -> "Table":
        """Compact the last ``count`` appends into one directory. Does not affect ``last_written``."""
        older = self.commit.folders[:-count]
        recent = self.commit.folders[-count:]
        compacted = self._write(
            self._in_key_order(
                self._scan(recent, StructType.fromJson(self.commit.schema))
            )
        )
        return self._commit(self.commit.newest, folders=[*older, compacted])

    def complete(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for writing. Subclasses with a fixed schema override this to add missing columns."""
        return df

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [
            f"{self.path}/data/{name}"
            for name in (*self.commit.folders, *self.commit.patches)
        ]

    def file_bytes(self) -> int:
        """Return the total size of the data files in bytes, using only the file listing."""
        return sum(Folder(self.spark, path).count_bytes() for path in self.folders())

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories from old snapshots and failed runs, for a retention policy to delete."""
        existing = {
            f"{self.path}/data/{name}"
            for name in Folder(self.spark, f"{self.path}/data").names()
        }
        referenced = (*self.commit.folders, *self.commit.patches, self.commit.newest)
        return sorted(
            existing.difference(
                f"{self.path}/data/{name.partition('/')[0]}" for name in referenced
            )
        )

    def _without_many(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join ``df`` against a key set that is too large to broadcast directly."""
        return df.join(keys_df, self.key, "left_anti")

    def _fold_patches(self) -> None:
        self.replace(self._in_key_order(self.read()), **self.notes)

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        if self.partition:
            return df.hint("rebalance", self.partition)
        return df.repartitionByRange(*self.key) if self.key else df.hint("rebalance")

    def _apart_from(self, prefix: str, folders: Sequence[str]) -> list[str]:
        """List the partition directories in ``folders``, excluding those whose values start with ``prefix``."""
        partition_dirs = [name for name in folders if "/" in name]
        for folder in (name for name in folders if "/" not in name):
            partition_dirs += (
                f"{folder}/{name}"
                for name in Folder(self.spark, f"{self.path}/data/{folder}").names()
            )
        return [
            name for name in partition_dirs if f"/{self.partition}={prefix}" not in name
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/data/{name}" for name in folders]
        if not self.commit.partition:
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_CHANGE_COLUMN, "string")
        )
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .selectExpr(*schema.names)
        )

    def _schema_with(self, df: DataFrame) -> dict:
        """Merge any new columns of ``df`` into the table schema. Columns missing from a row are read as null."""
        if self.partition != self.commit.partition:
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition}; it has to be replaced whole"
            )
        schema = StructType.fromJson(self.commit.schema)
        for column in df.schema:
            if column.name not in schema.names:
                schema.add(column)
            elif (
                existing := schema[column.name].simpleString()
            ) != column.simpleString():
                raise ValueError(
                    f"{self.path} has {existing}, not {column.simpleString()}"
                )
        return schema.jsonValue()

    def _write(self, df: DataFrame, key_observation: Observation | None = None) -> str:
        """Write ``df`` to a new data directory and return its name.

        Key size is observed after the shuffle because Spark drops metrics observed upstream of an empty shuffle.
        """
        name = uuid.uuid4().hex
        if self.partition:
            name = f"{_CHANGE_COLUMN}={name}"
            df = df if self._arranged else df.hint("rebalance", self.partition)
        if key_observation:
            df = df.observe(
                key_observation,
                estimate_broadcast_size(df.select(self.key)).alias("key_bytes"),
            )
        sorted_df = df.sortWithinPartitions(self.key) if self.key else df
        sorted_df.write.options(**self._options).parquet(
            f"{self.path}/data/{name}", partitionBy=self.partition
        )
        return name

    def _commit(self, newest: str, **changes) -> "Table":
        number = self.commit.number + 1
        layout = {"key": self.key, "partition": self.partition}
        commit = replace(
            self.commit,
            number=number,
            made_at=time.time(),
            newest=newest,
            **layout,
            **changes,
        )
        self._commits.publish(
            f"{number:012d}.json", json.dumps(asdict(commit)).encode()
        )
        self.commit = commit
        return self


class Output:
    """A job's output directory. Defaults to a scratch directory of the running application."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_folder(spark)

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.folder(name), key)

    def publish(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        return self.table(name, key).replace(df).read()

    def publish_with_rejects(
        self, name: str, df: DataFrame, rejects_df: DataFrame, key: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` while concurrently writing the rejected input to the ``rejects`` table."""
        return run_concurrently(
            self.spark,
            lambda: self.publish(name, df, key),
            lambda: self.set_aside(rejects_df),
        )[0]

    def set_aside(self, rejects_df: DataFrame) -> None:
        """Overwrite the ``rejects`` table."""
        self.table("rejects").replace(rejects_df)
