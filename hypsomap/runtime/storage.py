"""Folder access, scratch space and checkpointing on shared storage."""

import functools
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hypsomap.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any Hadoop file system available to the session, for listings and small-file I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = _get_hadoop_path_class(spark.sparkContext)
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def count_files(self) -> int:
        """Return the number of files in the folder, including subfolders."""
        return self._files.getContentSummary(self._root).getFileCount()

    def count_bytes(self) -> int:
        """Return the total size in bytes of the files in the folder, including subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the URI, size and modification time, for change detection."""
        status = self._files.getFileStatus(self._root)
        return f"{self.uri()} {status.getLen()} {status.getModificationTime()}"

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._root)

    def create(self) -> "Folder":
        self._files.mkdirs(self._root)
        return self

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def make_temporary_child(self) -> str:
        """Create a new, uniquely named subfolder that is removed when the application ends."""
        child = self._child(f"hypsomap-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return self._files.makeQualified(child).toString()

    def _child(self, name: str):
        return self._new_path(self._root, name)


@functools.cache
def _get_hadoop_path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _get_local_temp_folder().name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary folder that is removed when the interpreter exits."""
    return tempfile.TemporaryDirectory(prefix="hypsomap-", ignore_cleanup_errors=True)


_application_folders: dict[SparkContext, str] = {}


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage that is cleaned up when the application ends."""
    context = spark.sparkContext
    if context not in _application_folders:
        _application_folders[context] = Folder(
            spark, get_shared_folder(spark)
        ).make_temporary_child()
    return f"{_application_folders[context]}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute ``aggregates`` over it in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return checkpointed, observation.get
