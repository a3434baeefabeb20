"""Scratch storage under `spark.checkpoint.dir` that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from simmerpot.session import is_local_mode, session_settings
from simmerpot.sources.files import join_path, get_fs_and_path

# Shuffle files are not needed once a table is written. Without eager cleanup, they stay on the
# executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage without creating it."""
    return join_path(_shared_root(spark), "simmerpot", f"{label}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to a table in scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics. The table is not deleted, so returned results can depend on it. Use a `Workspace`
    for temporary intermediate results.
    """
    return _write_and_read(frame, scratch_folder(frame.sparkSession, label))


class Workspace:
    """Context manager for temporary tables in scratch storage.

    Tables are written to a dedicated directory that is deleted on exit. Any data needed after the
    `with` block must be written elsewhere first.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._tables = 0

    def store(self, frame: DataFrame) -> DataFrame:
        """Write `frame` to a temporary table and read it back."""
        self._tables += 1
        return _write_and_read(frame, join_path(self._folder, str(self._tables)))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        fs, hadoop_path = get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of the `with` block. Lost partitions are recomputed."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="simmerpot-"))
    return sc.getCheckpointDir()
