"""Helpers for shared cluster storage, and file system operations that the DataFrame API lacks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickmill.session import is_local


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="clickmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/clickmill/{label}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_frame`, but also return the given aggregates, computed in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(column.alias(name) for name, column in metrics.items())
    )
    return checkpoint_frame(observed_df), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` on the executors for the duration of a `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`. Empty if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time. Raises `OSError` if the file system does not store the given value."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)
    if fs.getFileStatus(hadoop_path).getModificationTime() != epoch_millis:
        raise OSError(f"the file system of {path} cannot set the time of a file")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"cannot move {source} to {target}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory and publish the copy atomically. `target` must not already exist."""
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    staging_dir = ScratchFolder(
        spark,
        _get_filesystem_and_path(spark, target)[1].getParent().toString() or ".",
        "_copy",
    )
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, staging_dir.path),
        False,
        hadoop_conf,
    )
    staging_dir.publish(target)


class ScratchFolder:
    """A directory with a unique random name, which makes it the only kind of path that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._markers: list[str] = []

    def mark(self, folder: str, prefix: str) -> None:
        """Create a marker file in `folder`, named `prefix` followed by this directory's name."""
        self._markers.append(f"{folder}/{prefix}{self.name}")
        touch(self._spark, self._markers[-1])

    def publish(self, path: str) -> None:
        """Atomically rename the directory to its final `path`, which must not already exist."""
        move(self._spark, self.path, path)
        self.path = path

    def remove(self) -> None:
        """Delete the marker files, then the directory."""
        for path in [*self._markers, self.path]:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
