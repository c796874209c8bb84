"""File operations on any file system that Spark can access, and shared storage for intermediate data."""

from __future__ import annotations

import copy
import os
import re
import tempfile
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from jobloom.errors import JobError
from jobloom.jvm import get_hadoop_class, get_hadoop_configuration

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Spark's marker file for a complete directory, and the marker's name while files are being moved in.
SUCCESS, UNFINISHED = "_SUCCESS", "_UNFINISHED"


class Location:
    """A fully qualified path as Spark resolves it: absolute, with scheme and authority, and no trailing slash."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._new_path = get_hadoop_class(spark, "Path")
        hadoop_path = self._new_path(os.fspath(path))
        self._files = hadoop_path.getFileSystem(get_hadoop_configuration(spark))
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __fspath__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return self._on_same_file_system(self._new_path(f"{self}/{name}"))

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    @property
    def file_system(self) -> str:
        """The file system URI (scheme and authority). Files can only be moved within the same file system."""
        return self._files.getUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def holds_anything(self) -> bool:
        """Return whether this is a file or a non-empty directory, without fully listing large directories."""
        return self.exists() and self._files.listStatusIterator(self._path).hasNext()

    def holds_data(self) -> bool:
        """Return whether this directory tree contains a non-empty file that is visible to Spark's readers."""
        files = self._files.listFiles(self._path, True)
        while files.hasNext():
            file = files.next()
            if file.getLen() and not re.search(
                r"/(\.|_[^/=]*(/|$))", file.getPath().toString()[len(self._text) :]
            ):
                return True
        return False

    def children(self) -> list[Location]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            (self._on_same_file_system(status.getPath()) for status in statuses),
            key=str,
        )

    def last_match(self, pattern: str) -> Location | None:
        """Return the last child by name that matches a glob pattern, or None. Other matches stay in the JVM."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)
        matches = self._files.globStatus(self._new_path(f"{escaped_dir}/{pattern}"))
        return (
            self._on_same_file_system(matches[len(matches) - 1].getPath())
            if matches
            else None
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self._on_same_file_system(
            self._path.suffix(f".{uuid.uuid4().hex}.draft")
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename within the same file system. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete a file or directory. Only use this on paths that the caller created in the same run."""
        self._files.delete(self._path, True)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def _on_same_file_system(self, hadoop_path) -> Location:
        location = copy.copy(self)
        location._path = hadoop_path
        location._text = hadoop_path.toString()
        return location


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that all executors can access for the lifetime of the application."""
    return str(
        Location(spark, get_shared_folder(spark)).new_temporary_folder(
            f"jobloom-{label}"
        )
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it with the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *[value.alias(name) for name, value in aggregates.items()]
        )
    )
    return checkpointed_df, observation.get


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so later passes get column pruning and accurate size statistics."""
    path = f"{scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return read_folders(df.sparkSession, [path], df.schema)


def read_folders(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet directories. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(*paths)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise JobError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(
        str(
            Location(spark, f"file:{tempfile.gettempdir()}").new_temporary_folder(
                "jobloom"
            )
        )
    )
    return sc.getCheckpointDir()
