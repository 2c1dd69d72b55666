"""Path utilities and scratch directories for any file system Spark is configured to use."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardvigil.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "spark.cardvigil.scratchScope"


class Location:
    """A file or directory, accessed using Spark's Hadoop configuration."""

    def __init__(self, context: SparkContext, path: str):
        self._context = context
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self._context, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat every path as a glob."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each file in this directory."""
        return [
            status.getLen()
            for status in self._file_system.listStatus(self._hadoop_path)
            if status.isFile()
        ]

    def children(self) -> list[Location]:
        """List the entries of this directory, sorted by name."""
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [self / name for name in sorted(names)]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; fails if it exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        """Rename this directory atomically; fails if the target exists."""
        renamed = not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If the target is created concurrently after the check, Hadoop moves the directory into it.
        if not renamed or (target / self.name).exists():
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete a directory that this process created."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark a directory that this process created for deletion when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def unique_child(self, prefix: str) -> Location:
        """Return a unique path in this directory, named with `prefix` and a UUID."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self._context._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self._context._jsc.hadoopConfiguration())


def write_parquet(df: DataFrame, output_dir: Location, *partition_by: str) -> None:
    """Write a new Parquet directory; fails if it exists. Omits `_SUCCESS`, as callers track completion themselves."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(output_dir.path, partitionBy=list(partition_by) or None)


def read_parquet(
    spark: SparkSession, schema: StructType, *input_dirs: Location
) -> DataFrame:
    """Read Parquet directories with an explicit schema."""
    return spark.read.schema(schema).parquet(
        *(input_dir.pattern for input_dir in input_dirs)
    )


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a new temporary path accessible to all executors. It is deleted when the scope or application ends."""
    context = spark.sparkContext
    scope_path = context.getLocalProperty(_SCOPE_PROPERTY)
    parent = (
        Location(context, scope_path)
        if scope_path
        else _application_folder(context, _shared_folder(spark))
    )
    return parent.unique_child(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread and its worker threads created inside the block.

    They would otherwise accumulate in a long-running application. DataFrames computed inside the
    block must not be used after it exits.
    """
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = scratch_folder(spark, "scope")
    context.setLocalProperty(_SCOPE_PROPERTY, scope_dir.path)
    try:
        yield
    finally:
        context.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        scope_dir.remove()


@cache
def _application_folder(context: SparkContext, shared: str) -> Location:
    app_dir = Location(context, shared).unique_child("cardvigil")
    app_dir.make_folder()
    app_dir.remove_on_exit()
    return app_dir


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
