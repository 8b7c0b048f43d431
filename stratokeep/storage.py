"""Shared checkpoint storage and file system operations that DataFrame writers do not provide."""

import re
import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stratokeep.session import (
    SKEW_SETTINGS,
    changed_settings,
    get_file_listing_settings,
)

# A step's shuffle files are no longer needed once its table is written.
_STEP_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratokeep-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/stratokeep/{label}-{uuid.uuid4().hex}"
    )


def write_table(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by it. Fails if ``location`` exists.

    Skew join handling is enabled during the write, regardless of the session configuration.
    """
    with changed_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.parquet(location, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` to a scratch table that is deleted when the application exits.

    The table survives executor loss and truncates the lineage. Spark also knows its actual size,
    so joins broadcast it only if it is below the broadcast threshold, and shuffle it otherwise.
    """
    location = new_folder(rows.sparkSession, f"scratch-{label}")
    table = write_table(rows, location, partition_by)
    folder = Folder(rows.sparkSession, location)
    folder.system.deleteOnExit(folder.root)
    return table


class ScratchTables:
    """Context manager for a computation's intermediate tables, which are deleted on exit.

    Results read after the ``with`` block must not depend on these tables; ``materialize`` them first.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.location = new_folder(spark, f"scratch-{label}")
        self._folder = Folder(spark, self.location)
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._folder.system.delete(self._folder.root, True)

    def table(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` to an intermediate table; see ``materialize``."""
        name = f"{label}-{uuid.uuid4().hex[:8]}"
        table = write_table(rows, f"{self.location}/{name}")
        self._names[table] = name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given intermediate tables, which no downstream step may read."""
        for table in tables:
            self._folder.system.delete(self._folder.path(self._names.pop(table)), True)


def literal_path(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_files(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Recursively read the path, length and content of each file, skipping empty and hidden files."""
    with changed_settings(spark, get_file_listing_settings(spark)):
        return spark.read.format("binaryFile").load(location, recursiveFileLookup=True)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected as ``rows`` is written, without an extra pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


class Folder:
    """A directory on any Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self.system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self.system.makeQualified(path)

    def path(self, name: str):
        """Return the Hadoop path for ``name``."""
        return self._new_path(self.root, name)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        prefix_length = len(self.root.toString().rstrip("/")) + 1
        matches = self.system.globStatus(self.path(pattern)) or []
        return sorted(match.getPath().toString()[prefix_length:] for match in matches)

    def is_folder(self) -> bool:
        """Return whether the root path exists and is a directory."""
        return self.system.isDirectory(self.root)

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self.system.exists(self.path(name))

    def modified_millis(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self.system.getFileStatus(self.path(name)).getModificationTime()

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self.system.mkdirs(self.path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        self.system.mkdirs(self.path(new_name).getParent())
        if not self.system.rename(self.path(name), self.path(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.root}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        stream = self.system.create(self.path(f"{name}.partial"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(f"{name}.partial", name)

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self.system.open(self.path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
