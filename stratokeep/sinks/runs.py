"""Publish all of a job's outputs atomically using run directories.

Each run writes to a new numbered directory under the job's output directory and commits by adding
a marker file. The job's current output is the latest committed run. A rerun therefore replaces the
entire output, incomplete runs are never visible, and no files are deleted during a read. Expiring
old runs is left to the storage retention policy.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stratokeep.sources.csv_format import WRITE_OPTIONS
from stratokeep.storage import Folder, observe_metrics, write_table

logger = logging.getLogger(__name__)

MARKER = "FINISHED.json"
_CONCURRENT_WRITES = 4


class FinishedRun(NamedTuple):
    """A published run."""

    number: int
    folder: str

    @property
    def name(self) -> str:
        """The name of the run directory."""
        return posixpath.basename(self.folder)

    def summary(self, spark: SparkSession) -> dict:
        """Read the run's metadata, such as report row counts, from its marker file."""
        return json.loads(Folder(spark, self.folder).read_text(MARKER))


def list_finished_runs(spark: SparkSession, output_dir: str) -> list[FinishedRun]:
    """List a job's published runs, oldest first."""
    markers = Folder(spark, output_dir).find(f"run-*/{MARKER}")
    names = [marker.removesuffix(f"/{MARKER}") for marker in markers]
    return sorted(
        FinishedRun(int(name.split("-")[1]), f"{output_dir}/{name}") for name in names
    )


def get_current_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of a job's latest published run."""
    runs = list_finished_runs(spark, output_dir)
    if not runs:
        raise FileNotFoundError(f"no run has finished in {output_dir}")
    return runs[-1].folder


class Run:
    """Context manager for a single job run, which is published on success.

    ``table`` blocks until its write completes because later steps depend on it. Other datasets are
    written in the background so that small reports do not leave the cluster idle. All writes are
    complete when the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        previous_runs = list_finished_runs(spark, output_dir)
        run_number = previous_runs[-1].number + 1 if previous_runs else 1
        self.spark = spark
        # The random suffix keeps a retry from colliding with files left by an interrupted attempt.
        self.name = f"run-{run_number:06d}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{output_dir}/{self.name}"
        self.summary: dict = {}
        self._writers = ThreadPoolExecutor(_CONCURRENT_WRITES)
        self._writes: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._writers.shutdown(cancel_futures=error is not None)
        if error is None:
            for future in self._writes:
                future.result()
            self.text(MARKER, json.dumps(self.summary))
            logger.info("published %s %s", self.folder, self.summary or "")

    def path(self, name: str) -> str:
        """Return the path of the named output in this run."""
        return f"{self.folder}/{name}"

    def error(self, message: str) -> None:
        """Log a non-fatal error and record it in the run summary."""
        self.summary["error"] = message
        logger.error(message)

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        return write_table(df, self.path(name), partition_by)

    def partitions(self, name: str, column: str) -> list[str]:
        """List the partition values of ``column`` in a table written by this run."""
        partition_dirs = Folder(self.spark, self.path(name)).find(f"{column}=*")
        return [
            partition_dir.removeprefix(f"{column}=") for partition_dir in partition_dirs
        ]

    def text(self, name: str, text: str) -> None:
        """Write a small text file."""
        Folder(self.spark, self.folder).write_text(name, text)

    def in_background(self, write_fn: Callable, *args, **kwargs) -> None:
        """Submit a background write that must succeed for the run to be published."""
        # The thread inherits the caller's job group, so cancelling the job stops this write too.
        target = inheritable_thread_target(self.spark)(write_fn)
        self._writes.append(self._writers.submit(target, *args, **kwargs))

    def parquet(self, name: str, df: DataFrame) -> None:
        """Write a Parquet table in the background, for output that no later step reads."""
        self.in_background(df.write.parquet, self.path(name))

    def csv(
        self, name: str, df: DataFrame, *, header: bool, delimiter: str = ","
    ) -> None:
        """Write a CSV dataset with minimal quoting."""
        writer = df.write.options(**WRITE_OPTIONS, header=header, sep=delimiter)
        self.in_background(writer.csv, self.path(name))

    def json_lines(self, name: str, df: DataFrame) -> None:
        """Write a JSON Lines dataset."""
        self.in_background(df.write.json, self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a table of skipped records and add its row count to the run summary."""
        df, observation = observe_metrics(df, total=count("*"))

        def write_report() -> None:
            df.write.parquet(self.path(name))
            self.summary[name] = observation.get["total"]
            if self.summary[name]:
                logger.warning(
                    "%s: %d, listed in %s", name, self.summary[name], self.path(name)
                )

        self.in_background(write_report)
