"""Track which manifests in an output directory are active, meaning they should be executed.

- A *recovery* supersedes the previous recovery.
- A *repair* supplements the recovery and supersedes only the previous repair. It resolves one list
  of conflicts, its ``basis``, and stays active while the recovery has exactly those conflicts.
- A *retry* lists a subset of their tasks again. It supersedes the previous retry and stays active
  while all the runs it ``repeats`` are active.
- A *dry run* of any kind is written to a separate directory and supersedes only other dry runs.

This state is derived solely from published runs, so a job can be interrupted at any point.
"""

import posixpath
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratokeep.sinks.manifests import MANIFEST_FOLDER, read_manifests
from stratokeep.sinks.runs import FinishedRun, Run, list_finished_runs
from stratokeep.storage import Folder

RECOVERY = "recovery"
REPAIR = "repair"
RETRY = "retry"

POINTER_FILE = "CURRENT"
# Spark and Hadoop readers skip directories whose names start with an underscore.
SUPERSEDED_FOLDER = "_superseded"
DRY_RUN_FOLDER = "_dry_runs"


class ManifestRun(Run):
    """A run of a given ``kind`` that writes manifests.

    Executing a stale manifest is unsafe, so once this run is published, all inactive runs, whether
    finished or interrupted, are archived in ``_superseded``. The ``CURRENT`` file then lists the
    directories of the active runs, one per line, starting with the recovery.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, kind: str, *, dry_run: bool = False
    ):
        super().__init__(
            spark, f"{output_dir}/{DRY_RUN_FOLDER}" if dry_run else output_dir
        )
        self.summary["kind"] = kind

    def __enter__(self) -> Self:
        Folder(self.spark, self.folder).make(MANIFEST_FOLDER)
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        super().__exit__(error_type, error, traceback)
        if error is not None:
            return
        output_dir, run_name = posixpath.split(self.folder)
        output_folder = Folder(self.spark, output_dir)
        active_names = [
            run.name for run in get_active_runs(self.spark, output_dir).values()
        ]
        for name in _find_runs_with_manifests(output_folder).difference(active_names):
            output_folder.rename(name, f"{SUPERSEDED_FOLDER}/{name}")
        if output_folder.exists(POINTER_FILE):
            output_folder.rename(
                POINTER_FILE, f"{SUPERSEDED_FOLDER}/{POINTER_FILE}-before-{run_name}"
            )
        output_folder.write_text(
            POINTER_FILE, "".join(f"{name}\n" for name in active_names)
        )


def get_active_runs(spark: SparkSession, output_dir: str) -> dict[str, FinishedRun]:
    """Return the active recovery, repair and retry runs, keyed by kind; any may be absent."""
    candidates = _find_runs_with_manifests(Folder(spark, output_dir))
    latest_runs = {}
    summaries = {}
    for run in list_finished_runs(spark, output_dir):
        if run.name in candidates:
            summary = run.summary(spark)
            kind = summary.get("kind", RECOVERY)
            latest_runs[kind], summaries[kind] = run, summary
    if len({summaries[kind].get("basis") for kind in summaries.keys() - {RETRY}}) > 1:
        del latest_runs[REPAIR]
    retried_names = summaries.get(RETRY, {}).get("repeats") or []
    if not {run.name for run in latest_runs.values()}.issuperset(retried_names):
        del latest_runs[RETRY]
    return {
        kind: latest_runs[kind]
        for kind in (RECOVERY, REPAIR, RETRY)
        if kind in latest_runs
    }


def get_active_planning_runs(
    spark: SparkSession, output_dir: str
) -> dict[str, FinishedRun]:
    """Return the active runs except retries, which plan no new tasks. Raise if there are none."""
    runs = {
        kind: run
        for kind, run in get_active_runs(spark, output_dir).items()
        if kind != RETRY
    }
    if not runs:
        raise ValueError(f"no manifests are in force in {output_dir}")
    return runs


def read_active_tasks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per task to execute, with the ``kind`` of run that planned it."""
    task_dfs = [
        read_manifests(spark, run.folder).withColumn("kind", lit(kind))
        for kind, run in get_active_planning_runs(spark, output_dir).items()
    ]
    return reduce(DataFrame.union, task_dfs)


def _find_runs_with_manifests(output_folder: Folder) -> set[str]:
    return set(map(posixpath.dirname, output_folder.find(f"run-*/{MANIFEST_FOLDER}")))
