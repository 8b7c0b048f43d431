"""Follow-up jobs for an in-progress recovery: progress reporting and task retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if

from stratokeep.arguments import Names, parse_name_list
from stratokeep.operators import task_outcomes as tasks
from stratokeep.plans.recovery import ManifestOutput
from stratokeep.sinks.batch_jobs import BatchJobConfig
from stratokeep.sinks.manifest_runs import (
    RETRY,
    ManifestRun,
    get_active_planning_runs,
    read_active_tasks,
)
from stratokeep.sinks.manifests import ROWS_PER_PART, read_manifests
from stratokeep.sinks.runs import MARKER, Run
from stratokeep.sources.job_reports import read_task_results
from stratokeep.storage import Folder, observe_metrics


def report_progress(
    spark: SparkSession, recovery_dir: str, reports: str, output_dir: str
) -> DataFrame:
    """Count the outcomes of a recovery folder's active tasks by bucket and action.

    ``reports`` is the prefix of the batch job completion reports. Reports that predate the recovery
    belong to an earlier one and are ignored. The ``tasks`` table records the state of each task.
    Permanent task failures are reported as a run error.
    """
    with Run(spark, output_dir) as run:
        outcomes = _write_task_outcomes(run, recovery_dir, reports)
        return run.table("progress", tasks.summarize_progress_by_bucket(outcomes))


def retry_tasks(
    spark: SparkSession,
    reports: str,
    output_dir: str,
    *,
    also_retry: Names = "",
    retry_pending: bool = False,
    rows_per_part: int = ROWS_PER_PART,
    batch_role: str | None = None,
    delete_function: str | None = None,
    report_bucket: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Add manifests for the retryable tasks to the recovery in the output folder.

    A task is retryable if ``reports`` shows a transient error or an error code in ``also_retry``,
    which is meant for errors whose cause has been fixed. Tasks without a result may still be
    running, so they are included only with ``retry_pending``. Key encoding is preserved. See
    ``recover`` for the other options.
    """
    job_config = (
        BatchJobConfig(batch_role, delete_function, report_bucket, dry_run)
        if batch_role
        else None
    )
    retry_states = (
        [tasks.RETRYABLE, tasks.PENDING] if retry_pending else [tasks.RETRYABLE]
    )
    planning_run_names = [
        run.name for run in get_active_planning_runs(spark, output_dir).values()
    ]
    with ManifestRun(spark, output_dir, RETRY, dry_run=dry_run) as run:
        run.summary["repeats"] = None if dry_run else planning_run_names
        outcomes = _write_task_outcomes(run, output_dir, reports, also_retry)
        tasks_to_retry = outcomes.filter(col("state").isin(retry_states))
        tasks_to_retry, metrics = observe_metrics(
            tasks_to_retry, retried=count("*"), actions=collect_set("action")
        )
        tasks_to_retry = run.table("retried", tasks_to_retry)
        run.summary["retried"] = metrics.get["retried"]
        actions = tuple({"copy", *metrics.get["actions"]})
        ManifestOutput(actions, rows_per_part, jobs=job_config).write(
            run, tasks_to_retry
        )
    return read_manifests(spark, run.folder)


def _write_task_outcomes(
    run: Run, recovery_dir: str, reports: str, also_retry: Names = ""
) -> DataFrame:
    """Write task outcomes and unreadable records to a run, and add their counts to its summary."""
    spark, state = run.spark, col("state")
    plan = read_active_tasks(spark, recovery_dir)
    planned_at = min(
        Folder(spark, planning_run.folder).modified_millis(MARKER)
        for planning_run in get_active_planning_runs(spark, recovery_dir).values()
    )
    results = read_task_results(spark, reports, planned_at)
    run.report("unreadable_results", results.filter(col("succeeded").isNull()))
    state_counts = {
        name: count_if(state == name) for name in (*tasks.STATES, tasks.UNPLANNED)
    }
    outcomes, metrics = observe_metrics(
        tasks.compute_task_outcomes(plan, results, parse_name_list(also_retry)),
        **state_counts,
    )
    outcomes = run.table("tasks", outcomes)
    run.summary.update(metrics.get)
    if failed_count := metrics.get[tasks.FAILED]:
        run.error(f"{failed_count} tasks failed for good; see {run.path('tasks')}")
    return outcomes
