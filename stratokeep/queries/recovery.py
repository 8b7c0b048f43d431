"""Queries for point-in-time recovery to the snapshot time, and related validation checks."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import buckets, recovery, recovery_checks
from stratokeep.plans import recovery as jobs
from stratokeep.plans.event_log import compact_log
from stratokeep.queries.settings import (
    IMPORT_SOURCE_IP,
    RECOVERY_ENABLED_TAG,
    RETENTION_HORIZON,
    SNAPSHOT_TIME,
)
from stratokeep.sinks.batch_jobs import summarize_job_requests
from stratokeep.sinks.manifest_runs import read_active_tasks
from stratokeep.sinks.runs import get_current_output_dir
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

URGENT_BUCKETS = [
    "portal-uploads-prod-1002",
    "ledger-exports-prod-1003",
    "portal-media-prod-1004",
    "fleet-heartbeat-prod-1001",
]
FROZEN_BUCKETS = ["portal-media-prod-1004"]
BATCH_JOBS = {
    "batch_role": "recovery-batch",
    "delete_function": "delete-listed-objects",
    "report_bucket": "recovery-reports",
}
# Keep manifest files small so that a failed job is cheap to retry.
ROWS_PER_REQUEST = 1000
SWEEP_TIMES = [f"2024-01-{day:02d}T00:00:00Z" for day in range(1, 31)]


def _run_recovery(spark: SparkSession, data_dir: str, **options) -> jobs.Recovery:
    log_location = Lake(spark, data_dir).location("object_events")
    return jobs.recover(
        spark, log_location, SNAPSHOT_TIME, new_folder(spark, "recovery"), **options
    )


def _get_recovery_decisions(lake: Lake) -> DataFrame:
    return recovery.compute_recovery_decisions(
        lake.log_back_to(SNAPSHOT_TIME), SNAPSHOT_TIME
    )


def point_in_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover all buckets, skipping objects with conflicts, and return the manifest rows."""
    return _run_recovery(spark, data_dir, skip_conflicts=True).manifest_rows()


def recovery_restore_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the urgent buckets, excluding frozen buckets and skipping deletes."""
    result = _run_recovery(
        spark,
        data_dir,
        restore_buckets=URGENT_BUCKETS,
        skip_buckets=FROZEN_BUCKETS,
        skip_delete=True,
        skip_conflicts=True,
    )
    return result.manifest_rows().drop("action")


def recovery_strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's outcome for a strict recovery, where any conflict fails the restore."""
    return _run_recovery(spark, data_dir).outcome()


def recovery_batch_job_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dry-run batch job spec for each bucket's copy or delete manifest."""
    result = _run_recovery(
        spark, data_dir, skip_conflicts=True, dry_run=True, **BATCH_JOBS
    )
    return summarize_job_requests(result.job_requests)


def recovery_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recovery job requests and return each manifest file's size, checksum and operation."""
    options = {"skip_conflicts": True, "rows_per_part": ROWS_PER_REQUEST, **BATCH_JOBS}
    file_columns = ["bucketname", "action", "part", "objects", "size_bytes", "etag"]
    requests = _run_recovery(spark, data_dir, **options).job_requests
    return requests.select(*file_columns, "operation", "invocation_schema_version")


def recovery_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery, repair its conflicts and return all active tasks with their run kind."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "recovery")
    jobs.recover(
        spark,
        lake.location("object_events"),
        SNAPSHOT_TIME,
        output_dir,
        skip_conflicts=True,
    )
    jobs.repair_conflicts(lake, SNAPSHOT_TIME, output_dir)
    return read_active_tasks(spark, output_dir)


def recovery_from_compacted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log into date partitions and plan the recovery from the compacted table only."""
    output_dir = new_folder(spark, "compacted-log")
    compact_log(Lake(spark, data_dir), output_dir, horizon=RETENTION_HORIZON)
    compacted_lake = Lake(
        spark,
        None,
        {"object_events": f"{get_current_output_dir(spark, output_dir)}/events"},
    )
    return recovery.get_planned_actions(_get_recovery_decisions(compacted_lake))


def load_and_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event log, recover all buckets and return the manifest rows."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "recovery")
    options = {"source_address": IMPORT_SOURCE_IP, "skip_conflicts": True, **BATCH_JOBS}
    return jobs.load_and_recover(
        lake, SNAPSHOT_TIME, output_dir, **options
    ).manifest_rows()


def recovery_from_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the versioned buckets from their version listing instead of the event log."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "recovery")
    return jobs.recover_from_inventory(lake, SNAPSHOT_TIME, output_dir)


def recovery_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the versioned buckets that have the recovery opt-in tag."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "recovery")
    result = jobs.recover_by_tag(
        lake, SNAPSHOT_TIME, output_dir, **RECOVERY_ENABLED_TAG, skip_conflicts=True
    )
    return result.manifest_rows()


def files_to_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions that were current at the snapshot time but no longer are, including ties."""
    return recovery.files_to_restore(
        Lake(spark, data_dir).table("object_events"), SNAPSHOT_TIME
    )


def files_to_restore_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restore candidates in versioned buckets.

    A version id is excluded if it is current for any object in those buckets.
    """
    lake = Lake(spark, data_dir)
    event_log = lake.table("object_events")
    known_buckets = lake.table("storage_buckets")
    versioned_events = buckets.filter_to_versioned_buckets(event_log, known_buckets)
    return recovery.find_files_to_restore_by_version(versioned_events, SNAPSHOT_TIME)


def resolve_by_sequencer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version to restore for each object that can be resolved by sequencer."""
    return recovery.get_planned_copies(_get_recovery_decisions(Lake(spark, data_dir)))


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions tied for an object's highest sequencer as of the snapshot time."""
    return recovery.find_version_conflicts(
        Lake(spark, data_dir).table("object_events"), SNAPSHOT_TIME
    )


def repair_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conflicted object and its chosen version, if any.

    Ties are broken using the version listing's higher-precision timestamps.
    """
    return jobs.repair_conflicts(
        Lake(spark, data_dir), SNAPSHOT_TIME, new_folder(spark, "repair")
    )


def recovery_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each version to restore still exists, along with its size."""
    lake = Lake(spark, data_dir)
    planned_copies = recovery.get_planned_copies(_get_recovery_decisions(lake))
    return recovery_checks.check_copy_feasibility(
        planned_copies, lake.table("object_versions")
    )


def recovery_time_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count copies, conflicts and deletes per bucket for each recovery time in ``SWEEP_TIMES``."""
    return recovery.sweep_snapshot_times(
        Lake(spark, data_dir).table("object_events"), SWEEP_TIMES
    )


def recovery_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that would still differ from their snapshot state after recovery."""
    return recovery_checks.find_recovery_residuals(
        _get_recovery_decisions(Lake(spark, data_dir))
    )


def recovery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each bucket's versioning, notifications and log coverage allow a recovery."""
    lake = Lake(spark, data_dir)
    return recovery_checks.check_recovery_readiness(
        lake.table("storage_buckets"),
        lake.table("object_versions"),
        lake.table("object_events"),
    )


def reconcile_log_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects whose state differs between the event log and the version listing."""
    lake = Lake(spark, data_dir)
    return recovery_checks.diff_log_and_listing(
        lake.table("object_events"), lake.table("object_versions")
    )
