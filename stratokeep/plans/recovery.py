"""Point-in-time recovery jobs that build per-bucket manifests from the event log."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    xxhash64,
)

from stratokeep.arguments import Names, check_time, parse_name_list
from stratokeep.functions.events import OBJECT_KEY_COLUMNS, VERSION_KEY_COLUMNS
from stratokeep.operators import buckets, recovery, recovery_checks, versions
from stratokeep.plans.event_log import backfill_log
from stratokeep.sinks import batch_jobs
from stratokeep.sinks.batch_jobs import BatchJobConfig
from stratokeep.sinks.manifest_runs import (
    RECOVERY,
    REPAIR,
    ManifestRun,
    get_active_runs,
)
from stratokeep.sinks.manifests import (
    ROWS_PER_PART,
    verify_parts,
    read_manifests,
    read_part_metadata,
    write_manifests,
)
from stratokeep.sinks.runs import Run
from stratokeep.sources.csv_format import WRITE_OPTIONS, csv_reader
from stratokeep.sources.event_log import (
    check_horizon,
    read_event_log,
    union_event_loads,
)
from stratokeep.sources.lake import Lake
from stratokeep.storage import Folder, materialize, observe_metrics

CONFLICT_LIST = "duplicated_version_at_same_time.csv"
JOB_REQUESTS = "batch_jobs"

_CONFLICT_SCHEMA = "bucketname string, key string, version string, sequencer string"


@dataclass(frozen=True)
class ManifestOutput:
    """Manifest output settings: the actions to include, file layout and batch job config."""

    actions: tuple[str, ...] = ("copy", "delete")
    rows_per_part: int = ROWS_PER_PART
    encode_keys: bool = False
    jobs: BatchJobConfig | None = None

    def __post_init__(self) -> None:
        if self.rows_per_part < 1:
            raise ValueError(
                f"a manifest file needs at least one row; got {self.rows_per_part}"
            )
        if self.jobs:
            batch_jobs.validate_batch_actions(self.actions, self.jobs.delete_function)

    def write(self, run: Run, plan: DataFrame) -> DataFrame | None:
        """Write a plan's manifests to a run, and return its job requests if jobs are configured."""
        plan = plan.filter(col("action").isin(*self.actions))
        parts = write_manifests(
            plan,
            run.folder,
            rows_per_part=self.rows_per_part,
            encode_keys=self.encode_keys,
        )
        if not self.jobs:
            return None
        requests = batch_jobs.job_requests(verify_parts(parts, run.folder), self.jobs)
        return run.table(JOB_REQUESTS, requests)


@dataclass(frozen=True)
class Recovery:
    """Result of a recovery written to ``folder``. ``error`` is set if the restore action failed."""

    folder: str
    decisions: DataFrame
    job_requests: DataFrame | None
    error: str | None

    def manifest_rows(self) -> DataFrame:
        """Read the written manifests as (action, bucketname, key, version) rows."""
        return read_manifests(self.decisions.sparkSession, self.folder)

    def outcome(self) -> DataFrame:
        """Return the status and conflict, manifest and object counts for 'restore' and 'delete'."""
        bucket_counts = self.decisions.groupBy("bucketname").agg(
            *recovery.outcome_counts()
        )

        def build_summary_row(
            action: str, status: str, conflicts: Column, objects: Column
        ) -> Column:
            return struct(
                lit(action).alias("action"),
                lit(status).alias("status"),
                coalesce(F.sum(conflicts), lit(0)).alias("conflicts"),
                count_if(objects > 0).alias("manifests"),
                coalesce(F.sum(objects), lit(0)).alias("objects"),
            )

        status, copies = (
            ("failed", lit(0)) if self.error else ("written", col("copies"))
        )
        summary_rows = array(
            build_summary_row("restore", status, col("conflicts"), copies),
            build_summary_row("delete", "written", lit(0), col("deletes")),
        )
        return bucket_counts.agg(summary_rows.alias("rows")).select(inline("rows"))


def recover(
    spark: SparkSession,
    log_location: str,
    snapshot_time: str,
    output_dir: str,
    *,
    log_format: str = "parquet",
    loads: Names = "",
    restore_buckets: Names = "",
    skip_buckets: Names = "",
    skip_delete: bool = False,
    skip_conflicts: bool = False,
    encode_keys: bool = False,
    rows_per_part: int = ROWS_PER_PART,
    batch_role: str | None = None,
    delete_function: str | None = None,
    report_bucket: str | None = None,
    dry_run: bool = False,
) -> Recovery:
    """Write the manifests that roll buckets back to a snapshot time.

    ``loads`` lists the output folders of event loads; their completed runs are unioned with the log.
    All buckets are recovered unless ``restore_buckets`` is set; ``skip_buckets`` takes precedence.
    Any version conflict fails the restore action unless ``skip_conflicts`` is set, which excludes
    only the conflicting objects. Deletes are planned in either case. Each manifest file contains up
    to ``rows_per_part`` objects. If ``batch_role`` is set, a batch job is requested for each file,
    pinned to its checksum. With ``dry_run``, the active manifests are left unchanged and the
    requested jobs require confirmation.
    """
    check_horizon(spark, log_location, check_time(snapshot_time))
    job_config = (
        BatchJobConfig(batch_role, delete_function, report_bucket, dry_run)
        if batch_role
        else None
    )
    actions = ("copy",) if skip_delete else ("copy", "delete")
    output = ManifestOutput(actions, rows_per_part, encode_keys, job_config)
    events = union_event_loads(
        read_event_log(spark, log_location, log_format), parse_name_list(loads)
    )
    events = buckets.select_buckets(events, restore_buckets, skip_buckets)
    with ManifestRun(spark, output_dir, RECOVERY, dry_run=dry_run) as run:
        return _write_recovery(run, events, snapshot_time, skip_conflicts, output)


def load_and_recover(
    lake: Lake,
    snapshot_time: str,
    output_dir: str,
    *,
    batch_role: str,
    delete_function: str,
    report_bucket: str,
    source_address: str,
    skip_conflicts: bool = False,
    dry_run: bool = False,
) -> Recovery:
    """Backfill the log with landed events and existing objects, then plan a recovery from it.

    Backfilled events are stored in ``log/loads`` under the output folder. A rerun does not
    duplicate events, and replaces the previous manifests and job requests.
    """
    check_time(snapshot_time)
    if not (batch_role and delete_function and report_bucket):
        raise ValueError(
            "the batch jobs need a role, a delete function and a report bucket"
        )
    loads_dir = backfill_log(lake, f"{output_dir}/log", source_address=source_address)
    return recover(
        lake.spark,
        lake.location("object_events"),
        snapshot_time,
        output_dir,
        loads=[*lake.event_loads(), loads_dir],
        skip_conflicts=skip_conflicts,
        batch_role=batch_role,
        delete_function=delete_function,
        report_bucket=report_bucket,
        dry_run=dry_run,
    )


def recover_from_inventory(
    lake: Lake,
    snapshot_time: str,
    output_dir: str,
    *,
    encode_keys: bool = False,
    rows_per_part: int = ROWS_PER_PART,
    batch_role: str | None = None,
    delete_function: str | None = None,
    report_bucket: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Write rollback manifests for versioned buckets using only the version listing.

    The listing is read from the lake table or from the CSV reports in the ``inventory_reports``
    input. For weekly deliveries, each bucket's latest complete delivery is used; buckets with no
    complete delivery, or none since the snapshot, are reported. Deletes of objects without history
    are also reported, because their older versions may have expired. See ``recover`` for the options.
    """
    check_time(snapshot_time)
    job_config = (
        BatchJobConfig(batch_role, delete_function, report_bucket, dry_run)
        if batch_role
        else None
    )
    output = ManifestOutput(
        rows_per_part=rows_per_part, encode_keys=encode_keys, jobs=job_config
    )
    inventory = lake.inventory()
    listing = inventory.versions() if inventory else lake.table("object_versions")
    plan = versions.plan_rollback_actions(
        listing, lake.table("storage_buckets"), snapshot_time
    )
    with ManifestRun(lake.spark, output_dir, RECOVERY, dry_run=dry_run) as run:
        run.summary["snapshot_time"] = snapshot_time
        for name, gap_report in (
            inventory.gaps(snapshot_time) if inventory else {}
        ).items():
            run.report(name, gap_report)
        plan = run.table("plan", plan)
        run.report(
            "deletes_without_history",
            plan.filter("no_history").select(OBJECT_KEY_COLUMNS),
        )
        output.write(run, plan)
    return plan


def recover_by_tag(
    lake: Lake,
    snapshot_time: str,
    output_dir: str,
    *,
    tag_key: str,
    tag_value: str,
    skip_conflicts: bool = False,
    encode_keys: bool = False,
    rows_per_part: int = ROWS_PER_PART,
    batch_role: str | None = None,
    delete_function: str | None = None,
    report_bucket: str | None = None,
    dry_run: bool = False,
) -> Recovery:
    """Recover the versioned buckets that match a tag, and report the unversioned ones.

    See ``recover`` for the other options.
    """
    job_config = (
        BatchJobConfig(batch_role, delete_function, report_bucket, dry_run)
        if batch_role
        else None
    )
    output = ManifestOutput(
        rows_per_part=rows_per_part, encode_keys=encode_keys, jobs=job_config
    )
    tagged_buckets = buckets.filter_buckets_by_tag(
        lake.table("storage_buckets"), tag_key, tag_value
    )
    events = buckets.filter_to_versioned_buckets(
        lake.log_back_to(snapshot_time), tagged_buckets
    )
    with ManifestRun(lake.spark, output_dir, RECOVERY, dry_run=dry_run) as run:
        run.report("refused_buckets", buckets.get_unversioned_buckets(tagged_buckets))
        return _write_recovery(run, events, snapshot_time, skip_conflicts, output)


def _write_recovery(
    run: Run,
    events: DataFrame,
    snapshot_time: str,
    skip_conflicts: bool,
    output: ManifestOutput,
) -> Recovery:
    """Write a recovery's conflicts, decisions, manifests and job requests to a run."""
    candidates = materialize(
        recovery.get_recovery_candidates(events, snapshot_time), "claims"
    )
    run.in_background(
        _write_conflicts,
        run,
        recovery.select_conflicting_versions(candidates),
        snapshot_time,
    )
    metrics = Observation()
    decisions = recovery.resolve_candidates(candidates).select(
        recovery.DECISION_COLUMNS
    )
    decisions = run.table(
        "decisions", decisions.observe(metrics, *recovery.outcome_counts())
    )
    run.summary.update(metrics.get)

    plan = recovery.get_planned_actions(decisions)
    if metrics.get["conflicts"] and not skip_conflicts:
        run.error(f"restore stopped by the conflicts in {run.path(CONFLICT_LIST)}")
        plan = plan.filter(col("action") != "copy")
    return Recovery(
        run.folder, decisions, output.write(run, plan), run.summary.get("error")
    )


def _write_conflicts(run: Run, conflicts: DataFrame, snapshot_time: str) -> None:
    """Write the conflict list and record its fingerprint as ``basis``, used to match repairs."""
    conflicts, metrics = observe_metrics(
        conflicts, size=count("*"), mix=bit_xor(xxhash64(*VERSION_KEY_COLUMNS))
    )
    conflicts.write.options(**WRITE_OPTIONS).csv(run.path(CONFLICT_LIST))
    fingerprint = f"{snapshot_time}/{metrics.get['size']}/{metrics.get['mix']}"
    run.summary.update(snapshot_time=snapshot_time, basis=fingerprint)


def repair_conflicts(
    lake: Lake,
    snapshot_time: str,
    output_dir: str,
    *,
    encode_keys: bool = False,
    rows_per_part: int = ROWS_PER_PART,
    batch_role: str | None = None,
    report_bucket: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Resolve version conflicts using the listing, and write additional restore manifests.

    If the output folder has an active recovery, the repair extends it, resolving only that
    recovery's conflicts without reading the log. Otherwise it processes conflicts from the full
    log. Unresolved conflicts are listed separately. See ``recover`` for the other options.
    """
    spark = lake.spark
    chosen_version = col("chosen_version")
    job_config = (
        BatchJobConfig(batch_role, None, report_bucket, dry_run) if batch_role else None
    )
    output = ManifestOutput(("copy",), rows_per_part, encode_keys, job_config)
    conflicts = _load_open_conflicts(lake, check_time(snapshot_time), output_dir)
    with ManifestRun(spark, output_dir, REPAIR, dry_run=dry_run) as run:
        _write_conflicts(run, conflicts, snapshot_time)
        conflicts = csv_reader(spark, _CONFLICT_SCHEMA).load(run.path(CONFLICT_LIST))
        repairs = recovery_checks.resolve_conflicts_from_listing(
            conflicts, lake.table("object_versions")
        )
        repairs = run.table("repairs", repairs)
        copies = repairs.filter(chosen_version.isNotNull()).select(
            lit("copy").alias("action"),
            *OBJECT_KEY_COLUMNS,
            chosen_version.alias("version"),
        )
        run.csv(
            "unsettled.csv",
            repairs.filter(chosen_version.isNull()).drop(chosen_version),
            header=True,
        )
        output.write(run, copies)
    return repairs


def _load_open_conflicts(lake: Lake, snapshot_time: str, output_dir: str) -> DataFrame:
    """Load the active recovery's conflicts, falling back to those in the lake's event log."""
    active_run = get_active_runs(lake.spark, output_dir).get(RECOVERY)
    if not active_run:
        return recovery.find_version_conflicts(
            lake.log_back_to(snapshot_time), snapshot_time
        )
    summary = active_run.summary(lake.spark)
    if "basis" not in summary or summary["snapshot_time"] != snapshot_time:
        raise ValueError(
            f"{active_run.folder} is no recovery from the log to {snapshot_time}"
        )
    return csv_reader(lake.spark, _CONFLICT_SCHEMA).load(
        f"{active_run.folder}/{CONFLICT_LIST}"
    )


def verify_requests(
    spark: SparkSession, recovery_dir: str, output_dir: str
) -> DataFrame:
    """List a recovery folder's active job requests, verified against their manifest files.

    Run this immediately before submitting the jobs. A missing or modified file is a run error.
    """
    checked_requests = [
        batch_jobs.with_file_status(
            spark.read.parquet(f"{active_run.folder}/{JOB_REQUESTS}"),
            read_part_metadata(spark, active_run.folder),
        ).withColumn("kind", lit(kind))
        for kind, active_run in get_active_runs(spark, recovery_dir).items()
        if Folder(spark, active_run.folder).exists(JOB_REQUESTS)
    ]
    if not checked_requests:
        raise ValueError(f"no job requests are in force in {recovery_dir}")
    with Run(spark, output_dir) as run:
        requests = run.table(
            "requests", reduce(DataFrame.unionByName, checked_requests)
        )
        if invalid_count := requests.filter(col("status") != "ready").count():
            run.error(
                f"{invalid_count} manifest files are missing or changed; see {run.path('requests')}"
            )
    return requests


def check_readiness(lake: Lake, output_dir: str) -> DataFrame:
    """Report recovery readiness per bucket, and mismatches between the log and the listing."""
    events = lake.table("object_events")
    listing = lake.table("object_versions")
    readiness = recovery_checks.check_recovery_readiness(
        lake.table("storage_buckets"), listing, events
    )
    with Run(lake.spark, output_dir) as run:
        run.report(
            "disagreements", recovery_checks.diff_log_and_listing(events, listing)
        )
        return run.table("readiness", readiness)


def compare_snapshot_times(
    lake: Lake, output_dir: str, *, snapshot_times: Names
) -> DataFrame:
    """Count recovery copies, conflicts and deletes per bucket for each candidate snapshot time."""
    times = parse_name_list(snapshot_times)
    counts = recovery.sweep_snapshot_times(lake.log_back_to(*times), times)
    with Run(lake.spark, output_dir) as run:
        return run.table("counts", counts)


def check_recovery(lake: Lake, snapshot_time: str, output_dir: str) -> DataFrame:
    """Report missing versions, and objects that a recovery would leave in an incorrect state."""
    decisions = recovery.compute_recovery_decisions(
        lake.log_back_to(snapshot_time), snapshot_time
    )
    decisions = materialize(decisions, "decisions")
    copies = recovery.get_planned_copies(decisions)
    feasibility = recovery_checks.check_copy_feasibility(
        copies, lake.table("object_versions")
    )
    with Run(lake.spark, output_dir) as run:
        run.report("residuals", recovery_checks.find_recovery_residuals(decisions))
        return run.table("feasibility", feasibility)
