"""Jobs that plan restores from backups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from stratokeep.arguments import Names
from stratokeep.operators import backups
from stratokeep.plans.inputs import load_valid_pages, load_valid_records
from stratokeep.sinks.runs import Run
from stratokeep.sources.csv_lists import parse_list_records
from stratokeep.sources.lake import Lake
from stratokeep.storage import materialize, observe_metrics


def restore_backups(lake: Lake, output_dir: str, *, vault: str) -> DataFrame:
    """Write a restore request for each listed resource; report those that cannot be restored."""
    recovery_points = lake.table("recovery_points")
    with Run(lake.spark, output_dir) as run:
        targets = backups.parse_restore_targets(
            load_valid_records(run, lake, "resource_map")
        )
        targets = run.table("targets", targets)
        run.report(
            "sources_without_point",
            backups.find_missing_restore_targets(targets, recovery_points, vault),
        )
        jobs = run.table(
            "jobs", backups.build_restore_jobs(targets, recovery_points, vault)
        )
        unsupported_resources = jobs.filter(~col("supported")).select(
            "source_resource", "resource_type"
        )
        run.report("unsupported_services", unsupported_resources)
        requests = jobs.filter("supported").select(
            "recovery_point_arn", "iam_role_arn", "metadata"
        )
        run.parquet("restore_requests", requests)
    return jobs.drop("metadata")


def select_database_dumps(lake: Lake, output_dir: str, *, bucket: str) -> DataFrame:
    """Select the dump archives for the listed databases from a backup bucket."""
    archives, metrics = observe_metrics(
        backups.list_dump_archives(lake.table("object_versions"), bucket),
        archives=count("*"),
    )
    with Run(lake.spark, output_dir) as run:
        databases = backups.parse_database_list(
            load_valid_records(run, lake, "db_list")
        )
        archives = materialize(archives, "archives")
        if not metrics.get["archives"]:
            run.error(f"the backup bucket {bucket} is empty")
        return run.table("selection", backups.select_dumps(archives, databases))


def create_database_users(lake: Lake, output_dir: str) -> DataFrame:
    """Plan creating the listed users in restored databases; report rejected records separately.

    Passwords are never written to the output. Consumers of the plan look them up by each user's
    source file and line number.
    """
    databases = backups.parse_database_list(parse_list_records(lake.lines("db_list")))
    should_create = col("status") == "create"
    with Run(lake.spark, output_dir) as run:
        user_records = backups.database_users(
            load_valid_records(run, lake, "db_users"), databases
        )
        user_records = run.table("records", user_records)
        run.parquet("users", user_records.filter(should_create).drop("status"))
        run.report("refused_records", user_records.filter(~should_create).drop("role"))
    return user_records


def restore_indices(
    lake: Lake,
    output_dir: str,
    *,
    repositories: Names = "",
    snapshot: str | None = None,
    keep_hidden: bool = False,
) -> DataFrame:
    """Write a restore request for each search repository's latest or specified snapshot."""
    with Run(lake.spark, output_dir) as run:
        pages = load_valid_pages(run, lake, "index_snapshots", repositories)
        selected_snapshots = backups.get_latest_index_snapshots(pages, snapshot)
        requests = backups.build_index_restore_requests(
            selected_snapshots, keep_hidden=keep_hidden
        )
        return run.table("restore_requests", requests)
