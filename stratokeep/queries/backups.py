"""Queries for restoring from the main vault, database dumps and search snapshots."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import backups
from stratokeep.plans import backups as jobs
from stratokeep.sources.csv_lists import parse_list_records
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

VAULT = "vault-main"
DUMP_BUCKET = "docstore-dumps-prod-1006"


def _load_restore_targets(lake: Lake) -> DataFrame:
    return backups.parse_restore_targets(parse_list_records(lake.lines("resource_map")))


def select_recovery_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery point to restore for each backed-up resource, with its creation time."""
    recovery_points = backups.get_first_recovery_points(
        Lake(spark, data_dir).table("recovery_points"), VAULT
    )
    return recovery_points.select(
        "resource_name", "resource_type", "recovery_point_arn", "created_at"
    )


def backup_restore_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a restore job for each listed resource from its first completed recovery point."""
    return jobs.restore_backups(
        Lake(spark, data_dir), new_folder(spark, "restores"), vault=VAULT
    )


def restore_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service-specific settings for each planned restore."""
    lake = Lake(spark, data_dir)
    restore_jobs = backups.build_restore_jobs(
        _load_restore_targets(lake), lake.table("recovery_points"), VAULT
    )
    return backups.explode_metadata(restore_jobs)


def missing_restore_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed resources that have no usable recovery point, with the reason."""
    lake = Lake(spark, data_dir)
    return backups.find_missing_restore_targets(
        _load_restore_targets(lake), lake.table("recovery_points"), VAULT
    )


def database_dump_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump archives needed to restore the listed databases."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "dumps")
    return jobs.select_database_dumps(lake, output_dir, bucket=DUMP_BUCKET)


def database_user_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the database user lists and whether the user should be created."""
    return jobs.create_database_users(
        Lake(spark, data_dir), new_folder(spark, "database-users")
    )


def restorable_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indices that would be restored from each search snapshot."""
    return backups.get_restorable_indices(
        Lake(spark, data_dir).pages("index_snapshots")
    )


def latest_index_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search repository's latest snapshot and its completion state."""
    pages = Lake(spark, data_dir).pages("index_snapshots")
    return backups.get_latest_index_snapshots(pages).drop("indices")


def restore_latest_index_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request to restore each search repository's latest snapshot, excluding hidden indices."""
    return jobs.restore_indices(
        Lake(spark, data_dir), new_folder(spark, "index-restores")
    )
