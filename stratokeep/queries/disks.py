"""Queries for lineage, cleanup and migration of block volumes and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import disks
from stratokeep.plans import disks as jobs
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder


def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each snapshot's volume, AMI and instance still exist."""
    return jobs.report_snapshots(
        Lake(spark, data_dir), new_folder(spark, "snapshot-report")
    )


def snapshot_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots to delete, excluding backups, copies and those used by an existing AMI."""
    return jobs.clean_up_snapshots(
        Lake(spark, data_dir), new_folder(spark, "snapshot-cleanup")
    )


def volume_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unattached volumes, flagged as deletable if the source snapshot is missing or unset."""
    return jobs.clean_up_volumes(
        Lake(spark, data_dir), new_folder(spark, "volume-cleanup")
    )


def reclaimable_disk_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the storage that snapshot and volume cleanup would free, by account and region."""
    return disks.summarize_reclaimable_storage(
        *jobs.load_disk_inventories(Lake(spark, data_dir))
    )


def disk_cleanup_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned volumes and snapshots in a cascading cleanup, with their deletion order."""
    return disks.plan_cleanup_cascade(
        *jobs.load_disk_inventories(Lake(spark, data_dir))
    )


def snapshot_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the oldest existing ancestor of each snapshot."""
    lake = Lake(spark, data_dir)
    return disks.find_snapshot_roots(
        lake.table("disk_snapshots"), lake.table("disk_volumes")
    )


def gp2_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attached gp2 volumes with their IOPS and instances."""
    return jobs.report_gp2_volumes(
        Lake(spark, data_dir), new_folder(spark, "gp2-report")
    )


def gp3_migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to migrate gp2 volumes attached to production instances to gp3."""
    return jobs.migrate_to_gp3(
        Lake(spark, data_dir), new_folder(spark, "gp3"), environment="prod"
    )
