"""Jobs for block volumes and snapshots."""

from pyspark.sql import DataFrame

from stratokeep.operators import disks
from stratokeep.sinks.runs import Run
from stratokeep.sources.csv_format import csv_reader
from stratokeep.sources.lake import Lake


def load_disk_inventories(lake: Lake) -> list[DataFrame]:
    """Load the snapshot, volume and resource tables in the order the disk operators expect."""
    return [
        lake.table(name)
        for name in ["disk_snapshots", "disk_volumes", "cloud_resources"]
    ]


def report_snapshots(lake: Lake, output_dir: str) -> DataFrame:
    """Write a CSV report of whether each snapshot's volume, image and instance still exist."""
    report = disks.snapshot_report(*load_disk_inventories(lake))
    with Run(lake.spark, output_dir) as run:
        run.csv("report.csv", report, header=True)
    return csv_reader(lake.spark, report.schema).load(
        run.path("report.csv"), header=True
    )


def clean_up_snapshots(lake: Lake, output_dir: str) -> DataFrame:
    """Plan deleting snapshots not used by any image, excluding backups and copies."""
    plan = disks.find_snapshots_to_delete(
        lake.table("disk_snapshots"), lake.table("cloud_resources")
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("plan", plan)


def clean_up_volumes(lake: Lake, output_dir: str) -> DataFrame:
    """Plan deleting unattached volumes with no source snapshot; return all unattached volumes."""
    volumes = disks.unattached_volumes(
        lake.table("disk_volumes"), lake.table("disk_snapshots")
    )
    with Run(lake.spark, output_dir) as run:
        volumes = run.table("unattached_volumes", volumes)
        run.parquet("plan", volumes.filter("deletable"))
    return volumes


def report_gp2_volumes(lake: Lake, output_dir: str) -> DataFrame:
    """Write the attached gp2 volumes as CSV rows in the format volume_id;iops;instance_id."""
    attachments = disks.get_gp2_attachments(lake.table("disk_volumes"))
    with Run(lake.spark, output_dir) as run:
        run.csv(
            "gp2_volumes.csv",
            attachments.drop("attachment_pos"),
            header=False,
            delimiter=";",
        )
    return attachments


def migrate_to_gp3(lake: Lake, output_dir: str, *, environment: str) -> DataFrame:
    """Plan migrating attached gp2 volumes to gp3 in the given environment (or 'all')."""
    volumes = lake.table("disk_volumes")
    resources = lake.table("cloud_resources")
    with Run(lake.spark, output_dir) as run:
        return run.table(
            "plan", disks.plan_gp3_migration(volumes, resources, environment)
        )


def trace_lineage(lake: Lake, output_dir: str) -> DataFrame:
    """Trace each snapshot's lineage back to its oldest existing ancestor snapshot."""
    roots = disks.find_snapshot_roots(
        lake.table("disk_snapshots"), lake.table("disk_volumes")
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("lineage", roots)


def clean_up_in_cascade(lake: Lake, output_dir: str) -> DataFrame:
    """Plan the ordered, cascading deletions that repeated conservative cleanups would perform."""
    with Run(lake.spark, output_dir) as run:
        return run.table(
            "plan", disks.plan_cleanup_cascade(*load_disk_inventories(lake))
        )
