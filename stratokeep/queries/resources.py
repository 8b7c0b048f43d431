"""Queries for resources, parameters and batch jobs across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import resources
from stratokeep.plans import resources as jobs
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

JOB_CUTOFF = "2024-01-15"


def cancel_stale_batch_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation requests for pending storage batch jobs created before the cutoff."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "stale-jobs")
    return jobs.cancel_stale_batch_jobs(lake, output_dir, cutoff_date=JOB_CUTOFF)


def stale_batch_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending batch jobs per account, and how many of them are stale."""
    return resources.summarize_stale_batch_jobs(
        Lake(spark, data_dir).pages("batch_jobs"), JOB_CUTOFF
    )


def resources_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform and payments teams' production and staging instances and file systems."""
    return resources.filter_resources_by_tags(
        Lake(spark, data_dir).table("cloud_resources"),
        tags={"Environment": ["prod", "staging"], "Team": ["platform", "payments"]},
        types=["ec2:instance", "elasticfilesystem:file-system"],
    )


def find_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production parameters whose value contains the main database host."""
    pages = Lake(spark, data_dir).pages("parameters")
    return resources.find_parameters(pages, "/prod", "db-main.internal.example")
