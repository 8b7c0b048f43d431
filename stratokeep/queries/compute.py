"""Queries for instance hardening and container image replication to the standby site."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.plans import compute as jobs
from stratokeep.queries.settings import PRIMARY_REGION, STANDBY_REGION
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder


def instance_token_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed instance needs an update to require metadata service tokens."""
    return jobs.require_session_tokens(
        Lake(spark, data_dir), new_folder(spark, "tokens")
    )


def image_replication_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary-region image tag with its replication status in the standby region."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "images")
    return jobs.replicate_images(
        lake,
        output_dir,
        source_region=PRIMARY_REGION,
        replica_region=STANDBY_REGION,
        all_tags=True,
    )
