"""Bucket settings, latest versions and undeletes."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import buckets, versions
from stratokeep.plans import buckets as jobs
from stratokeep.queries.settings import RECOVERY_DISABLED_TAG, RECOVERY_ENABLED_TAG
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

INVENTORY_ID = "weekly-listing"
INVENTORY_BUCKET = "audit-inventory-prod-1007"


def versioned_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versioned buckets, excluding website and source code buckets."""
    return buckets.get_versioned_data_buckets(
        Lake(spark, data_dir).table("storage_buckets")
    )


def buckets_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, account and region of each bucket tagged as recovery-enabled."""
    tagged_df = buckets.filter_buckets_by_tag(
        Lake(spark, data_dir).table("storage_buckets"), **RECOVERY_ENABLED_TAG
    )
    return tagged_df.select("bucketname", "account_id", "region_name")


def bucket_versioning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to enable or suspend versioning based on each bucket's recovery tag."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "versioning")
    enable_df = jobs.set_versioning(
        lake, f"{output_dir}/enable", command="enable", **RECOVERY_ENABLED_TAG
    )
    disable_df = jobs.set_versioning(
        lake, f"{output_dir}/disable", command="disable", **RECOVERY_DISABLED_TAG
    )
    return enable_df.unionByName(disable_df)


def bucket_notification_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to enable or disable notifications based on each bucket's recovery tag."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "notifications")
    enable_df = jobs.set_notifications(
        lake, f"{output_dir}/enable", command="enable", **RECOVERY_ENABLED_TAG
    )
    disable_df = jobs.set_notifications(
        lake, f"{output_dir}/disable", command="disable", **RECOVERY_DISABLED_TAG
    )
    return enable_df.unionByName(disable_df)


def bucket_inventory_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan to add or remove the weekly inventory based on each bucket's recovery tag."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "inventory")
    inventory_config = {"inventory_id": INVENTORY_ID}
    add_df = jobs.add_inventory(
        lake,
        f"{output_dir}/add",
        destination=INVENTORY_BUCKET,
        **inventory_config,
        **RECOVERY_ENABLED_TAG,
    )
    remove_df = jobs.remove_inventory(
        lake, f"{output_dir}/remove", **inventory_config, **RECOVERY_DISABLED_TAG
    )
    return add_df.unionByName(remove_df)


def inventory_delivery_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that need a policy grant to deliver reports to the inventory bucket."""
    tagged_df = buckets.filter_buckets_by_tag(
        Lake(spark, data_dir).table("storage_buckets"), **RECOVERY_ENABLED_TAG
    )
    return buckets.build_inventory_delivery_grants(tagged_df, INVENTORY_BUCKET)


def recovery_setup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered setup steps still required for recovery-enabled buckets."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "recovery-setup")
    inventory_config = {"inventory_id": INVENTORY_ID, "destination": INVENTORY_BUCKET}
    return jobs.set_up_recovery(
        lake, output_dir, **inventory_config, **RECOVERY_ENABLED_TAG
    )


def latest_object_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each object in the version listing."""
    return versions.latest_versions(Lake(spark, data_dir).table("object_versions"))


def undelete_all_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delete markers to remove from versioned buckets."""
    return jobs.undelete(Lake(spark, data_dir), new_folder(spark, "undelete"))


def undelete_current_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current delete markers and the version, if any, that removing each would restore."""
    lake = Lake(spark, data_dir)
    return versions.hiding_markers(
        lake.table("object_versions"), lake.table("storage_buckets")
    )


def undelete_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markers removed and objects restored by a full undelete, per versioned bucket."""
    lake = Lake(spark, data_dir)
    return versions.summarize_undelete(
        lake.table("object_versions"), lake.table("storage_buckets")
    )
