"""Queries that build infrastructure-as-code import lists."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.plans import imports as jobs
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

USER_RESOURCE = "directory_user.people"
RULE_RESOURCE = "security_group_rule.rules"


def identity_user_import_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import address and ID of each listed directory user."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "user-imports")
    return jobs.import_directory_users(lake, output_dir, resource=USER_RESOURCE)


def group_membership_import_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import address and ID of each group membership for the listed users."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "membership-imports")
    return jobs.import_group_memberships(
        lake, output_dir, resource="directory_membership.members"
    )


def sg_rule_import_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import ID or validation error for each listed security group rule."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "rule-imports")
    return jobs.import_security_group_rules(lake, output_dir, resource=RULE_RESOURCE)


def infrastructure_import_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined import list of the listed users, their group memberships and valid rules."""
    return jobs.import_everything(
        Lake(spark, data_dir),
        new_folder(spark, "imports"),
        user_resource=USER_RESOURCE,
        membership_resource="directory_membership.group",
        rule_resource=RULE_RESOURCE,
    )
