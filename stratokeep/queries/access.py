"""Queries for offboarding users and removing credentials and direct assignments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import access
from stratokeep.plans import access as jobs
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

# These permission sets must only be granted through groups.
PRIVILEGED_SETS = [
    "arn:cloud:sso:::permissionSet/admin",
    "arn:cloud:sso:::permissionSet/billing",
]


def disable_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps to revoke all access for the listed users."""
    return jobs.offboard_users(Lake(spark, data_dir), new_folder(spark, "offboarding"))


def delete_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps to delete the listed users."""
    return jobs.offboard_users(
        Lake(spark, data_dir), new_folder(spark, "offboarding"), delete=True
    )


def credential_deactivation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credential command's planned actions for all users, with deletion enabled."""
    users = Lake(spark, data_dir).table("iam_users")
    commands = access.CREDENTIAL_COMMANDS
    plans = [
        access.build_credential_plan(users, command, delete=True)
        for command in commands
    ]
    return reduce(DataFrame.unionByName, plans)


def sso_user_assignment_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct user assignments of privileged permission sets to remove in all accounts."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "assignments")
    return jobs.remove_user_assignments(
        lake, output_dir, permission_sets=PRIVILEGED_SETS
    )


def sso_effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users' access per account and the effect of removing direct privileged assignments."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "access-review")
    return jobs.review_access(lake, output_dir, permission_sets=PRIVILEGED_SETS)
