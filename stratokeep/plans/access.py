"""Jobs that plan access revocation."""

from pyspark.sql import DataFrame

from stratokeep.arguments import Names
from stratokeep.operators import access
from stratokeep.plans.inputs import load_valid_pages, load_valid_records
from stratokeep.sinks.runs import Run
from stratokeep.sources.lake import Lake


def offboard_users(lake: Lake, output_dir: str, *, delete: bool = False) -> DataFrame:
    """Plan revoking access for the users in the CSV lists, or deleting them if ``delete`` is set."""
    with Run(lake.spark, output_dir) as run:
        user_names = access.parse_user_names(load_valid_records(run, lake, "user_list"))
        plan = access.build_offboarding_plan(
            user_names, lake.table("iam_users"), delete=delete
        )
        return run.table("plan", plan)


def revoke_credentials(
    lake: Lake,
    output_dir: str,
    *,
    command: str,
    user_name: str | None = None,
    delete: bool = False
) -> DataFrame:
    """Plan revoking credentials by ``command``: access_key, ssh_key, codecommit, console or all."""
    users = lake.table("iam_users")
    plan = access.build_credential_plan(
        users, command, user_name=user_name, delete=delete
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("plan", plan)


def remove_user_assignments(
    lake: Lake, output_dir: str, *, permission_sets: Names, accounts: Names = ""
) -> DataFrame:
    """Plan removing direct user assignments of permission sets in ``accounts`` (default: all)."""
    with Run(lake.spark, output_dir) as run:
        pages = load_valid_pages(run, lake, "account_assignments", accounts)
        return run.table(
            "plan", access.get_direct_user_assignments(pages, permission_sets)
        )


def review_access(lake: Lake, output_dir: str, *, permission_sets: Names) -> DataFrame:
    """Report who has each permission set and who loses it once direct assignments are removed.

    ``permission_sets`` lists the sets whose direct assignments will be removed. Check the reports
    of unreadable pages first: a missing group membership page can make retained access appear lost.
    """
    listing_names = ["account_assignments", "group_memberships", "identity_users"]
    with Run(lake.spark, output_dir) as run:
        effective_access = access.compute_effective_access(
            *[load_valid_pages(run, lake, name) for name in listing_names]
        )
        return run.table(
            "review", access.with_removal_outcome(effective_access, permission_sets)
        )
