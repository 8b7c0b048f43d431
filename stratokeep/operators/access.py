"""Access revocation for credentials, users and single sign-on (SSO) assignments."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from stratokeep.arguments import Names, validate_choice, parse_name_list
from stratokeep.functions.text import null_string
from stratokeep.operators.keyed import aggregate_by
from stratokeep.operators.salting import HotKeys
from stratokeep.sources.csv_lists import field
from stratokeep.sources.listings import explode_page_entries
from stratokeep.storage import materialize

CREDENTIAL_KINDS = ["access_key", "ssh_key", "codecommit", "console"]
CREDENTIAL_COMMANDS = [*CREDENTIAL_KINDS, "all"]


class _OffboardingStep(NamedTuple):
    action: str
    holding: str
    only_to_delete_user: bool = False


# Listed in execution order: a user can only be deleted once nothing references them.
_OFFBOARDING_STEPS = [
    _OffboardingStep("deactivate_access_key", "access_key"),
    _OffboardingStep("delete_access_key", "access_key", True),
    _OffboardingStep("delete_login_profile", "console"),
    _OffboardingStep("deactivate_ssh_key", "ssh_key"),
    _OffboardingStep("delete_ssh_key", "ssh_key", True),
    _OffboardingStep("deactivate_service_credential", "codecommit"),
    _OffboardingStep("delete_service_credential", "codecommit", True),
    _OffboardingStep("deactivate_mfa", "mfa"),
    _OffboardingStep("delete_virtual_mfa", "virtual_mfa", True),
    _OffboardingStep("detach_policy", "attached_policy", True),
    _OffboardingStep("delete_inline_policy", "inline_policy", True),
    _OffboardingStep("leave_group", "group", True),
    _OffboardingStep("delete_user", "user", True),
]


def _entitlement_ids_by_kind() -> dict[str, Column]:
    """Map each entitlement kind to an array column of its ids. Singletons use a null id."""
    codecommit = F.filter(
        "service_credentials", lambda cred: cred.service == "codecommit"
    )
    return {
        "access_key": col("access_keys.credential_id"),
        "ssh_key": col("ssh_keys.credential_id"),
        "codecommit": codecommit["credential_id"],
        "console": when(col("has_login_profile"), array(null_string())),
        "mfa": col("mfa_serials"),
        "virtual_mfa": F.filter("mfa_serials", lambda serial: serial.contains("mfa/")),
        "attached_policy": col("attached_policies"),
        "inline_policy": col("inline_policies"),
        "group": col("group_names"),
        "user": array(null_string()),
    }


def _build_task_struct(targets: Column, **literals: str | int) -> Column:
    fields = [lit(value).alias(name) for name, value in literals.items()]
    return struct(*fields, targets.alias("targets"))


def _explode_task_targets(users: DataFrame, tasks: Column) -> DataFrame:
    """Explode tasks into one row per user, task and distinct ``target``."""
    return (
        users.select("user_name", inline(tasks))
        .withColumn("target", explode(array_distinct("targets")))
        .drop("targets")
    )


def parse_user_names(records: DataFrame) -> DataFrame:
    """Return the distinct, non-empty user names from user list records."""
    user_names = records.select(
        coalesce(field("user"), field("username")).alias("user_name")
    )
    return user_names.filter(col("user_name") != "").distinct()


def build_offboarding_plan(
    user_names: DataFrame, users: DataFrame, *, delete: bool = False
) -> DataFrame:
    """Return numbered steps to revoke the named users' access or, with ``delete``, delete them.

    A name with no matching user gets a single step 0, 'unknown_user'.
    """
    entitlement_ids = _entitlement_ids_by_kind()
    steps = [
        step for step in _OFFBOARDING_STEPS if delete or not step.only_to_delete_user
    ]
    tasks = [
        _build_task_struct(
            entitlement_ids[step.holding], step=step_number, action=step.action
        )
        for step_number, step in enumerate(steps, start=1)
    ]
    unknown_user_task = _build_task_struct(
        entitlement_ids["user"], step=0, action="unknown_user"
    )
    requested_users = user_names.join(
        users.withColumn("known", lit(True)), "user_name", "left"
    )
    user_tasks = when(col("known"), array(*tasks)).otherwise(array(unknown_user_task))
    return _explode_task_targets(requested_users, user_tasks)


def build_credential_plan(
    users: DataFrame,
    command: str,
    *,
    user_name: str | None = None,
    delete: bool = False
) -> DataFrame:
    """Return the actions for a credential command, for one user or all users.

    ``command`` is a credential kind, or 'all' for every kind. Keys are deactivated, and a
    single-kind command also deletes them if ``delete`` is set. Console access can only be deleted.
    """
    validate_choice("the command", command, CREDENTIAL_COMMANDS)
    if user_name is not None:
        users = users.filter(col("user_name") == user_name)
    key_actions = (
        ["deactivate", "delete"] if delete and command != "all" else ["deactivate"]
    )
    entitlement_ids = _entitlement_ids_by_kind()
    tasks = [
        _build_task_struct(entitlement_ids[kind], kind=kind, action=action)
        for kind in (CREDENTIAL_KINDS if command == "all" else [command])
        for action in (["delete"] if kind == "console" else key_actions)
    ]
    return _explode_task_targets(users, array(*tasks)).select(
        lit(command).alias("command"), "user_name", "kind", "target", "action"
    )


def get_direct_user_assignments(pages: DataFrame, permission_sets: Names) -> DataFrame:
    """Return the distinct assignments of the given permission sets to users, excluding groups."""
    return (
        explode_page_entries(pages)
        .filter(col("PrincipalType") == "USER")
        .filter(col("PrincipalId").isNotNull())
        .filter(col("PermissionSetArn").isin(parse_name_list(permission_sets)))
        .select(
            col("scope_id").alias("account_id"),
            col("PermissionSetArn").alias("permission_set_arn"),
            col("PrincipalId").alias("principal_id"),
        )
        .distinct()
    )


def compute_effective_access(
    assignment_pages: DataFrame, membership_pages: DataFrame, user_pages: DataFrame
) -> DataFrame:
    """Return one row per account, permission set and user, with ``direct`` and ``group_count``.

    Users missing from the directory are kept with a null ``user_name``. The join fans out each
    group assignment to every member, so very large groups are salted to avoid skew.
    """
    assignments = explode_page_entries(assignment_pages).select(
        col("scope_id").alias("account_id"),
        col("PermissionSetArn").alias("permission_set_arn"),
        col("PrincipalType").alias("type"),
        col("PrincipalId").alias("principal"),
    )
    assignments = assignments.filter(
        "permission_set_arn != '' AND principal != ''"
    ).distinct()
    members = explode_page_entries(membership_pages).select(
        col("scope_id").alias("group_id"), col("MemberId.UserId").alias("user_id")
    )
    members = materialize(members.filter("user_id != ''").distinct(), "members")

    key_cols = ["account_id", "permission_set_arn", "user_id"]
    principal_type = col("type")
    direct_grants = assignments.filter(principal_type == "USER").withColumnRenamed(
        "principal", "user_id"
    )
    group_grants = HotKeys.find(members, "group_id").join(
        members,
        assignments.filter(principal_type == "GROUP"),
        "group_id",
        "principal",
        "user_id",
    )
    grants = direct_grants.unionByName(group_grants.drop("group_id"))
    entitlements = grants.groupBy(key_cols).agg(
        bool_or(principal_type == "USER").alias("direct"),
        count_if(principal_type == "GROUP").alias("group_count"),
    )
    users = explode_page_entries(user_pages).withColumnRenamed("UserId", "user_id")
    user_names = aggregate_by(users, ["user_id"], F.min("UserName").alias("user_name"))
    access_df = entitlements.join(user_names, "user_id", "left")
    return access_df.select(*key_cols, "user_name", "direct", "group_count")


def with_removal_outcome(access_df: DataFrame, permission_sets: Names) -> DataFrame:
    """Add ``after_removal``, the outcome of removing direct assignments of ``permission_sets``.

    Rows with no assignment to remove are 'unaffected'. The rest are 'kept' if a group still grants
    the permission set, and 'lost' otherwise.
    """
    is_removed = col("direct") & col("permission_set_arn").isin(
        parse_name_list(permission_sets)
    )
    outcome = when(~is_removed, "unaffected").when(col("group_count") > 0, "kept")
    return access_df.withColumn("after_removal", outcome.otherwise("lost"))
