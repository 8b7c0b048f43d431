"""Jobs that write import lists for infrastructure-as-code."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stratokeep.arguments import Names
from stratokeep.operators import imports
from stratokeep.plans.inputs import load_valid_pages, load_valid_records
from stratokeep.sinks.runs import Run
from stratokeep.sources.lake import Lake
from stratokeep.storage import materialize

IMPORT_LIST = "imports.csv"


def _names(run: Run, lake: Lake, name_column: int, delimiter: str) -> DataFrame:
    records = load_valid_records(run, lake, "sso_user_list", delimiter=delimiter)
    return imports.parse_user_names(records, name_column)


def import_directory_users(
    lake: Lake,
    output_dir: str,
    *,
    resource: str,
    stores: Names = "",
    name_column: int = 0,
    delimiter: str = ",",
) -> DataFrame:
    """List the import address and ID of each user in the CSV lists, optionally filtered by store."""
    with Run(lake.spark, output_dir) as run:
        user_names = _names(run, lake, name_column, delimiter)
        directory_pages = load_valid_pages(run, lake, "identity_users", stores)
        users = run.table(
            "users",
            imports.build_user_import_ids(user_names, directory_pages, resource),
        )
        run.csv(
            IMPORT_LIST,
            users.filter("found").select("address", "import_id"),
            header=True,
        )
    return users


def import_group_memberships(
    lake: Lake,
    output_dir: str,
    *,
    resource: str,
    stores: Names = "",
    groups: Names = "",
    name_column: int = 0,
    delimiter: str = ",",
) -> DataFrame:
    """List membership import addresses and IDs for listed users, optionally filtered by group."""
    with Run(lake.spark, output_dir) as run:
        memberships = imports.build_membership_import_ids(
            _names(run, lake, name_column, delimiter),
            load_valid_pages(run, lake, "identity_users", stores),
            load_valid_pages(run, lake, "group_memberships", groups),
            resource,
        )
        memberships = run.table("memberships", memberships)
        matched_memberships = memberships.filter(col("status") == "ok")
        run.csv(
            IMPORT_LIST,
            matched_memberships.select("group_id", "address", "import_id"),
            header=True,
        )
    return memberships


def import_security_group_rules(
    lake: Lake, output_dir: str, *, resource: str
) -> DataFrame:
    """List the import address and ID of each valid security group rule, and report invalid ones."""
    with Run(lake.spark, output_dir) as run:
        rules = _validate_rules(run, load_valid_records(run, lake, "sg_rules"))
        run.csv(IMPORT_LIST, imports.rule_imports(rules, resource), header=True)
    return rules


def import_everything(
    lake: Lake,
    output_dir: str,
    *,
    user_resource: str,
    membership_resource: str,
    rule_resource: str,
) -> DataFrame:
    """Write one import list for the listed users, their memberships and the security group rules.

    Each group's memberships use a separate resource, ``{membership_resource}_{group}``.
    Unknown users and invalid rules are reported with a reason.
    """
    with Run(lake.spark, output_dir) as run:
        user_names = materialize(_names(run, lake, 0, ","), "names")
        directory_pages = load_valid_pages(run, lake, "identity_users")
        users = run.table(
            "users",
            imports.build_user_import_ids(user_names, directory_pages, user_resource),
        )
        reason = lit("unknown_user").alias("reason")
        run.report(
            "unknown_users", users.filter(~col("found")).select("user_name", reason)
        )
        memberships = imports.build_membership_import_ids(
            user_names,
            directory_pages,
            load_valid_pages(run, lake, "group_memberships"),
            membership_resource,
        )
        rules = load_valid_records(run, lake, "sg_rules", report="unusable_rule_lines")
        imports_by_kind = {
            "user": users.filter("found").select("address", "import_id"),
            "membership": imports.build_membership_imports_by_group(
                memberships, membership_resource
            ),
            "rule": imports.rule_imports(_validate_rules(run, rules), rule_resource),
        }
        labelled_imports = [
            df.select(lit(kind).alias("kind"), "*")
            for kind, df in imports_by_kind.items()
        ]
        plan = run.table("plan", reduce(DataFrame.union, labelled_imports))
        run.csv(IMPORT_LIST, plan.drop("kind"), header=True)
    return plan


def _validate_rules(run: Run, records: DataFrame) -> DataFrame:
    rules = run.table("rules", imports.build_rule_import_ids(records))
    run.report(
        "invalid_rules", rules.filter(col("error").isNotNull()).drop("import_id")
    )
    return rules
