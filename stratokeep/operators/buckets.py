"""Filter buckets and plan the configuration changes that make them recoverable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    lower,
    sort_array,
    struct,
    to_json,
)

from stratokeep.arguments import Names, validate_choice, parse_name_list
from stratokeep.functions.tags import matches_tags
from stratokeep.functions.text import contains_any, null_string
from stratokeep.sources.inventory import INVENTORY_MODES

# Name substrings that identify buckets with no data worth recovering.
NON_DATA_NAMES = ("website", "src", "source")

# Target versioning status and notification configuration for each command.
_VERSIONING_TARGETS = {"enable": "Enabled", "disable": "Suspended"}
_NOTIFICATION_TARGETS = {"enable": '{"EventBridgeConfiguration":{}}', "disable": "{}"}

_REPORT_SETTINGS = [
    "destination",
    "report_prefix",
    "included_versions",
    "report_format",
    "frequency",
]


def versioning_status() -> Column:
    """Return a bucket's versioning status, or 'NotEnabled' if it was never set."""
    return coalesce("versioning_status", lit("NotEnabled"))


def is_versioned() -> Column:
    """Return whether a bucket currently has versioning enabled."""
    return col("versioning_status").eqNullSafe("Enabled")


def has_notifications_enabled() -> Column:
    """Return whether a bucket sends notifications to the event log."""
    return coalesce("notifications_on", lit(False))


def select_buckets(
    df: DataFrame, include: Names = "", exclude: Names = ""
) -> DataFrame:
    """Filter to buckets that are in ``include`` (all, if it is empty) and not in ``exclude``."""
    include = parse_name_list(include)
    exclude = parse_name_list(exclude)
    if include:
        df = df.filter(col("bucketname").isin(include))
    return df.filter(~col("bucketname").isin(exclude)) if exclude else df


def filter_buckets_by_tag(
    buckets: DataFrame, tag_key: str, tag_value: str
) -> DataFrame:
    """Return buckets with a tag that exactly matches the given key and value."""
    return buckets.filter(matches_tags(col("tags"), {tag_key: tag_value}))


def get_versioned_data_buckets(
    buckets: DataFrame, exclude: Names = NON_DATA_NAMES
) -> DataFrame:
    """Return versioned bucket names that contain no ``exclude`` substring (case-insensitive)."""
    is_excluded = contains_any(
        lower("bucketname"), [part.lower() for part in parse_name_list(exclude)]
    )
    return buckets.filter(is_versioned() & ~is_excluded).select("bucketname")


def get_unversioned_buckets(buckets: DataFrame) -> DataFrame:
    """Return unversioned buckets and their status; jobs that need versioning must reject them."""
    status = versioning_status().alias("versioning_status")
    return buckets.filter(~is_versioned()).select("bucketname", status)


def filter_to_versioned_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return rows whose bucket is in ``buckets`` and has versioning enabled."""
    return df.join(buckets.filter(is_versioned()), "bucketname", "left_semi")


def build_versioning_plan(buckets: DataFrame, command: str) -> DataFrame:
    """Plan each bucket's versioning change for an 'enable' or 'disable' command."""
    target = _VERSIONING_TARGETS[
        validate_choice("the command", command, _VERSIONING_TARGETS)
    ]
    return buckets.select(
        "bucketname",
        versioning_status().alias("current_status"),
        lit(target).alias("target_status"),
        (versioning_status() != target).alias("changed"),
    )


def build_notification_plan(buckets: DataFrame, command: str) -> DataFrame:
    """Plan each bucket's notification change for an 'enable' or 'disable' command."""
    validate_choice("the command", command, _NOTIFICATION_TARGETS)
    return buckets.select(
        "bucketname",
        lit(command).alias("action"),
        lit(_NOTIFICATION_TARGETS[command]).alias("configuration"),
        has_notifications_enabled().alias("was_on"),
        (has_notifications_enabled() != (command == "enable")).alias("changed"),
    )


def build_add_inventory_plan(
    buckets: DataFrame, inventory_id: str, destination: str, prefix: str, mode: str
) -> DataFrame:
    """Plan a weekly CSV inventory for each non-destination bucket, marked skipped if it exists."""
    settings = [
        lit(destination),
        concat(lit(f"{prefix}/"), "bucketname"),
        lit(validate_choice("the inventory mode", mode, INVENTORY_MODES)),
        lit("CSV"),
        lit("Weekly"),
    ]
    return buckets.filter(col("bucketname") != destination).select(
        "bucketname",
        lit("add").alias("action"),
        has_inventory(inventory_id).alias("skipped"),
        *[
            value.alias(name)
            for name, value in zip(_REPORT_SETTINGS, settings, strict=True)
        ],
    )


def build_remove_inventory_plan(buckets: DataFrame, inventory_id: str) -> DataFrame:
    """Plan the removal of an inventory from each bucket, marked skipped if it does not exist."""
    return buckets.select(
        "bucketname",
        lit("remove").alias("action"),
        (~has_inventory(inventory_id)).alias("skipped"),
        *[null_string().alias(name) for name in _REPORT_SETTINGS],
    )


def has_inventory(inventory_id: str) -> Column:
    """Return whether a bucket has an inventory with the given ID."""
    return coalesce(array_contains("inventory_ids", inventory_id), lit(False))


def build_inventory_delivery_grants(buckets: DataFrame, destination: str) -> DataFrame:
    """Build the grant each source account needs to deliver inventory reports to the destination."""
    return (
        buckets.filter(col("bucketname") != destination)
        .groupBy(col("account_id").alias("source_account"))
        .agg(count("*").alias("source_buckets"))
        .select(
            lit(destination).alias("destination"),
            "source_account",
            lit("s3:PutObject").alias("allowed_action"),
            "source_buckets",
        )
    )


def build_inventory_destination_policy(grants: DataFrame) -> DataFrame:
    """Build the report delivery ``policy_json`` from ``build_inventory_delivery_grants`` output.

    A bucket has only one policy, so its source accounts are collected into a list. The list stays
    small because an organisation has few accounts.
    """

    def build_struct(**fields) -> Column:
        return struct(*[lit(value).alias(name) for name, value in fields.items()])

    accounts = sort_array(collect_list("source_account"))
    statement = build_struct(
        Sid="S3InventoryPolicy",
        Effect="Allow",
        Principal=build_struct(Service="s3.amazonaws.com"),
        Action=col("allowed_action"),
        Resource=format_string("arn:aws:s3:::%s/*", "destination"),
        Condition=build_struct(
            StringEquals=build_struct(**{"aws:SourceAccount": accounts}),
            ArnLike=build_struct(**{"aws:SourceArn": "arn:aws:s3:::*"}),
        ),
    )
    policy = to_json(build_struct(Version="2012-10-17", Statement=array(statement)))
    policies = grants.groupBy("destination", "allowed_action").agg(
        policy.alias("policy_json")
    )
    return policies.drop("allowed_action")
