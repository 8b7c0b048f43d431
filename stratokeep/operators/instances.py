"""Plan the changes needed to require session tokens for the instance metadata service (IMDSv2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, when

from stratokeep.operators.keyed import last_per_key, with_found_flag
from stratokeep.operators.salting import HotKeys

# Hardened instance settings: the metadata endpoint stays enabled but requires a token.
_TARGET_SETTINGS = {"tokens": "required", "endpoint": "enabled"}


def parse_instance_ids(lines_df: DataFrame) -> DataFrame:
    """Return the distinct instance IDs from plain-text lines, trimming spaces and tabs."""
    ids_df = lines_df.select(btrim("line", lit(" \t")).alias("instance_id"))
    return ids_df.filter(col("instance_id") != "").distinct()


def build_metadata_token_plan(
    ids_df: DataFrame, resources_df: DataFrame, scans_df: DataFrame
) -> DataFrame:
    """Classify each ID as 'unknown', 'unchanged' or 'modify', with current and target settings.

    Only the latest scan of each instance is used, even if it returned no settings.
    """
    current_settings = [
        col(f"options.http_{name}").alias(f"current_{name}")
        for name in _TARGET_SETTINGS
    ]
    scans_df = scans_df.select("instance_id", "scanned_at", *current_settings)
    latest_scans_df = last_per_key(scans_df, ["instance_id"], ["scanned_at"])
    instances_df = resources_df.filter(col("resource_type") == "ec2:instance").select(
        "resource_id"
    )
    # The input IDs are distinct, so there are no hot keys.
    flagged_df = with_found_flag(
        ids_df, "instance_id", instances_df, "exists", HotKeys()
    )
    tokens_required, endpoint_enabled = (
        col(f"current_{name}") == value for name, value in _TARGET_SETTINGS.items()
    )
    status = when(~col("exists"), "unknown").when(
        tokens_required & endpoint_enabled, "unchanged"
    )
    status = status.otherwise("modify")
    return flagged_df.join(latest_scans_df, "instance_id", "left").select(
        "instance_id",
        status.alias("status"),
        *[f"current_{name}" for name in _TARGET_SETTINGS],
        *[
            when(status == "modify", _TARGET_SETTINGS[name]).alias(f"target_{name}")
            for name in _TARGET_SETTINGS
        ],
    )
