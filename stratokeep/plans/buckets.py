"""Jobs that plan undeletes and tag-based bucket configuration changes."""

from pyspark.sql import DataFrame

from stratokeep.arguments import Names
from stratokeep.operators import buckets, recovery_setup, versions
from stratokeep.sinks.runs import Run
from stratokeep.sources.event_log import producer_columns
from stratokeep.sources.lake import Lake
from stratokeep.storage import materialize


def _load_tagged_buckets(lake: Lake, tag_key: str, tag_value: str) -> DataFrame:
    return buckets.filter_buckets_by_tag(
        lake.table("storage_buckets"), tag_key, tag_value
    )


def list_versioned_buckets(
    lake: Lake, output_dir: str, *, exclude: Names = buckets.NON_DATA_NAMES
) -> DataFrame:
    """List the versioned buckets whose names contain none of the substrings in ``exclude``."""
    bucket_names = buckets.get_versioned_data_buckets(
        lake.table("storage_buckets"), exclude
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("buckets", bucket_names)


def set_versioning(
    lake: Lake, output_dir: str, *, command: str, tag_key: str, tag_value: str
) -> DataFrame:
    """Plan versioning changes for tagged buckets; ``command`` is 'enable' or 'disable'."""
    plan = buckets.build_versioning_plan(
        _load_tagged_buckets(lake, tag_key, tag_value), command
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("plan", plan)


def set_notifications(
    lake: Lake, output_dir: str, *, command: str, tag_key: str, tag_value: str
) -> DataFrame:
    """Plan notification changes for tagged buckets; ``command`` is 'enable' or 'disable'."""
    plan = buckets.build_notification_plan(
        _load_tagged_buckets(lake, tag_key, tag_value), command
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("plan", plan)


def add_inventory(
    lake: Lake,
    output_dir: str,
    *,
    tag_key: str,
    tag_value: str,
    inventory_id: str,
    destination: str,
    prefix: str = "inventory",
    mode: str = "All",
) -> DataFrame:
    """Plan a weekly inventory of tagged buckets and the required destination bucket policy."""
    tagged_buckets = _load_tagged_buckets(lake, tag_key, tag_value)
    plan = buckets.build_add_inventory_plan(
        tagged_buckets, inventory_id, destination, prefix, mode
    )
    grants = buckets.build_inventory_delivery_grants(tagged_buckets, destination)
    with Run(lake.spark, output_dir) as run:
        run.parquet("destination_grants", grants)
        run.parquet(
            "destination_policy", buckets.build_inventory_destination_policy(grants)
        )
        return run.table("plan", plan)


def remove_inventory(
    lake: Lake, output_dir: str, *, tag_key: str, tag_value: str, inventory_id: str
) -> DataFrame:
    """Plan removing an inventory configuration from tagged buckets."""
    plan = buckets.build_remove_inventory_plan(
        _load_tagged_buckets(lake, tag_key, tag_value), inventory_id
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("plan", plan)


def set_up_recovery(
    lake: Lake,
    output_dir: str,
    *,
    tag_key: str,
    tag_value: str,
    inventory_id: str,
    destination: str,
) -> DataFrame:
    """Plan the remaining setup steps, in order, to make tagged buckets recoverable.

    Also writes seed events for the log as JSON lines and, if needed, a policy that allows the
    buckets' accounts to deliver inventories to the destination.
    """
    tagged_buckets = _load_tagged_buckets(lake, tag_key, tag_value)
    object_versions = lake.table("object_versions")
    event_log = lake.table("object_events")
    seed_events = materialize(
        recovery_setup.seed_events(tagged_buckets, object_versions, event_log), "seeds"
    )
    grants = buckets.build_inventory_delivery_grants(tagged_buckets, destination)
    with Run(lake.spark, output_dir) as run:
        run.json_lines("seed_events", seed_events.select(producer_columns(seed_events)))
        if policy := buckets.build_inventory_destination_policy(grants).first():
            run.text("destination_policy.json", policy.policy_json)
        steps = recovery_setup.plan_setup_steps(
            tagged_buckets, seed_events, inventory_id, destination
        )
        return run.table("plan", steps)


def undelete(
    lake: Lake, output_dir: str, *, bucket_names: Names = "", current_only: bool = False
) -> DataFrame:
    """Plan removing delete markers in ``bucket_names`` (default: all); report unversioned buckets.

    ``current_only`` limits the plan to markers that are an object's latest version.
    """
    selected_buckets = buckets.select_buckets(
        lake.table("storage_buckets"), bucket_names
    )
    object_versions = buckets.select_buckets(
        lake.table("object_versions"), bucket_names
    )
    find_markers = versions.hiding_markers if current_only else versions.delete_markers
    candidate_buckets = selected_buckets.join(
        object_versions.select("bucketname").distinct(), "bucketname", "full"
    )
    with Run(lake.spark, output_dir) as run:
        run.report(
            "refused_buckets", buckets.get_unversioned_buckets(candidate_buckets)
        )
        return run.table("plan", find_markers(object_versions, selected_buckets))
