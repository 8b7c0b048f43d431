"""Plan the setup steps that make buckets recoverable, in dependency order.

Versioning is enabled first so that every logged change produces a version. Notifications are
enabled before the log is seeded so that no change is missed in between. Delivery grants precede
inventories because an inventory is rejected unless its destination permits delivery.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stratokeep.operators import buckets, versions


def seed_events(
    selected_buckets: DataFrame, listing: DataFrame, events: DataFrame
) -> DataFrame:
    """Build creation events for unlogged live objects in buckets that are about to be versioned."""
    versioned_buckets = selected_buckets.withColumn("versioning_status", lit("Enabled"))
    return versions.build_bootstrap_events(listing, events, versioned_buckets)


def plan_setup_steps(
    selected_buckets: DataFrame,
    bootstrap_events: DataFrame,
    inventory_id: str,
    destination: str,
) -> DataFrame:
    """Return each bucket's required steps as step, action, bucketname, account_id and item_count.

    For seeding, ``item_count`` is the bucket's number of ``bootstrap_events``. Grants apply to the
    destination bucket, have one row per account, and count the source buckets they authorize.
    """
    seed_counts = bootstrap_events.groupBy("bucketname").agg(
        count("*").alias("item_count")
    )
    grants = buckets.build_inventory_delivery_grants(
        selected_buckets, destination
    ).select(
        col("destination").alias("bucketname"),
        col("source_account").alias("account_id"),
        col("source_buckets").alias("item_count"),
    )
    source_buckets = selected_buckets.filter(col("bucketname") != destination)
    targets_by_action = {
        "enable_versioning": selected_buckets.filter(~buckets.is_versioned()),
        "enable_notifications": selected_buckets.filter(
            ~buckets.has_notifications_enabled()
        ),
        "seed_log": selected_buckets.join(seed_counts, "bucketname"),
        "grant_delivery": grants,
        "add_inventory": source_buckets.filter(~buckets.has_inventory(inventory_id)),
    }
    null_item_count = lit(None).cast("bigint").alias("item_count")
    steps = [
        targets.select(
            lit(step).alias("step"),
            lit(action).alias("action"),
            "bucketname",
            "account_id",
            "item_count" if "item_count" in targets.columns else null_item_count,
        )
        for step, (action, targets) in enumerate(targets_by_action.items(), start=1)
    ]
    return reduce(DataFrame.union, steps)
