"""Pre- and post-recovery validation, mostly against the version listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from stratokeep.functions.aggregates import unique_string_at_max
from stratokeep.functions.events import (
    OBJECT_KEY_COLUMNS,
    VERSION_KEY_COLUMNS,
    version_after_event,
    listed_version_id,
    event_sort_key,
    version_sort_key,
)
from stratokeep.operators.buckets import has_notifications_enabled, is_versioned
from stratokeep.operators.keyed import aggregate_by
from stratokeep.operators.versions import live_objects_with_log_flag


def _with_listing(target_versions: DataFrame, versions: DataFrame) -> DataFrame:
    """Add last_modified and size_bytes to each target version; null if its content no longer exists."""
    version_metadata = (
        versions.filter(~col("is_delete_marker"))
        .groupBy(*OBJECT_KEY_COLUMNS, col("version_id").alias("version"))
        .agg(
            F.max("last_modified").alias("last_modified"),
            F.max("size_bytes").alias("size_bytes"),
        )
    )
    return target_versions.join(version_metadata, VERSION_KEY_COLUMNS, "left")


def check_copy_feasibility(copies: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each planned copy's size and whether its version is still ``available``."""
    is_available = col("last_modified").isNotNull().alias("available")
    return _with_listing(copies, versions).select(
        *VERSION_KEY_COLUMNS, is_available, "size_bytes"
    )


def resolve_conflicts_from_listing(
    conflicts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Resolve each conflict to the latest version, using the listing's higher-precision timestamps.

    ``chosen_version`` is null if none of the versions is listed or the latest timestamp is tied.
    """
    conflict_listing = versions.join(
        conflicts.select(OBJECT_KEY_COLUMNS).distinct(), OBJECT_KEY_COLUMNS, "left_semi"
    )
    return aggregate_by(
        _with_listing(conflicts, conflict_listing),
        OBJECT_KEY_COLUMNS,
        count("*").alias("version_count"),
        count("last_modified").alias("listed_count"),
        unique_string_at_max("version", col("last_modified")).alias("chosen_version"),
    )


def find_recovery_residuals(decisions: DataFrame) -> DataFrame:
    """Return the objects that would still differ from their snapshot state after the plan runs.

    ``wanted_version`` and ``reached_version`` are null where the object is absent.
    """
    expected_version = version_after_event(col("then"))
    resulting_version = when(
        ~col("delete"), coalesce("version", version_after_event(col("now")))
    )
    return decisions.filter(~expected_version.eqNullSafe(resulting_version)).select(
        *OBJECT_KEY_COLUMNS,
        expected_version.alias("wanted_version"),
        resulting_version.alias("reached_version")
    )


def diff_log_and_listing(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the objects whose current version differs between the event log and the listing."""
    combined = events.select(
        *OBJECT_KEY_COLUMNS, event_sort_key().alias("event")
    ).unionByName(
        versions.select(*OBJECT_KEY_COLUMNS, version_sort_key().alias("listed")),
        allowMissingColumns=True,
    )
    objects = aggregate_by(
        combined.filter(col("key") != ""),
        OBJECT_KEY_COLUMNS,
        version_after_event(F.max("event")).alias("log_version"),
        listed_version_id(F.max("listed")).alias("listed_version"),
    )
    log_version = col("log_version")
    listed_version = col("listed_version")
    mismatch_type = (
        when(listed_version.isNull(), "only_in_log")
        .when(log_version.isNull(), "only_in_listing")
        .otherwise("version_differs")
    )
    return objects.filter(~log_version.eqNullSafe(listed_version)).select(
        *OBJECT_KEY_COLUMNS, mismatch_type.alias("problem"), log_version, listed_version
    )


def check_recovery_readiness(
    buckets: DataFrame, versions: DataFrame, events: DataFrame
) -> DataFrame:
    """Check whether each bucket is versioned, sends notifications and has all live objects logged."""
    coverage = (
        live_objects_with_log_flag(versions, events)
        .groupBy("bucketname")
        .agg(
            count("*").alias("live_objects"),
            count_if(~col("logged")).alias("unlogged_objects"),
        )
    )
    freshness = events.groupBy("bucketname").agg(
        F.max("eventtime").alias("last_eventtime")
    )
    is_ready = col("versioned") & col("notified") & (col("unlogged_objects") == 0)
    return (
        buckets.select(
            "bucketname",
            is_versioned().alias("versioned"),
            has_notifications_enabled().alias("notified"),
        )
        .join(coverage, "bucketname", "left")
        .fillna(0)
        .join(freshness, "bucketname", "left")
        .withColumn("ready", is_ready)
    )
