"""The version listing: latest versions, undeletes, and creation events for unlogged objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    timestamp_add,
    when,
)

from stratokeep.arguments import check_time
from stratokeep.functions.events import (
    OBJECT_CREATED,
    OBJECT_KEY_COLUMNS,
    listed_version_id,
    version_sort_key,
)
from stratokeep.functions.text import percent_decode
from stratokeep.functions.times import format_event_time, parse_event_time
from stratokeep.operators.buckets import filter_to_versioned_buckets, is_versioned
from stratokeep.operators.key_filter import prefilter_by_keys, should_prefilter
from stratokeep.operators.keyed import aggregate_by, window_by
from stratokeep.sources.csv_lists import field


def latest_rows(versions: DataFrame) -> DataFrame:
    """Return each object's ``latest`` row as a ``version_sort_key`` struct."""
    return aggregate_by(
        versions, OBJECT_KEY_COLUMNS, F.max(version_sort_key()).alias("latest")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each object's latest version, which may be a delete marker."""
    version_fields = ["version_id", "is_delete_marker", "last_modified", "size_bytes"]
    return latest_rows(versions).select(
        *OBJECT_KEY_COLUMNS, *[f"latest.{name}" for name in version_fields]
    )


def live_objects_with_log_flag(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return objects whose ``latest`` row is not a delete marker, with a ``logged`` flag.

    Aggregating the union of both tables takes a single shuffle, whereas a join would add two.
    """
    combined_rows = versions.select(
        *OBJECT_KEY_COLUMNS, version_sort_key().alias("latest")
    ).unionByName(
        events.select(*OBJECT_KEY_COLUMNS, lit(True).alias("logged")),
        allowMissingColumns=True,
    )
    objects = aggregate_by(
        combined_rows,
        OBJECT_KEY_COLUMNS,
        F.max("latest").alias("latest"),
        (count("logged") > 0).alias("logged"),
    )
    return objects.filter(~col("latest.is_delete_marker"))


def creation_events(objects: DataFrame) -> DataFrame:
    """Build a creation event for each object whose ``latest`` row is not a delete marker."""
    latest = col("latest")
    return objects.filter(~latest.is_delete_marker).select(
        *OBJECT_KEY_COLUMNS,
        listed_version_id(latest).alias("version"),
        lit(OBJECT_CREATED).alias("eventname"),
        format_event_time(latest.last_modified).alias("eventtime"),
    )


def build_bootstrap_events(
    versions: DataFrame, events: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Build creation events for live objects in versioned buckets that are missing from the log."""

    def filter_recoverable(df: DataFrame) -> DataFrame:
        return filter_to_versioned_buckets(df.filter(col("key") != ""), buckets)

    objects = live_objects_with_log_flag(
        filter_recoverable(versions), filter_recoverable(events)
    )
    return creation_events(objects.filter(~col("logged")))


def plan_rollback_actions(
    versions: DataFrame, buckets: DataFrame, snapshot_time: str
) -> DataFrame:
    """Plan a rollback of versioned buckets using only the version listing.

    Returns the action, version and no_history flag per object. An object modified after the second
    given by ``snapshot_time`` is restored by copying its version as of that time, or deleted if it
    did not exist then. ``no_history`` is true if the listing has no row at or before the snapshot:
    either the object is new or its older versions have expired.
    """
    cutoff = timestamp_add(
        "SECOND", lit(1), parse_event_time(lit(check_time(snapshot_time)))
    )
    version_struct = struct("last_modified", "version_id", "is_delete_marker")
    objects = aggregate_by(
        filter_to_versioned_buckets(versions.filter(col("key") != ""), buckets),
        OBJECT_KEY_COLUMNS,
        F.max(when(col("last_modified") < cutoff, version_struct)).alias("then"),
        F.max(version_sort_key()).alias("latest"),
    )
    snapshot_version = col("then")
    latest = col("latest")
    action = when(~snapshot_version.is_delete_marker, "copy").when(
        ~latest.is_delete_marker, "delete"
    )
    return objects.filter((latest.last_modified >= cutoff) & action.isNotNull()).select(
        *OBJECT_KEY_COLUMNS,
        action.alias("action"),
        listed_version_id(snapshot_version).alias("version"),
        snapshot_version.isNull().alias("no_history"),
    )


def listed_objects(records: DataFrame) -> DataFrame:
    """Return the distinct objects in object list records, decoding their percent-encoded keys."""
    objects = records.select(
        field("bucketName").alias("bucketname"), field("key").alias("key")
    )
    return (
        objects.filter((col("bucketname") != "") & (col("key") != ""))
        .withColumn("key", percent_decode(col("key")))
        .distinct()
    )


def delete_markers(versions: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return all distinct delete markers in versioned buckets, including noncurrent ones."""
    markers = versions.filter("is_delete_marker").select(
        *OBJECT_KEY_COLUMNS, "version_id"
    )
    return filter_to_versioned_buckets(markers, buckets).distinct()


def hiding_markers(versions: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return current delete markers and the version, if any, that removing each would restore."""
    if should_prefilter(versions):
        versions = prefilter_by_keys(
            versions, versions.filter("is_delete_marker"), OBJECT_KEY_COLUMNS
        )
    version_rows = filter_to_versioned_buckets(versions, buckets).select(
        *OBJECT_KEY_COLUMNS, version_sort_key().dropFields("size_bytes").alias("row")
    )
    row_num = col("place")
    # The row number limit is also applied before the shuffle, so each task emits at most two
    # rows per object regardless of how many versions it has.
    top_two_versions = (
        version_rows.distinct()
        .withColumn(
            "place",
            row_number().over(window_by(*OBJECT_KEY_COLUMNS).orderBy(desc("row"))),
        )
        .filter(row_num <= 2)
    )
    latest, previous = col("first"), col("second")
    is_restorable = coalesce(~previous.is_delete_marker, lit(False))
    return (
        aggregate_by(
            top_two_versions,
            OBJECT_KEY_COLUMNS,
            F.max("row").alias("first"),
            F.max(when(row_num == 2, col("row"))).alias("second"),
        )
        .filter(latest.is_delete_marker)
        .select(
            *OBJECT_KEY_COLUMNS,
            latest.version_id.alias("marker_version_id"),
            is_restorable.alias("revived"),
            when(is_restorable, previous.version_id).alias("revived_version_id"),
        )
    )


def summarize_undelete(versions: DataFrame, buckets: DataFrame) -> DataFrame:
    """Count the markers removed and objects restored by a full undelete, per versioned bucket."""
    is_delete_marker = col("is_delete_marker")
    objects = aggregate_by(
        filter_to_versioned_buckets(versions, buckets),
        OBJECT_KEY_COLUMNS,
        bool_or(is_delete_marker).alias("marked"),
        (F.max(version_sort_key()).is_delete_marker & bool_or(~is_delete_marker)).alias(
            "revived"
        ),
    )
    object_counts = objects.groupBy("bucketname").agg(
        count_if("marked").alias("objects_marked"),
        count_if("revived").alias("objects_revived"),
    )
    marker_counts = (
        delete_markers(versions, buckets)
        .groupBy("bucketname")
        .agg(count("*").alias("markers_found"))
    )
    return (
        buckets.filter(is_versioned())
        .select("bucketname")
        .join(marker_counts, "bucketname", "left")
        .join(object_counts, "bucketname", "left")
        .fillna(0)
    )
