"""Event log activity metrics: hourly change counts and sketch-based volume and delay estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substr,
    substring,
    unix_seconds,
)

from stratokeep.functions.events import (
    OBJECT_CREATED,
    OBJECT_DELETED,
    EVENT_COLUMNS,
    OBJECT_KEY_COLUMNS,
)
from stratokeep.functions.times import hour_start, parse_event_time
from stratokeep.operators.object_state import object_events

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Limits a quantile's rank error to about 1/5000 of the row count.
_QUANTILE_ACCURACY = 5000
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# A frequent-items sketch tracking 12 * n items has a count error below total_rows / (4 * n).
_TRACKED_PER_SHARE = 12
# Pre-merge the per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def changes(events: DataFrame) -> DataFrame:
    """Filter the log to object create and delete events."""
    return object_events(events).filter(
        col("eventname").isin(OBJECT_CREATED, OBJECT_DELETED)
    )


def deduplicate_changes(events: DataFrame) -> DataFrame:
    """Return distinct changes with a valid event time, parsed as ``instant``. Supports streams."""
    event_time = parse_event_time(col("eventtime")).alias("instant")
    valid_changes = (
        changes(events)
        .select(*EVENT_COLUMNS, event_time)
        .filter(col("instant").isNotNull())
    )
    return valid_changes.dropDuplicates(EVENT_COLUMNS)


def hourly_changes(events: DataFrame) -> DataFrame:
    """Count distinct ``creates`` and ``deletes`` per bucket and UTC hour. Supports streams."""
    return (
        deduplicate_changes(events)
        .groupBy("bucketname", hour_start(col("instant")).alias("hour_start"))
        .agg(
            count_if(col("eventname") == OBJECT_CREATED).alias("creates"),
            count_if(col("eventname") == OBJECT_DELETED).alias("deletes"),
        )
    )


def is_delete_burst(min_deletes: int, ratio: float) -> Column:
    """Flag hours whose deletes reach ``min_deletes`` and exceed ``ratio`` times their creates."""
    deletes = col("deletes")
    return (deletes >= min_deletes) & (deletes > col("creates") * ratio)


def estimate_changed_objects(events: DataFrame) -> DataFrame:
    """Estimate the distinct objects changed per bucket on each day, and from that day onward.

    Builds one HyperLogLog sketch per bucket and day. A running union in descending date order
    gives the cumulative counts without rescanning the log.
    """
    day = substring("eventtime", 1, len("yyyy-MM-dd")).alias("event_day")
    daily_sketches = (
        changes(events)
        .groupBy("bucketname", day)
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_agg("key", _REGISTER_BITS).alias("sketch"),
        )
    )
    cumulative_window = (
        Window.partitionBy("bucketname")
        .orderBy(desc("event_day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.withColumn(
        "since", hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "bucketname",
        "event_day",
        "event_rows",
        _stable_estimate("sketch").alias("objects_on_day"),
        _stable_estimate("since").alias("objects_since"),
    )


def _stable_estimate(sketch_col: str) -> Column:
    # Union the sketch with itself: an unmerged sketch's estimate depends on update order, while a
    # merged sketch's estimate depends only on the set of values.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def delivery_delays(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of notification delay per bucket.

    Rows without a sequencer are excluded because they were imported rather than delivered.
    """
    delay = unix_seconds("received_at") - unix_seconds(
        parse_event_time(col("eventtime"))
    )
    quantiles = percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(col("sequencer") != "")
        .select("bucketname", delay.alias("delay"))
        .groupBy("bucketname")
        .agg(
            count("delay").alias("deliveries"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ],
            F.max("delay").alias("max_seconds"),
        )
        .filter(col("deliveries") > 0)
    )


def hot_objects(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: objects that account for about ``1 / one_in`` of the log's rows or more.

    Every object with at least that share is reported, and none with less than half of it. Each
    task keeps a fixed-size frequent-items sketch, so the log's keys are never shuffled.
    """
    max_tracked = _TRACKED_PER_SHARE * one_in
    # The sketch takes a single string, so prefix the bucket name's length to locate the key later.
    encoded_key = concat(length("bucketname"), lit(":"), *OBJECT_KEY_COLUMNS)
    partial_sketches = (
        object_events(events)
        .select(
            encoded_key.alias("item"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
            count("*").alias("total_rows"),
        )
    )
    # Group by a constant so that an empty log, which has no sketches to combine, yields no rows.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    bucket_name_length, bucket_and_key = (
        split("item", ":", 2)[index] for index in (0, 1)
    )
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")), "total_rows"
        )
        .filter(col("count") * one_in >= col("total_rows") * 0.75)
        .select(
            left(bucket_and_key, bucket_name_length.cast("int")).alias("bucketname"),
            substr(bucket_and_key, bucket_name_length.cast("int") + 1).alias("key"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
