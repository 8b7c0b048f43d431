"""Reconstruct current or point-in-time object state from the event log.

Notifications can be duplicated or out of order, and a single object may account for a large share
of the log. These operators therefore use fixed-size aggregates that are combined map-side before
the shuffle. An object's events are only sorted or colocated in one partition when the caller knows
there are few of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

from stratokeep.arguments import check_time
from stratokeep.functions.events import (
    OBJECT_CREATED,
    OBJECT_DELETED,
    EVENT_COLUMNS,
    EVENT_DATE,
    OBJECT_KEY_COLUMNS,
    is_newly_created,
    event_sort_key,
)
from stratokeep.operators.key_filter import prefilter_by_keys, should_prefilter
from stratokeep.operators.keyed import aggregate_by, join_on, window_by
from stratokeep.operators.salting import HotKeys
from stratokeep.storage import materialize


def object_events(events: DataFrame) -> DataFrame:
    """Return the events that refer to an object, dropping those with a null or empty key."""
    return events.filter(col("key") != "")


def is_at_or_before(cutoff_time: str) -> Column:
    """Return whether an event occurred at or before ``cutoff_time``."""
    return col("eventtime") <= check_time(cutoff_time)


def prune_date_partitions(
    events: DataFrame, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Prune the partitions of a compacted log outside the time range ``first`` to ``last``."""
    if EVENT_DATE not in events.columns:
        return events
    event_date = col(EVENT_DATE)
    if first:
        events = events.filter(
            event_date.isNull() | (event_date >= left(lit(first), length(event_date)))
        )
    return events.filter(event_date.isNull() | (event_date <= last)) if last else events


def filter_events_up_to(events: DataFrame, cutoff_time: str) -> DataFrame:
    """Return the events at or before ``cutoff_time``."""
    return prune_date_partitions(events, last=cutoff_time).filter(
        is_at_or_before(cutoff_time)
    )


def filter_events_after(events: DataFrame, cutoff_time: str) -> DataFrame:
    """Return the events after ``cutoff_time``."""
    return prune_date_partitions(events, first=cutoff_time).filter(
        ~is_at_or_before(cutoff_time)
    )


def get_last_events(events: DataFrame) -> DataFrame:
    """Return each object's ``last_event`` as an ``event_sort_key``, mergeable with later events."""
    return aggregate_by(
        object_events(events),
        OBJECT_KEY_COLUMNS,
        F.max(event_sort_key()).alias("last_event"),
    )


def flatten_state(states: DataFrame) -> DataFrame:
    """Flatten ``get_last_events`` rows to bucketname, key, version, eventname and eventtime."""
    event = col("last_event")
    event_fields = [
        event[name].alias(name) for name in ["version", "eventname", "eventtime"]
    ]
    return states.select(*OBJECT_KEY_COLUMNS, *event_fields)


def current_state(events: DataFrame) -> DataFrame:
    """Return the last event of each object, including deleted objects."""
    return flatten_state(get_last_events(events))


def get_state_as_of(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return each object's last event at or before ``snapshot_time``."""
    return current_state(filter_events_up_to(events, snapshot_time))


def get_last_event_times(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return each object's last event time, and its last event and delete times as of the snapshot."""
    event_time = col("eventtime")
    is_before = is_at_or_before(snapshot_time)
    is_deleted_before = is_before & (col("eventname") == OBJECT_DELETED)
    return aggregate_by(
        object_events(events),
        OBJECT_KEY_COLUMNS,
        F.max(event_time).alias("last_time"),
        F.max(when(is_before, event_time)).alias("last_time_at_snapshot"),
        F.max(when(is_deleted_before, event_time)).alias("last_delete_at_snapshot"),
    )


def join_events_on_seconds(
    events: DataFrame, event_times: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the log to ``event_times`` on object key and event time, keeping any extra columns.

    Event times have one-second precision, so several events may tie. Including the time in the join
    key distributes a hot object's rows across all tasks. A 'left' join also keeps unmatched events.
    """
    return join_on(
        object_events(events), event_times, [*OBJECT_KEY_COLUMNS, "eventtime"], how
    )


def hot_objects(events: DataFrame) -> tuple[HotKeys, bool]:
    """Return the log's hot objects and whether any single (object, second) pair is also hot.

    If there is no such hot second, the events in any object's last seconds fit in one task.
    """
    hot_keys, hot_seconds = HotKeys.find_each(
        events, struct(*OBJECT_KEY_COLUMNS), struct(*OBJECT_KEY_COLUMNS, "eventtime")
    )
    return hot_keys, bool(hot_seconds.salts)


def get_last_second_events(events: DataFrame) -> DataFrame:
    """Return all log rows at each object's latest event time, including ties."""
    last_times = aggregate_by(
        object_events(events), OBJECT_KEY_COLUMNS, F.max("eventtime").alias("eventtime")
    )
    return join_events_on_seconds(events, last_times)


def prefilter_changed_objects(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Prefilter the log to objects with events after the snapshot and materialize the result.

    A Bloom filter of those objects is built from the recent events only. It drops nearly all other
    objects' events during the scan, so they are neither shuffled nor materialized.
    """
    events = object_events(events)
    recent = filter_events_after(events, snapshot_time)
    return materialize(
        prefilter_by_keys(events.select(EVENT_COLUMNS), recent, OBJECT_KEY_COLUMNS),
        "histories",
    )


def get_deciding_events(
    events: DataFrame,
    snapshot_time: str,
    *,
    changed_only: bool = False,
    gather: bool = False,
    few_objects: bool = False,
) -> DataFrame:
    """Return the log rows in each object's last second up to the snapshot and last second after it.

    These are the only events a recovery needs. ``changed_only`` excludes objects with no events
    after the snapshot.

    Use ``gather`` for a log without hot objects. It repartitions by object key, so later aggregations
    by object, version or event reuse the same shuffle. Use ``few_objects`` for a log with only hot
    objects. It broadcasts their last event times to avoid shuffling their events.
    """
    event_time = col("eventtime")
    is_before = is_at_or_before(snapshot_time)
    if changed_only and should_prefilter(events):
        events = prefilter_changed_objects(events, snapshot_time)
    last_time_exprs = {
        "before": F.max(when(is_before, event_time)),
        "after": F.max(when(~is_before, event_time)),
    }
    if gather:
        repartitioned = (
            object_events(events)
            .select(EVENT_COLUMNS)
            .dropna(subset=OBJECT_KEY_COLUMNS)
            .repartition(*OBJECT_KEY_COLUMNS)
        )
        object_window = window_by(*OBJECT_KEY_COLUMNS)
        last_times = repartitioned.withColumns(
            {name: expr.over(object_window) for name, expr in last_time_exprs.items()}
        )
    else:
        aggregates = [expr.alias(name) for name, expr in last_time_exprs.items()]
        last_times = aggregate_by(
            object_events(events), OBJECT_KEY_COLUMNS, *aggregates
        )
    if changed_only:
        last_times = last_times.filter("after IS NOT NULL")
    if gather:
        return last_times.filter("eventtime IN (before, after)").select(EVENT_COLUMNS)
    event_times = last_times.select(
        *OBJECT_KEY_COLUMNS, explode(array("before", "after")).alias("eventtime")
    )
    return join_events_on_seconds(
        events, broadcast(event_times) if few_objects else event_times
    ).select(EVENT_COLUMNS)


def prune_hot_object_events(
    events: DataFrame, hot_keys: HotKeys, snapshot_time: str
) -> DataFrame:
    """Prune hot objects to their ``get_deciding_events`` rows, keeping all events of other objects.

    There are few hot objects, so their last event times are broadcast to avoid shuffling events.
    """
    is_hot = hot_keys.holds(struct(*OBJECT_KEY_COLUMNS))
    last_times = aggregate_by(
        events.filter(is_hot).withColumn("before", is_at_or_before(snapshot_time)),
        [*OBJECT_KEY_COLUMNS, "before"],
        F.max("eventtime").alias("eventtime"),
    )
    joined = join_events_on_seconds(events, broadcast(last_times), "left")
    return joined.filter(~is_hot | col("before").isNotNull()).select(EVENT_COLUMNS)


def get_latest_rows_with_ties(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return the distinct events in each object's last second, ``as_of`` 'snapshot' and 'now'."""
    unpivot_expr = "stack(2, 'snapshot', last_time_at_snapshot, 'now', last_time) AS (as_of, eventtime)"
    last_times = get_last_event_times(events, snapshot_time).selectExpr(
        *OBJECT_KEY_COLUMNS, unpivot_expr
    )
    return (
        join_events_on_seconds(events, last_times)
        .select("as_of", *EVENT_COLUMNS)
        .distinct()
    )


def compute_snapshot_diff(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return the objects deleted or newly created since the snapshot, with a ``status`` column."""
    snapshot_event = col("then")
    latest_event = col("now")
    status = when(
        is_newly_created(snapshot_event, latest_event), "NEWLY_CREATED_SINCE_SNAPSHOT"
    ).when(
        (snapshot_event.eventname == OBJECT_CREATED)
        & (latest_event.eventname == OBJECT_DELETED),
        "DELETED_SINCE_SNAPSHOT",
    )
    return (
        _get_last_events_around_snapshot(events, snapshot_time)
        .select(*OBJECT_KEY_COLUMNS, status.alias("status"))
        .filter(col("status").isNotNull())
    )


def find_files_to_delete(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return the objects that exist now but did not exist at the snapshot time."""
    is_new = is_newly_created(col("then"), col("now"))
    return (
        _get_last_events_around_snapshot(events, snapshot_time)
        .filter(is_new)
        .select(OBJECT_KEY_COLUMNS)
    )


def _get_last_events_around_snapshot(
    events: DataFrame, snapshot_time: str
) -> DataFrame:
    """Return each object's last event up to the snapshot and last event after it, in one pass."""
    is_before = is_at_or_before(snapshot_time)
    event = col("event")
    return aggregate_by(
        object_events(events).withColumn("event", event_sort_key()),
        OBJECT_KEY_COLUMNS,
        F.max(when(is_before, event)).alias("then"),
        F.max(when(~is_before, event)).alias("now"),
    )


def find_files_to_delete_by_key(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Find objects to delete using the legacy rule, for comparison with ``find_files_to_delete``.

    The legacy rule matches keys across buckets and ignores whether an object still exists. It
    selects an object deleted by the snapshot time if its key was later created in any bucket, and
    an object created after the snapshot if no bucket had an event for its key by that time.
    """
    is_before = is_at_or_before(snapshot_time)
    event_name = col("eventname")
    objects = (
        object_events(events)
        .groupBy(OBJECT_KEY_COLUMNS)
        .agg(
            bool_or(is_before).alias("known_before"),
            bool_or(is_before & (event_name == OBJECT_DELETED)).alias("deleted_before"),
            bool_or(~is_before & (event_name == OBJECT_CREATED)).alias("created_after"),
        )
    )
    # After the aggregation, each key has at most one row per bucket.
    key_window = window_by("key")
    is_recreated = col("deleted_before") & bool_or("created_after").over(key_window)
    is_new = col("created_after") & ~bool_or("known_before").over(key_window)
    return (
        objects.withColumn("taken", is_recreated | is_new)
        .filter("taken")
        .select(OBJECT_KEY_COLUMNS)
    )
