"""Event log maintenance: ingesting new events, compacting old ones and deriving state tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    left,
    lit,
    struct,
    substring,
    when,
)

from stratokeep.functions.events import (
    EVENT_COLUMNS,
    EVENT_DATE,
    OBJECT_KEY_COLUMNS,
    event_sort_key,
)
from stratokeep.functions.text import empty_if_null
from stratokeep.functions.times import DATE_PATTERN, parse_event_time, week_start
from stratokeep.operators.key_filter import prefilter_by_keys, should_prefilter
from stratokeep.operators.keyed import aggregate_by, first_per_key, window_by
from stratokeep.operators.object_state import (
    filter_events_after,
    filter_events_up_to,
    get_last_second_events,
    object_events,
)
from stratokeep.sources.csv_lists import LINE_ORDER


def classify_event_defect() -> Column:
    """Classify a ``parse_event_lines`` row as 'corrupt' or 'invalid', or null if it is valid."""
    is_valid = (
        (col("bucketname") != "")
        & (col("key") != "")
        & (col("eventname") != "")
        & parse_event_time(col("eventtime")).isNotNull()
        & ~empty_if_null("sequencer").rlike("[^0-9a-fA-F]")
    )
    return when(col("corrupt"), "corrupt").when(
        ~coalesce(is_valid, lit(False)), "invalid"
    )


def possible_repeats(log: DataFrame, new_events: DataFrame) -> DataFrame:
    """Prefilter ``log`` to duplicates of ``new_events`` without a shuffle, allowing false positives."""
    log = log.select(EVENT_COLUMNS)
    return (
        prefilter_by_keys(log, new_events, EVENT_COLUMNS)
        if should_prefilter(log)
        else log
    )


def deduplicate_new_events(new_events: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first occurrence of each event in ``new_events`` that is not already in ``log``."""
    return exclude_logged_events(
        first_per_key(new_events, EVENT_COLUMNS, LINE_ORDER), log
    )


def exclude_logged_events(events: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows of the already deduplicated ``events`` that are not in ``log``.

    This shuffles all of ``log``, so prefilter a large log with ``possible_repeats`` first.
    """
    # Struct equality is null-safe per field, which is required to match duplicate events.
    join_key = struct(*EVENT_COLUMNS).alias("identity")
    events = events.select("*", join_key)
    # Deduplicate the log before the join so that repeated events cannot cause skew.
    logged_keys = log.select(join_key).distinct()
    return events.join(logged_keys, "identity", "left_anti").drop("identity")


def compact_log(events: DataFrame, horizon: str) -> DataFrame:
    """Return the distinct events needed to recover to ``horizon`` or any later time.

    Retains all events after the horizon, plus those in each object's last second at or before it.
    Each event keeps its earliest ``received_at``.
    """
    events = object_events(events)
    old = filter_events_up_to(events, horizon)
    recent = filter_events_after(events, horizon)
    retained_events = get_last_second_events(old).unionByName(recent)
    return retained_events.groupBy(EVENT_COLUMNS).agg(
        F.min("received_at").alias("received_at")
    )


def partition_by_event_date(events: DataFrame, horizon: str) -> DataFrame:
    """Add the compacted log's partition column, then rebalance and sort the rows for writing.

    Events from the horizon's month onward are partitioned by day. Older events, which may span
    years, are partitioned by month. Large daily partitions are split across tasks. Rows are
    clustered by bucket within each file, so a recovery can skip the row groups of other buckets.
    """
    event_time = col("eventtime")
    month_length = len("yyyy-MM")
    day_length = len("yyyy-MM-dd")
    prefix_length = when(event_time < horizon[:month_length], month_length).otherwise(
        day_length
    )
    event_date = when(
        event_time.rlike(rf"\A{DATE_PATTERN}"), left(event_time, prefix_length)
    )
    rebalanced = events.withColumn(EVENT_DATE, event_date).hint("rebalance", EVENT_DATE)
    return rebalanced.sortWithinPartitions(EVENT_DATE, *OBJECT_KEY_COLUMNS)


def state_history(events: DataFrame) -> DataFrame:
    """Return the state per object and event time, valid from ``valid_from`` until ``valid_to``.

    A window partitioned by object alone would put a frequently overwritten object in one task.
    To avoid that skew, the next state is looked up within each day, and only the first and last
    rows of each day share a window across days.
    """
    states = aggregate_by(
        object_events(events),
        [*OBJECT_KEY_COLUMNS, "eventtime"],
        F.max(event_sort_key()).alias("event"),
    ).select(
        *OBJECT_KEY_COLUMNS,
        col("eventtime").alias("valid_from"),
        "event.version",
        "event.eventname",
    )

    day = substring("valid_from", 1, len("yyyy-MM-dd"))
    day_window = window_by(*OBJECT_KEY_COLUMNS, day).orderBy("valid_from")
    states = states.withColumns(
        {
            "previous_in_day": lag("valid_from").over(day_window),
            "next_in_day": lead("valid_from").over(day_window),
        }
    )
    is_interior_row = (
        col("previous_in_day").isNotNull() & col("next_in_day").isNotNull()
    )
    day_boundary_window = window_by(
        *OBJECT_KEY_COLUMNS, when(is_interior_row, day)
    ).orderBy("valid_from")
    valid_to = coalesce("next_in_day", lead("valid_from").over(day_boundary_window))
    return states.select(
        *OBJECT_KEY_COLUMNS,
        "valid_from",
        valid_to.alias("valid_to"),
        "version",
        "eventname",
    )


def compute_weekly_state_changes(events: DataFrame, state: DataFrame) -> DataFrame:
    """Compute the outcome of upserting each week's received events into ``state``, in time order.

    ``state`` is a table produced by ``get_last_events``. Returns one row per week and object with
    its ``event_rows``, its ``last_event`` of the week, and an ``outcome`` of 'inserted', 'updated'
    or 'unchanged' (no newer event). All weeks are processed in one pass, so a backfill does not
    read the state once per week.
    """
    weekly_updates = aggregate_by(
        object_events(events).withColumn("week_start", week_start(col("received_at"))),
        [*OBJECT_KEY_COLUMNS, "week_start"],
        F.max(event_sort_key()).alias("last_event"),
        count("*").alias("event_rows"),
    )
    # Existing state rows have a null week and sort first. Each object has at most one row per week.
    preceding_window = (
        window_by(*OBJECT_KEY_COLUMNS)
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_event = col("held")
    outcome = (
        when(previous_event.isNull(), "inserted")
        .when(col("last_event") > previous_event, "updated")
        .otherwise("unchanged")
    )
    return (
        weekly_updates.unionByName(state, allowMissingColumns=True)
        .withColumn("held", F.max("last_event").over(preceding_window))
        .filter(col("week_start").isNotNull())
        .select(*weekly_updates.columns, outcome.alias("outcome"))
    )
