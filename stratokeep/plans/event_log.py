"""Jobs that ingest events and maintain the event log and its derived tables."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from stratokeep.arguments import parse_utc_date
from stratokeep.functions.events import EVENT_COLUMNS, EVENT_DATE, OBJECT_KEY_COLUMNS
from stratokeep.functions.text import null_string
from stratokeep.operators import log_upkeep, versions
from stratokeep.operators.object_state import prune_date_partitions
from stratokeep.plans.inputs import load_valid_records
from stratokeep.session import MANY_FILES_SETTINGS, changed_settings
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sinks.runs import Run
from stratokeep.sources.csv_lists import LINE_ORDER
from stratokeep.sources.event_log import (
    HORIZON_FILE,
    read_log_horizon,
    parse_event_lines,
    producer_columns,
    read_event_log,
    with_loaded_events,
)
from stratokeep.sources.lake import Lake
from stratokeep.storage import materialize, observe_metrics

_STATE_SCHEMA = """
    bucketname string, key string,
    last_event struct<
        eventtime string, sequencer struct<width int, digits binary>,
        version string, eventname string>"""
_MERGE_OUTCOMES = ["inserted", "updated", "unchanged"]


def load_event_files(
    lake: Lake, output_dir: str, *, made: DataFrame | None = None
) -> DataFrame:
    """Append valid, deduplicated events from landed JSON-lines files to a log table.

    Corrupt and invalid lines are quarantined. Events already in the lake or an earlier load are
    treated as duplicates, and a load is visible only once complete, so reruns are idempotent.
    ``made`` optionally holds distinct caller-generated events without a sequencer, which are
    appended as a second load without rescanning the log. Returns each line's ``status``.
    """
    spark, defect = lake.spark, col("defect")
    event_log = with_loaded_events(lake.table("object_events"), output_dir)
    lines = parse_event_lines(lake.lines("event_json"))
    lines = lines.withColumn("defect", log_upkeep.classify_event_defect())
    lines = lines.withColumn("line", when(defect.isNotNull(), col("line")))
    valid_event_time = when(defect.isNull(), col("eventtime"))
    lines, time_range = observe_metrics(
        lines, first=F.min(valid_event_time), last=F.max(valid_event_time)
    )
    lines = materialize(lines, "event-lines")

    # Duplicates can only occur within the time range of the incoming events.
    min_time = time_range.get["first"]
    max_time = time_range.get["last"]
    in_time_range = col("eventtime").between(min_time, max_time)
    is_unsequenced = col("sequencer").isNull()
    valid_events = lines.filter(defect.isNull())
    log_columns = event_log.drop(EVENT_DATE).columns
    if made is None:
        duplicate_candidates = log_upkeep.possible_repeats(
            prune_date_partitions(event_log, min_time, max_time).filter(in_time_range),
            valid_events,
        )
    else:
        incoming_events = valid_events.select(EVENT_COLUMNS).union(
            made.select(EVENT_COLUMNS)
        )
        duplicate_candidates = log_upkeep.possible_repeats(
            event_log.filter(in_time_range | is_unsequenced), incoming_events
        )
        duplicate_candidates = materialize(duplicate_candidates, "possible-repeats")
    new_events = _prepare_events_for_load(
        log_upkeep.deduplicate_new_events(valid_events, duplicate_candidates)
    )
    quarantined_lines = lines.filter(defect.isNotNull()).select(
        *LINE_ORDER, "defect", "line"
    )
    with Run(spark, output_dir) as run:
        run.report("quarantine", quarantined_lines)
        appended_events = run.table(
            "events", new_events.select(*log_columns, *LINE_ORDER)
        )
    if made is not None:
        duplicate_candidates = with_loaded_events(
            duplicate_candidates, output_dir
        ).filter(is_unsequenced)
        new_events = log_upkeep.exclude_logged_events(made, duplicate_candidates)
        with Run(spark, output_dir) as run:
            run.table(
                "events", _prepare_events_for_load(new_events).select(log_columns)
            )

    loaded_lines = appended_events.select(*LINE_ORDER, lit("loaded").alias("loaded"))
    status = coalesce(defect, "loaded", lit("duplicate")).alias("status")
    return lines.join(loaded_lines, LINE_ORDER, "left").select(
        *LINE_ORDER, status, *EVENT_COLUMNS
    )


def ingest_existing_objects(
    lake: Lake, output_dir: str, *, source_address: str
) -> DataFrame:
    """Write a creation event, as JSON lines, for the latest version of each listed object."""
    with Run(lake.spark, output_dir) as run:
        listed_objects = versions.listed_objects(
            load_valid_records(run, lake, "object_list")
        )
        listed_objects, metrics = observe_metrics(
            listed_objects, distinct_objects=count("*")
        )
        listed_objects = materialize(listed_objects, "listed-objects")
        run.summary.update(metrics.get)
        latest_versions = versions.latest_rows(
            lake.table("object_versions").join(
                listed_objects, OBJECT_KEY_COLUMNS, "semi"
            )
        )
        latest_versions = materialize(latest_versions, "latest-versions")

        run.report(
            "objects_without_version",
            listed_objects.join(latest_versions, OBJECT_KEY_COLUMNS, "left_anti"),
        )
        events = versions.creation_events(latest_versions).select(
            "eventtime",
            *OBJECT_KEY_COLUMNS,
            "version",
            "eventname",
            lit(source_address).alias("sourceipaddress"),
        )
        run.json_lines("events", events.select(producer_columns(events)))
    return events


def bootstrap_log(lake: Lake, output_dir: str) -> DataFrame:
    """Write creation events for objects that predate the log, so recovery does not delete them."""
    events = versions.build_bootstrap_events(
        lake.table("object_versions"),
        lake.table("object_events"),
        lake.table("storage_buckets"),
    )
    with Run(lake.spark, output_dir) as run:
        run.json_lines("events", events.select(producer_columns(events)))
    return read_event_log(lake.spark, run.path("events"), "json").select(events.columns)


def backfill_log(lake: Lake, output_dir: str, *, source_address: str) -> str:
    """Load landed events along with synthetic creation events for listed and unlogged objects.

    Reruns are idempotent. Returns the loads directory, to be read together with the lake's log.
    """
    loads_dir = f"{output_dir}/loads"
    listed_object_events = ingest_existing_objects(
        lake, f"{output_dir}/ingest", source_address=source_address
    )
    bootstrap_events = bootstrap_log(lake, f"{output_dir}/bootstrap")
    synthetic_events = (
        listed_object_events.select(bootstrap_events.columns)
        .union(bootstrap_events)
        .distinct()
    )
    missing_columns = {
        "sequencer": null_string(),
        "sourceipaddress": lit(source_address),
    }
    synthetic_events = materialize(
        synthetic_events.withColumns(missing_columns), "creation-events"
    )
    load_event_files(lake, loads_dir, made=synthetic_events)
    return loads_dir


def _prepare_events_for_load(events: DataFrame) -> DataFrame:
    """Add ``received_at`` and sort by event time for Parquet data skipping until compaction."""
    return events.withColumn("received_at", current_timestamp()).sortWithinPartitions(
        "eventtime"
    )


def compact_log(lake: Lake, output_dir: str, *, horizon: str) -> DataFrame:
    """Publish a new log table with only the events needed to recover to ``horizon`` or later.

    The table includes the lake's completed loads. It is partitioned by event date to enable
    partition pruning, and records its horizon so that jobs can reject earlier recovery times.
    """
    compacted_events = log_upkeep.compact_log(lake.table("object_events"), horizon)
    previous_horizon = read_log_horizon(lake.spark, lake.location("object_events"))
    with Run(lake.spark, output_dir) as run, changed_settings(
        lake.spark, MANY_FILES_SETTINGS
    ):
        events = run.table(
            "events",
            log_upkeep.partition_by_event_date(compacted_events, horizon),
            EVENT_DATE,
        )
        run.text(f"events/{HORIZON_FILE}", max(horizon, previous_horizon or horizon))
    return events.drop(EVENT_DATE)


def build_state_history(lake: Lake, output_dir: str) -> DataFrame:
    """Publish each object's validity intervals for point-in-time state lookups."""
    with Run(lake.spark, output_dir) as run:
        return run.table(
            "history", log_upkeep.state_history(lake.table("object_events"))
        )


def state_table(
    spark: SparkSession, output_dir: str, key_buckets: int | None = None
) -> BucketedTable:
    """Return the table of each object's latest event; older events never overwrite newer ones."""
    location = f"{output_dir}/state"
    return BucketedTable(
        spark, location, _STATE_SCHEMA, OBJECT_KEY_COLUMNS, ["last_event"], key_buckets
    )


def merge_weekly_arrivals(
    lake: Lake,
    output_dir: str,
    *,
    today: str | None = None,
    log_is_closed: bool = False,
    key_buckets: int | None = None,
) -> DataFrame:
    """Incrementally upsert events into the state table, one batch per week of arrival.

    Each week is merged atomically and only once. The week containing ``today`` (yyyy-MM-dd,
    default: the current date) is therefore deferred to a later run, unless ``log_is_closed``
    indicates that no more events will arrive. Returns the merge counts for all merged weeks.
    """
    table = state_table(lake.spark, output_dir, key_buckets)
    events = lake.table("object_events")
    # A week's batch ID is the date ordinal of its Monday.
    last_batch_id = table.last_notes().get("batch")
    if last_batch_id is not None:
        resume_at = datetime.combine(date.fromordinal(last_batch_id + 7), time(), UTC)
        events = events.filter(col("received_at") >= resume_at)
    if not log_is_closed:
        run_date = parse_utc_date(today or datetime.now(UTC).date().isoformat())
        events = events.filter(
            col("received_at") < run_date - timedelta(days=run_date.weekday())
        )

    outcome = col("outcome")
    changes = log_upkeep.compute_weekly_state_changes(events, table.read())
    changes = materialize(changes, "weekly-changes", partition_by="week_start")
    weekly_counts = changes.groupBy("week_start").agg(
        F.sum("event_rows").alias("event_rows"),
        *[count_if(outcome == name).alias(name) for name in _MERGE_OUTCOMES],
    )
    # Safe to collect: there is one row per calendar week regardless of log size.
    for week in sorted(weekly_counts.collect()):
        upserts = changes.filter(
            (col("week_start") == week.week_start) & (outcome != "unchanged")
        )
        commit_metadata = {**week.asDict(), "week_start": week.week_start.isoformat()}
        table.upsert(
            upserts.select(*OBJECT_KEY_COLUMNS, "last_event"),
            week.week_start.toordinal(),
            **commit_metadata,
        )
    return table.history(weekly_counts.schema)
