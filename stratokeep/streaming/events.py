"""Maintain tables from a stream of duplicate, late and out-of-order object notifications.

Each job reads new files from ``landing_dir`` and stores its table and checkpoint in
``output_dir``; see ``arrivals`` for the shared options. Each job has a companion function that
reads its table. A micro-batch rewrites only the ``key_buckets`` that contain its keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from stratokeep.arguments import check_time
from stratokeep.functions.events import EVENT_COLUMNS, OBJECT_KEY_COLUMNS
from stratokeep.operators import activity, object_state, recovery
from stratokeep.plans.event_log import state_table
from stratokeep.session import changed_settings
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sources.event_log import load_events
from stratokeep.storage import ScratchTables
from stratokeep.streaming.arrivals import file_stream_reader, start

_EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
# Each object has one row per event supporting its decision, plus one for any action or conflict.
_PLAN_SCHEMA = f"{_EVENT_SCHEMA}, conflict boolean, `delete` boolean"
# Both row types come from the same shuffle, and Spark would otherwise sort both in a single task.
_REPLAN_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}
_HOURLY_ACTIVITY_SCHEMA = """
    bucketname string, hour_start timestamp, creates bigint, deletes bigint, alert boolean"""


def deduplicate_events(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    redelivery_window: str | None = None,
    state_partitions: int | None = None,
    log_format: str = "parquet",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct event to a log table exactly once.

    Deduplication state is unbounded unless ``redelivery_window``, such as '14 days', sets a
    watermark. The ``received_at`` values of an event's duplicates must then fall within that window.
    """
    if redelivery_window and log_format == "json":
        raise ValueError(
            "a redelivery window needs received_at, which JSON notifications lack"
        )
    events = load_events(
        file_stream_reader(spark, files_per_batch), landing_dir, log_format
    )
    if redelivery_window:
        events = events.withWatermark("received_at", redelivery_window)
        distinct_events = events.dropDuplicatesWithinWatermark(EVENT_COLUMNS).select(
            EVENT_COLUMNS
        )
    else:
        distinct_events = events.select(EVENT_COLUMNS).dropDuplicates()
    writer = distinct_events.writeStream.format("parquet").option(
        "path", f"{output_dir}/events"
    )
    return start(spark, writer, output_dir, interval, state_partitions)


def deduplicated_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log table written by ``deduplicate_events``."""
    return spark.read.schema(_EVENT_SCHEMA).parquet(f"{output_dir}/events")


def track_current_state(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    key_buckets: int | None = None,
    log_format: str = "parquet",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each object's latest event. A late-arriving event never overwrites a newer one."""
    table = state_table(spark, output_dir, key_buckets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(object_state.get_last_events(batch_df), batch_id)

    events = load_events(
        file_stream_reader(spark, files_per_batch), landing_dir, log_format
    )
    return start(
        spark,
        events.select(EVENT_COLUMNS).writeStream.foreachBatch(upsert_batch),
        output_dir,
        interval,
    )


def tracked_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the state table written by ``track_current_state``."""
    return object_state.flatten_state(state_table(spark, output_dir).read())


def _get_plan_table(
    spark: SparkSession, output_dir: str, key_buckets: int | None = None
) -> BucketedTable:
    return BucketedTable(
        spark,
        f"{output_dir}/plan",
        _PLAN_SCHEMA,
        OBJECT_KEY_COLUMNS,
        key_buckets=key_buckets,
    )


def track_recovery_plan(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    snapshot_time: str,
    key_buckets: int | None = None,
    log_format: str = "parquet",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the recovery plan for ``snapshot_time`` as events arrive.

    Each object's decision is stored with the few events that support it. A micro-batch recomputes
    the decisions of the affected objects, adding, updating or removing their actions. A batch large
    enough to rewrite the whole table recomputes all decisions, which requires fewer shuffles.
    """
    check_time(snapshot_time)
    plan_table = _get_plan_table(spark, output_dir, key_buckets)
    stored_snapshot_time = plan_table.last_notes().get("snapshot_time", snapshot_time)
    if stored_snapshot_time != snapshot_time:
        raise ValueError(
            f"{output_dir} holds a plan for {stored_snapshot_time}; use another folder"
        )

    def update_plan(batch_df: DataFrame, batch_id: int) -> None:
        def recompute_decisions(stored_df: DataFrame) -> DataFrame:
            previous_events = stored_df.filter("eventtime IS NOT NULL").select(
                EVENT_COLUMNS
            )
            return recovery.compute_decisions_with_events(
                scratch, batch_df, snapshot_time, previous_events
            )

        with ScratchTables(spark, "replan") as scratch, changed_settings(
            spark, _REPLAN_SETTINGS
        ):
            plan_table.revise(
                batch_df, recompute_decisions, batch_id, snapshot_time=snapshot_time
            )

    events = load_events(
        file_stream_reader(spark, files_per_batch), landing_dir, log_format
    )
    return start(
        spark,
        events.select(EVENT_COLUMNS).writeStream.foreachBatch(update_plan),
        output_dir,
        interval,
    )


def tracked_plan(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the plan written by ``track_recovery_plan`` as action, bucketname, key and version."""
    decisions = _get_plan_table(spark, output_dir).read().filter("eventtime IS NULL")
    return recovery.get_planned_actions(decisions)


def _get_hourly_activity_table(
    spark: SparkSession, output_dir: str, key_buckets: int | None = None
) -> BucketedTable:
    keys = ["bucketname", "hour_start"]
    return BucketedTable(
        spark,
        f"{output_dir}/hours",
        _HOURLY_ACTIVITY_SCHEMA,
        keys,
        key_buckets=key_buckets,
    )


def watch_delete_bursts(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    min_deletes: int = 5,
    ratio: float = 2.0,
    key_buckets: int | None = None,
    state_partitions: int | None = None,
    log_format: str = "parquet",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly create and delete counts per bucket, and flag mass deletions.

    An hour is flagged if its delete count is at least ``min_deletes`` and exceeds ``ratio`` times
    its create count. Query progress reports each batch's alert count as the observed metric 'bursts'.
    """
    table = _get_hourly_activity_table(spark, output_dir, key_buckets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the state store, so materialize it exactly once, even on replay.
        with ScratchTables(spark, "hours") as scratch:
            table.upsert(scratch.table(batch_df, "changes"), batch_id)

    events = load_events(
        file_stream_reader(spark, files_per_batch), landing_dir, log_format
    )
    is_burst = activity.is_delete_burst(min_deletes, ratio)
    hourly_counts = activity.hourly_changes(events).withColumn("alert", is_burst)
    hourly_counts = hourly_counts.observe("bursts", count_if("alert").alias("alerts"))
    writer = hourly_counts.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(spark, writer, output_dir, interval, state_partitions)


def read_hourly_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the hourly activity table written by ``watch_delete_bursts``."""
    return _get_hourly_activity_table(spark, output_dir).read()
