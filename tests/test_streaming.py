"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stratokeep.functions.events import EVENT_COLUMNS
from stratokeep.operators import activity, object_state, recovery
from stratokeep.operators.items import explode_attributes
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.streaming import events as streams
from stratokeep.streaming import items as item_streams
from tests.awkward_lake import generate_edge_case_tables
from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    DELETED,
    EARLY,
    LATE,
    SNAPSHOT,
    multiset,
    event,
    file_lines,
    instant,
    rows,
    write_rows,
)


class StreamingJobHarness:
    """Write files to a landing directory and restart a streaming job to process each delivery."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder / "landing"
        self.output = str(folder / "output")
        self.folder.mkdir()

    def land(self, records: list[dict], table_name: str = "object_events") -> None:
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            table_name,
            records,
        )

    def run(self, job, **options):
        query = job(self.spark, str(self.folder), self.output, **options)
        query.awaitTermination()
        return query

    def everything(self):
        return self.spark.read.parquet(str(self.folder))


@pytest.fixture
def landing(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


JOBS = {
    "deduplicate": (
        streams.deduplicate_events,
        {},
        streams.deduplicated_events,
        lambda events_df: events_df.select(EVENT_COLUMNS).distinct(),
    ),
    "state": (
        streams.track_current_state,
        {},
        streams.tracked_state,
        object_state.current_state,
    ),
    "plan": (
        streams.track_recovery_plan,
        {"snapshot_time": SNAPSHOT},
        streams.tracked_plan,
        lambda events_df: recovery.get_planned_actions(
            recovery.compute_recovery_decisions(events_df, SNAPSHOT)
        ),
    ),
    "bursts": (
        streams.watch_delete_bursts,
        {},
        lambda spark, output: streams.read_hourly_activity(spark, output).drop("alert"),
        activity.hourly_changes,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_resumed_stream_matches_batch_result(spark, landing, name):
    job, options, read_table, run_batch = JOBS[name]
    events = generate_edge_case_tables(6)["object_events"]
    landing.land(events[0::3])
    landing.run(job, **options)
    landing.land(events[1::3] + events[0::6])
    landing.land(events[2::3])
    landing.run(job, files_per_batch=1, **options)
    assert rows(read_table(spark, landing.output)) == rows(
        run_batch(landing.everything())
    )


@pytest.mark.parametrize("name", ["plan", "bursts"])
def test_stream_resumes_after_key_bucket_count_increases(spark, landing, name):
    job, options, read_table, run_batch = JOBS[name]
    events = generate_edge_case_tables(9)["object_events"]
    for start, key_buckets in enumerate([2, 5, None]):
        landing.land(events[start::3])
        landing.run(job, key_buckets=key_buckets, **options)
    assert rows(read_table(spark, landing.output)) == rows(
        run_batch(landing.everything())
    )


@pytest.mark.parametrize("name", ["state", "plan", "bursts"])
def test_replay_is_idempotent_after_crash_between_upsert_and_checkpoint(
    spark, landing, monkeypatch, name
):
    job, options, read_table, run_batch = JOBS[name]
    original_upsert = BucketedTable.upsert

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("crashed")

    landing.land([event("k", BEFORE, "v1"), event("new", AFTER, "v1")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(BucketedTable, "upsert", upsert_then_crash)
        landing.run(job, **options)
    landing.land([event("k", BEFORE, "v1"), event("k", AFTER, "v2")])
    landing.run(job, **options)
    assert rows(read_table(spark, landing.output)) == rows(
        run_batch(landing.everything())
    )


def test_late_events_update_and_retract_planned_actions(spark, landing):
    def ingest_and_read_plan(record: dict):
        landing.land([record])
        landing.run(streams.track_recovery_plan, snapshot_time=SNAPSHOT)
        return rows(streams.tracked_plan(spark, landing.output), "action", "version")

    assert ingest_and_read_plan(event("k", AFTER, "v3")) == multiset(("delete", None))
    assert ingest_and_read_plan(event("k", EARLY, "v1")) == multiset(("copy", "v1"))
    assert ingest_and_read_plan(event("k", BEFORE, "v2")) == multiset(("copy", "v2"))
    assert ingest_and_read_plan(event("k", LATE, "v2")) == multiset()
    with pytest.raises(ValueError, match="holds a plan for"):
        landing.run(streams.track_recovery_plan, snapshot_time=BEFORE)


def test_recovery_plan_matches_batch_without_broadcast_join(spark, landing, settings):
    job, options, read_table, run_batch = JOBS["plan"]
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = generate_edge_case_tables(6)["object_events"]
    hot_key_events = [
        event("hot", time, f"v{i % 40}") for i in range(200) for time in (BEFORE, AFTER)
    ]
    revert_events = [
        event("w", BEFORE, "v1"),
        event("w", AFTER, "v2"),
        event("w", LATE, "v1"),
    ]
    for start, key_buckets in enumerate([2, None, 3]):
        landing.land(
            events[start::3]
            + events[0::6]
            + hot_key_events[start::3]
            + [revert_events[start]]
        )
        landing.run(job, key_buckets=key_buckets, **options)
        assert rows(read_table(spark, landing.output)) == rows(
            run_batch(landing.everything())
        )


def test_hot_key_pruning_preserves_recovery_plan_for_edge_cases(
    spark, landing, settings
):
    job, options, read_table, run_batch = JOBS["plan"]
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events = generate_edge_case_tables(6)["object_events"] + [
        event(f"k{i}", EARLY) for i in range(900)
    ]
    times = [f"2024-01-{10 + i % 20}T00:00:{i // 20:02d}Z" for i in range(400)]
    events += [
        event("hot", time, time, bucket=bucket)
        for bucket in ("b", None)
        for time in times
    ]
    invalid_events = [
        event(key, None, "v1", received=LATE) for key in ("hot", "untimed")
    ]
    invalid_events += [event(key, AFTER, "v1") for key in (None, "")]
    for start in range(2):
        landing.land(events[start::2] + events[0::6] + invalid_events)
        hot_keys, has_timestamp_skew = object_state.hot_objects(landing.everything())
        assert hot_keys.salts and not has_timestamp_skew
        landing.run(job, **options)
        assert rows(read_table(spark, landing.output)) == rows(
            run_batch(landing.everything())
        )


@pytest.mark.parametrize("changed_only", [False, True])
def test_gather_option_returns_same_deciding_events(landing, changed_only):
    landing.land(generate_edge_case_tables(9)["object_events"])
    events_df = landing.everything()
    options = {"changed_only": changed_only}
    actual_df = object_state.get_deciding_events(
        events_df, SNAPSHOT, gather=True, **options
    )
    assert rows(actual_df) == rows(
        object_state.get_deciding_events(events_df, SNAPSHOT, **options)
    )


def test_delete_burst_raises_alert_and_late_creates_clear_it(spark, landing):
    hour = instant("2024-01-19T12:00:00")
    landing.land([event(f"k{i}", BEFORE, name=DELETED) for i in range(5)] * 2)
    query = landing.run(streams.watch_delete_bursts, state_partitions=3)
    assert query.lastProgress.observedMetrics["bursts"]["alerts"] == 1
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert rows(streams.read_hourly_activity(spark, landing.output)) == multiset(
        ("b", hour, 0, 5, True)
    )
    landing.land([event(f"k{i}", BEFORE, received=LATE) for i in range(3)])
    landing.run(streams.watch_delete_bursts)
    assert rows(streams.read_hourly_activity(spark, landing.output)) == multiset(
        ("b", hour, 3, 5, False)
    )


def test_drops_duplicates_within_redelivery_window(spark, landing):
    for received_at in [BEFORE, LATE]:
        landing.land([event("k", "2020-01-01T00:00:00Z", received=received_at)])
        landing.run(streams.deduplicate_events, redelivery_window="14 days")
    assert streams.deduplicated_events(spark, landing.output).count() == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_reads_producer_json_format(spark, landing):
    payload = {"eventTime": AFTER, "bucketName": "b", "key": "k", "eventName": CREATED}
    (landing.folder / "events.json").write_text(json.dumps(payload))
    landing.run(streams.track_current_state, log_format="json")
    state_df = streams.tracked_state(spark, landing.output)
    assert rows(state_df) == multiset(("b", "k", None, CREATED, AFTER))


ITEM_FILES = {
    "2.csv": ["size,id", "1,a", "007,a", "x,"],
    "1.csv": ["id,note", "a,older", 'b,"1,5"', "c"],
    "3.csv": ["name", "rejected"],
}


@pytest.mark.parametrize("landing_format", ["csv", "parquet"])
def test_last_write_wins_regardless_of_arrival_order(spark, landing, landing_format):
    for file_name, lines in ITEM_FILES.items():
        if landing_format == "csv":
            (landing.folder / file_name).write_text("\r\n".join(lines))
        else:
            landing.land(file_lines("item_csv", file_name, lines), "input_lines")
        landing.run(item_streams.load_item_files, landing_format=landing_format)
    items_df = explode_attributes(item_streams.read_loaded_items(spark, landing.output))
    assert rows(items_df.drop("file_name")) == multiset(
        ("a", "size", "N", "007", 3),
        ("b", "note", "S", "1,5", 3),
        ("c", None, None, None, 4),
    )
