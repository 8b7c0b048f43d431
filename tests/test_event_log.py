"""Tests for the event log ingestion and maintenance jobs."""

import csv
import json
from collections import defaultdict
from datetime import date
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, lit

from stratokeep import storage
from stratokeep.functions.events import EVENT_COLUMNS
from stratokeep.operators import log_upkeep, object_state, recovery, versions
from stratokeep.plans import event_log as jobs
from stratokeep.plans.recovery import recover
from stratokeep.queries import event_log as queries
from stratokeep.queries import recovery as recovery_queries
from stratokeep.queries.recovery_sql import POINT_IN_TIME_RECOVERY
from stratokeep.sinks import runs
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sinks.runs import get_current_output_dir
from stratokeep.sources.event_log import read_loaded_events, read_event_log
from stratokeep.sources.lake import Lake
from stratokeep.storage import Folder
from tests.awkward_lake import TIMES, generate_edge_case_tables
from tests.plan_metrics import get_executed_plan, scanned_rows, shuffled_rows
from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    DELETED,
    EARLY,
    LATE,
    SNAPSHOT,
    multiset,
    list_data_files,
    event,
    file_lines,
    published,
    read_published_table,
    rows,
    run_sql,
    read_run_summary,
    version,
)

HORIZON = "2024-01-15T00:00:00Z"


def make_notification(key: str, **overrides) -> str:
    fields = {"eventTime": AFTER, "bucketName": "b", "key": key, "eventName": CREATED}
    return json.dumps(fields | overrides)


def stop_before_publishing(*_):
    raise OSError("stopped")


@pytest.fixture
def landed(make_lake):
    # The truncated and invalid lines are synthetic test data.
    lines = [
        make_notification("fresh", extra=1),
        make_notification("fresh"),
        make_notification("fresh", sequencer=""),
        make_notification("logged"),
        "",
        make_notification("cut")[:-1],
        make_notification("bad time", eventTime="yesterday"),
    ]
    return make_lake(
        object_events=[event("logged", AFTER)],
        input_lines=file_lines("event_json", "a", lines),
    )


def test_load_appends_new_events_and_quarantines_bad_lines(spark, landed, output):
    statuses = rows(jobs.load_event_files(landed, output), "line_no", "status")
    assert dict(statuses.keys()) == {
        1: "loaded",
        2: "duplicate",
        3: "loaded",
        4: "duplicate",
        6: "corrupt",
        7: "invalid",
    }
    appended_df = read_loaded_events(spark, output)
    assert rows(appended_df, "key", "sequencer") == multiset(
        ("fresh", None), ("fresh", "")
    )
    assert rows(read_published_table(spark, output, "quarantine"), "line") == multiset(
        (make_notification("cut")[:-1],),
        (make_notification("bad time", eventTime="yesterday"),),
    )


def test_load_is_idempotent_across_retries(spark, landed, output, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", stop_before_publishing)
        jobs.load_event_files(landed, output)
    assert read_loaded_events(spark, output).count() == 0

    jobs.load_event_files(landed, output)
    rerun_df = jobs.load_event_files(landed, output)
    assert ("loaded",) not in rows(rerun_df, "status")
    assert read_loaded_events(spark, output).count() == 2


def test_backfill_deduplicates_both_loads_in_one_log_scan(
    spark, make_lake, output, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    log_events = [event(f"k{i}", AFTER) for i in range(3000)] + [event(None, AFTER)]
    log_events += [event("logged", EARLY, "v1")] * 2
    lines = [
        make_notification("k1"),
        make_notification("both", eventTime=EARLY, version="v1"),
    ] * 2
    lake = make_lake(
        object_events=log_events,
        object_versions=[
            version(key, "v1", EARLY) for key in ("logged", "both", "k2", "old")
        ],
        storage_buckets=[{"bucketname": "b", "versioning_status": "Enabled"}],
        input_lines=file_lines("event_json", "a", lines)
        + file_lines("object_list", "a", ["bucketName,key", "b,logged", "b,k2"]),
    )
    plans, write_table = [], storage.write_table

    def capture_plan_and_write(df, location: str, *partition_by):
        plans.append(get_executed_plan(df))
        return write_table(df, location, *partition_by)

    for module in (storage, runs):
        monkeypatch.setattr(module, "write_table", capture_plan_and_write)
    loads_dir = jobs.backfill_log(lake, output, source_address=queries.IMPORT_SOURCE_IP)
    assert rows(read_loaded_events(spark, loads_dir), "key") == multiset(
        ("both",), ("k2",), ("old",)
    )
    assert len(log_events) <= sum(map(scanned_rows, plans)) < len(log_events) + 100
    assert sum(map(shuffled_rows, plans)) < 100


def listed_objects(data_dir: str) -> set[tuple]:
    lines_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{data_dir}/input_lines.parquet").sort_by("line_no").to_pylist()
    ):
        if row["kind"] == "object_list":
            lines_by_file[row["file_name"]].append(row["line"])
    objects = set()
    for lines in lines_by_file.values():
        valid_lines = [line for line in lines if line and line.count('"') % 2 == 0]
        if valid_lines[:1] == lines[:1]:
            for record in csv.DictReader(valid_lines):
                if record.get("bucketName") and record.get("key"):
                    objects.add((record["bucketName"], unquote(record["key"])))
    return objects


def expected_creation_events(data_dir: str) -> list[tuple]:
    def version_sort_key(row: dict) -> tuple:
        id_nulls_first = [] if row["version_id"] is None else [row["version_id"]]
        return bool(row["is_latest"]), row["last_modified"], id_nulls_first

    listing = sorted(
        pq.read_table(f"{data_dir}/object_versions.parquet").to_pylist(),
        key=version_sort_key,
    )
    latest_versions = {(row["bucketname"], row["key"]): row for row in listing}
    return [
        (
            row["last_modified"].strftime("%Y-%m-%dT%H:%M:%SZ"),
            *object_id,
            "null" if row["version_id"] is None else row["version_id"],
            CREATED,
            queries.IMPORT_SOURCE_IP,
        )
        for object_id in listed_objects(data_dir)
        if (row := latest_versions.get(object_id)) and not row["is_delete_marker"]
    ]


@pytest.mark.parametrize("awkward", [False, True])
def test_ingest_matches_python_reference(spark, make_lake, sample_root, awkward):
    data_dir = (
        make_lake(**generate_edge_case_tables(2)).root
        if awkward
        else str(sample_root / "sf0.01")
    )
    expected = expected_creation_events(data_dir)
    assert expected
    assert rows(queries.distinct_ingest_objects(spark, data_dir)) == multiset(
        *listed_objects(data_dir)
    )
    assert rows(queries.ingest_existing_objects(spark, data_dir)) == multiset(*expected)


def test_ingest_writes_producer_json_format_and_reports_unknown_objects(
    spark, make_lake, output
):
    lake = make_lake(
        input_lines=file_lines(
            "object_list", "a", ["key,bucketName", "a%2Bb,b", "a+b,b", "a,b"]
        ),
        object_versions=[version("a+b", None, "2024-01-19T12:00:00.9")],
    )
    jobs.ingest_existing_objects(lake, output, source_address="192.0.2.9")
    lines = "".join(
        part.read_text() for part in list_data_files(published(spark, output, "events"))
    )
    assert list(json.loads(lines).items()) == [
        ("eventTime", BEFORE),
        ("bucketName", "b"),
        ("key", "a+b"),
        ("version", "null"),
        ("eventName", CREATED),
        ("sourceIPAddress", "192.0.2.9"),
    ]
    expected_counts = {
        "unusable_lines": 0,
        "distinct_objects": 2,
        "objects_without_version": 1,
    }
    assert read_run_summary(spark, output) == expected_counts


def test_bootstrap_is_idempotent(spark, make_lake, output):
    lake = make_lake(**generate_edge_case_tables(3))
    assert jobs.bootstrap_log(lake, output).count() > 0
    bootstrap_df = read_event_log(
        spark, str(published(spark, output, "events")), "json"
    )
    log_df = lake.table("object_events").unionByName(
        bootstrap_df, allowMissingColumns=True
    )
    listing_df = lake.table("object_versions")
    buckets_df = lake.table("storage_buckets")
    assert versions.build_bootstrap_events(listing_df, log_df, buckets_df).count() == 0


def test_compaction_preserves_recovery_from_horizon_and_is_idempotent(
    make_lake, output
):
    lake = make_lake(**generate_edge_case_tables(4))
    full_df = lake.table("object_events")
    compacted_df = jobs.compact_log(lake, output, horizon=HORIZON)
    assert compacted_df.count() < full_df.distinct().count()
    for time in sorted({time for time in TIMES if HORIZON <= time < LATE}):
        expected = rows(
            recovery.compute_recovery_decisions(full_df, time),
            *recovery.DECISION_COLUMNS,
        )
        assert (
            rows(
                recovery.compute_recovery_decisions(compacted_df, time),
                *recovery.DECISION_COLUMNS,
            )
            == expected
        )
    assert rows(log_upkeep.compact_log(compacted_df, HORIZON)) == rows(compacted_df)


def test_date_partition_pruning_keeps_all_matching_events(spark, make_lake, output):
    # The last three timestamps are intentionally malformed.
    times = [EARLY, HORIZON, "2024-01-15T00:00:01Z", BEFORE, SNAPSHOT, AFTER]
    times += ["2019-03-01T00:00:00Z", "", "soon", "2024-13-45T"]
    lake = make_lake(
        object_events=[event(time or "k", time, received=LATE) for time in times]
    )
    jobs.compact_log(lake, output, horizon=HORIZON)
    events_dir = published(spark, output, "events")
    dates = {
        path.name.removeprefix("event_date=")
        for path in events_dir.glob("event_date=2*")
    }
    assert dates == {
        "2019-03",
        *[f"2024-01-{day:02d}" for day in (5, 15, 19, 20)],
        "2024-13-45",
    }
    log_df = read_event_log(spark, str(events_dir))
    for cutoff in ["2024-01-01T00:00:00Z", HORIZON, BEFORE, SNAPSHOT]:
        later = rows(object_state.filter_events_after(log_df, cutoff), "eventtime")
        assert later == multiset(*[(time,) for time in times if time > cutoff])
        earlier = rows(object_state.filter_events_up_to(log_df, cutoff), "eventtime")
        assert earlier == multiset(*[(time,) for time in times if time <= cutoff])


def test_compacted_log_accepts_loads_and_rejects_recovery_before_horizon(
    spark, make_lake, tmp_path
):
    dirs = {
        name: str(tmp_path / name) for name in ["first", "loads", "second", "recovery"]
    }
    incoming_events = [("k", AFTER, "v2"), ("k", BEFORE, "v1")]
    defaults = {"bucketName": "b", "eventName": CREATED}
    field_names = ["key", "eventTime", "version"]
    lines = [
        json.dumps(defaults | dict(zip(field_names, row))) for row in incoming_events
    ]
    lake = make_lake(
        object_events=[event(*incoming_events[0])],
        input_lines=file_lines("event_json", "a", lines),
    )
    jobs.compact_log(lake, dirs["first"], horizon=HORIZON)
    locations = {"object_events": str(published(spark, dirs["first"], "events"))}
    status_df = jobs.load_event_files(Lake(spark, lake.root, locations), dirs["loads"])
    assert rows(status_df, "version", "status") == multiset(
        ("v2", "duplicate"), ("v1", "loaded")
    )

    def plan_recovery(log_path: str, time: str = SNAPSHOT, **options):
        result = recover(spark, log_path, time, dirs["recovery"], **options)
        return rows(result.manifest_rows(), "action", "version")

    assert plan_recovery(locations["object_events"], loads=dirs["loads"]) == multiset(
        ("copy", "v1")
    )
    lake_with_loads = Lake(spark, None, locations | {"event_loads": dirs["loads"]})
    assert jobs.compact_log(lake_with_loads, dirs["second"], horizon=EARLY).count() == 2
    with pytest.raises(ValueError, match=f"compacted up to {HORIZON}"):
        plan_recovery(
            str(published(spark, dirs["second"], "events")), "2024-01-10T00:00:00Z"
        )


def test_failed_compaction_publishes_no_output(spark, make_lake, output, monkeypatch):
    monkeypatch.setattr(Folder, "write_text", stop_before_publishing)
    with pytest.raises(OSError, match="stopped"):
        jobs.compact_log(
            make_lake(object_events=[event("k", AFTER)]), output, horizon=HORIZON
        )
    with pytest.raises(FileNotFoundError):
        get_current_output_dir(spark, output)


def test_history_intervals_are_contiguous_within_and_across_days(make_lake):
    hours = {1: [0, 1, 2, 3], 2: [5], 4: [0, 23], 9: [1, 2, 3], 10: [4, 5, 6]}
    times = [
        f"2024-01-{day:02}T{hour:02}:00:00Z" for day in hours for hour in hours[day]
    ]
    log_df = make_lake(object_events=[event("k", time) for time in times * 2]).table(
        "object_events"
    )
    history_df = log_upkeep.state_history(log_df)
    assert rows(history_df, "valid_from", "valid_to") == multiset(
        *zip(times, [*times[1:], None])
    )


def test_history_lookup_matches_point_in_time_state(make_lake):
    log_df = make_lake(**generate_edge_case_tables(5)).table("object_events")
    as_of_df = log_upkeep.state_history(log_df).filter(
        (col("valid_from") <= BEFORE) & coalesce(col("valid_to") > BEFORE, lit(True))
    )
    actual = rows(as_of_df, "bucketname", "key", "version", "eventname", "valid_from")
    assert actual == rows(object_state.get_state_as_of(log_df, BEFORE))


ARRIVALS = [
    event("a", EARLY, "v1", received="2024-01-07T23:59:59"),
    event("a", EARLY, "v1", received="2024-01-08T00:00:00"),
    event("b", BEFORE, "gone", DELETED, received="2024-01-14T00:00:00"),
    event("a", BEFORE, "v2", received=LATE),
    event("b", EARLY, "late", received=LATE),
    event("b", EARLY, "late", received=LATE),
]
EXPECTED_WEEKLY_COUNTS = [
    (date(2024, 1, 1), 1, 1, 0, 0),
    (date(2024, 1, 8), 2, 1, 0, 1),
    (date(2024, 1, 22), 3, 0, 1, 1),
]


def read_merged_state(spark, output: str):
    return rows(object_state.flatten_state(jobs.state_table(spark, output).read()))


def test_weekly_merge_defers_incomplete_week_until_it_ends(spark, make_lake, output):
    lake = make_lake(object_events=ARRIVALS)
    assert rows(
        jobs.merge_weekly_arrivals(lake, output, today="2024-01-28")
    ) == multiset(*EXPECTED_WEEKLY_COUNTS[:2])
    for _ in range(2):
        assert rows(
            jobs.merge_weekly_arrivals(lake, output, today="2024-01-29")
        ) == multiset(*EXPECTED_WEEKLY_COUNTS)
    expected = rows(object_state.current_state(lake.table("object_events")))
    assert read_merged_state(spark, output) == expected


def test_weekly_merge_resumes_after_failure(spark, make_lake, output, monkeypatch):
    lake = make_lake(object_events=ARRIVALS)
    upsert = BucketedTable.upsert

    def fail_on_second_week(table, changes, batch, **metadata):
        if metadata["week_start"] == "2024-01-08":
            raise OSError("stopped")
        return upsert(table, changes, batch, **metadata)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BucketedTable, "upsert", fail_on_second_week)
        jobs.merge_weekly_arrivals(lake, output)
    assert read_merged_state(spark, output) == multiset(
        ("b", "a", "v1", CREATED, EARLY)
    )
    assert rows(jobs.merge_weekly_arrivals(lake, output)) == multiset(
        *EXPECTED_WEEKLY_COUNTS
    )


def test_bootstrapped_and_loaded_object_is_restored_not_deleted(
    spark, make_lake, tmp_path
):
    dirs = {name: str(tmp_path / name) for name in ["bootstrap", "loads", "recovery"]}
    initial_lake = make_lake(
        object_versions=[version("old", "v1", EARLY)],
        storage_buckets=[{"bucketname": "b", "versioning_status": "Enabled"}],
    )
    jobs.bootstrap_log(initial_lake, dirs["bootstrap"])
    locations = {
        "event_json": f"{get_current_output_dir(spark, dirs['bootstrap'])}/events"
    }
    jobs.load_event_files(Lake(spark, initial_lake.root, locations), dirs["loads"])

    updated_lake = make_lake(object_events=[event("old", AFTER, "v2")])
    log_path = updated_lake.location("object_events")

    def plan_recovery(**options):
        result = recover(spark, log_path, SNAPSHOT, dirs["recovery"], **options)
        return rows(result.manifest_rows(), "action", "version")

    assert plan_recovery() == multiset(("delete", None))
    assert plan_recovery(loads=dirs["loads"]) == multiset(("copy", "v1"))
    lake_with_loads = Lake(spark, updated_lake.root, {"event_loads": dirs["loads"]})
    assert lake_with_loads.table("object_events").count() == 2
    with pytest.raises(ValueError, match="no load has finished"):
        plan_recovery(loads=str(tmp_path / "misspelt"))


def test_end_to_end_recovery_matches_individual_steps_after_failure(
    spark, make_lake, sample_root, output, monkeypatch
):
    data_dir = str(sample_root / "sf0.01")
    step_dfs = [
        queries.load_event_files(spark, data_dir).filter("status = 'loaded'"),
        queries.ingest_existing_objects(spark, data_dir),
        queries.bootstrap_log_from_listing(spark, data_dir),
    ]
    added_events = [row for df in step_dfs for row in df.toArrow().to_pylist()]
    log_events = pq.read_table(f"{data_dir}/object_events.parquet").to_pylist()
    _, expected = run_sql(
        POINT_IN_TIME_RECOVERY, make_lake(object_events=log_events + added_events).root
    )
    assert expected != run_sql(POINT_IN_TIME_RECOVERY, data_dir)[1]

    monkeypatch.setattr(recovery_queries, "new_folder", lambda spark, label: output)
    write_text = Folder.write_text

    def fail_on_second_load(folder: Folder, name: str, text: str) -> None:
        if "loads/run-000002" in folder.root.toString():
            raise OSError("stopped")
        write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", fail_on_second_load)
        recovery_queries.load_and_recover(spark, data_dir)
    for _ in range(2):
        assert rows(recovery_queries.load_and_recover(spark, data_dir)) == expected
    stored_events = rows(
        read_loaded_events(spark, f"{output}/log/loads"), *EVENT_COLUMNS
    )
    event_sets = [
        {tuple(map(row.get, EVENT_COLUMNS)) for row in records}
        for records in (added_events, log_events)
    ]
    assert stored_events == multiset(*event_sets[0] - event_sets[1])


def test_json_object_with_trailing_text_is_marked_corrupt(spark, make_lake):
    # These lines are intentionally corrupt.
    suffixes = [
        '],"closed":true}',
        '],"other":[1',
        '],"values":[{"key":"y"}',
        ",{}",
        "]}",
        ",",
    ]
    lines = file_lines(
        "event_json", "a", [f'{{"key":"x"}}{suffix}' for suffix in suffixes]
    )
    statuses = rows(
        queries.load_event_files(spark, make_lake(input_lines=lines).root), "status"
    )
    assert statuses == {("corrupt",): len(suffixes)}
