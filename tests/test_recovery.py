"""Tests for point-in-time recovery rules and the files written by recovery jobs."""

from pathlib import Path
from random import Random
from urllib.parse import unquote

import pytest

from stratokeep.operators import recovery, recovery_checks
from stratokeep.plans import recovery as jobs
from stratokeep.sinks.batch_jobs import validate_batch_actions
from stratokeep.sinks.manifest_runs import POINTER_FILE, SUPERSEDED_FOLDER
from stratokeep.sinks.manifests import ROWS_PER_PART
from stratokeep.sinks.runs import Run, get_current_output_dir
from stratokeep.sources.csv_format import WRITE_OPTIONS
from stratokeep.sources.lake import Lake
from tests.awkward_lake import EDGE_CASE_STRINGS, generate_edge_case_tables
from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    DELETED,
    EARLY,
    LATE,
    SNAPSHOT,
    TAGGED,
    multiset,
    event,
    published,
    read_published_table,
    read_csv,
    rows,
    tags,
    version,
)

OVERWRITTEN_OBJECT_EVENTS = [
    event("overwritten", BEFORE, "v1"),
    event("overwritten", AFTER, "v2"),
]
NEW_OBJECT_EVENTS = [event("new", AFTER, "v1")]
CONFLICTING_EVENTS = [
    event("conflicted", BEFORE, "v1", sequencer="0A"),
    event("conflicted", BEFORE, "v2", sequencer="a"),
    event("conflicted", BEFORE, "v0", sequencer="9"),
    event("conflicted", AFTER, "v3"),
]


def with_bucket(bucket: str, events: list[dict]) -> list[dict]:
    return [row | {"bucketname": bucket} for row in events]


def manifests(run_dir: str | Path) -> dict[str, list[tuple]]:
    manifest_dirs = Path(run_dir).glob("manifests/[!._]*")
    return {
        unquote(path.name.removeprefix("name=")): sorted(read_csv(path))
        for path in manifest_dirs
    }


def get_batch_job_manifests(result: jobs.Recovery) -> dict[Path, tuple]:
    """Map each batch job's manifest path to its bucket and object count."""
    requests = rows(result.job_requests, "manifest_path", "bucketname", "objects")
    return {Path(path.removeprefix("file:")): tuple(rest) for path, *rest in requests}


def list_active_manifests(output: str) -> list[str]:
    """Recursively list manifest names in the output directory, excluding superseded runs."""
    paths = [path.relative_to(output) for path in Path(output).rglob("name=*")]
    return sorted(path.name for path in paths if path.parts[0] != SUPERSEDED_FOLDER)


@pytest.fixture
def recover(spark, make_lake, output):
    def run(
        events: list[dict], snapshot_time: str = SNAPSHOT, **options
    ) -> jobs.Recovery:
        log_path = make_lake(object_events=events).location("object_events")
        return jobs.recover(spark, log_path, snapshot_time, output, **options)

    return run


def test_plans_expected_action_for_each_object_history(make_lake):
    events = [
        *OVERWRITTEN_OBJECT_EVENTS * 3,
        *NEW_OBJECT_EVENTS,
        *CONFLICTING_EVENTS,
        event("untouched", BEFORE, "v1"),
        event("on the second", SNAPSHOT, "v1"),
        event("deleted", EARLY, "v1"),
        event("deleted", AFTER, "marker", DELETED),
        event("recreated", BEFORE, "marker", DELETED),
        event("recreated", AFTER, "v2"),
        event("came and went", AFTER, "v1"),
        event("came and went", LATE, "marker", DELETED),
        event("only tagged", BEFORE, "v1"),
        event("only tagged", AFTER, "v1", TAGGED),
        event("wide sequencer", BEFORE, "low", sequencer="f" * 16),
        event("wide sequencer", BEFORE, "high", sequencer="1" + "0" * 16),
        event("wide sequencer", AFTER, "v3"),
        event("before versioning", EARLY, "null"),
        event("before versioning", AFTER, "v1"),
        event("still unversioned", EARLY, "null"),
        event("no version", BEFORE),
        event("no version", AFTER),
        event("", AFTER, "v1"),
        event(None, AFTER, "v1"),
    ]
    events_df = make_lake(object_events=events).table("object_events")
    plan_df = recovery.get_planned_actions(
        recovery.compute_recovery_decisions(events_df, SNAPSHOT)
    )
    assert rows(plan_df, "key", "action", "version") == multiset(
        ("overwritten", "copy", "v1"),
        ("deleted", "copy", "v1"),
        ("wide sequencer", "copy", "high"),
        ("before versioning", "copy", "null"),
        ("new", "delete", None),
        ("recreated", "delete", None),
    )
    assert rows(recovery.find_version_conflicts(events_df, SNAPSHOT)) == multiset(
        ("b", "conflicted", "v1", "a"), ("b", "conflicted", "v2", "a")
    )


def test_applying_plan_restores_snapshot_state(make_lake):
    rng, events, state, snapshot_state = Random(3), [], {}, {}
    for i in range(2000):
        key, time = f"k{rng.randrange(300)}", f"2024-01-{11 + i // 100}T00:00:00Z"
        event_name = rng.choice([CREATED, CREATED, DELETED])
        events += [event(key, time, f"v{i}", event_name, f"{i + 1:x}")] * rng.randint(
            1, 2
        )
        state.pop(key, None)
        if event_name == CREATED:
            state[key] = f"v{i}"
        if time <= SNAPSHOT:
            snapshot_state = dict(state)
    rng.shuffle(events)
    events_df = make_lake(object_events=events).table("object_events").repartition(5)

    plan_df = recovery.get_planned_actions(
        recovery.compute_recovery_decisions(events_df, SNAPSHOT)
    )
    for action, _, key, restored_version in sorted(rows(plan_df)):
        state[key] = restored_version if action == "copy" else None
    mismatched_keys = {
        key
        for key in {*state, *snapshot_state}
        if state.get(key) != snapshot_state.get(key)
    }

    # A create and delete in the same second can leave an extra copy; residuals must report these.
    residuals_df = recovery_checks.find_recovery_residuals(
        recovery.compute_recovery_decisions(events_df, SNAPSHOT)
    )
    assert rows(residuals_df) == multiset(
        *[("b", key, None, state[key]) for key in mismatched_keys]
    )
    assert len(mismatched_keys) < len(snapshot_state) / 20


def test_shared_or_null_version_drops_restores_only_when_matching_by_version(make_lake):
    shared_version_events = [*OVERWRITTEN_OBJECT_EVENTS, event("other", EARLY, "v1")]
    null_version_events = [*OVERWRITTEN_OBJECT_EVENTS, event("other", EARLY)]
    for events in [shared_version_events, null_version_events]:
        events_df = make_lake(object_events=events).table("object_events")
        assert rows(recovery.files_to_restore(events_df, SNAPSHOT), "key") == multiset(
            ("overwritten",)
        )
        assert not rows(recovery.find_files_to_restore_by_version(events_df, SNAPSHOT))


def test_manifests_are_headerless_files_per_bucket_and_action(recover):
    result = recover(
        OVERWRITTEN_OBJECT_EVENTS
        + NEW_OBJECT_EVENTS
        + CONFLICTING_EVENTS
        + with_bucket("c", NEW_OBJECT_EVENTS),
        skip_conflicts=True,
    )
    assert result.error is None
    assert manifests(result.folder) == {
        "b_restore.csv": [("b", "overwritten", "v1")],
        "b_delete.csv": [("b", "new")],
        "c_delete.csv": [("c", "new")],
    }
    assert sorted(read_csv(Path(result.folder, jobs.CONFLICT_LIST))) == [
        ("b", "conflicted", "v1", "a"),
        ("b", "conflicted", "v2", "a"),
    ]


def test_manifests_round_trip_special_characters(recover):
    keys = [
        *EDGE_CASE_STRINGS,
        "\r",
        "\n",
        '"',
        '""',
        '\\"',
        "\t",
        "\ufeff",
        "null",
        "\0null\0",
        "x" * 5000,
    ]
    buckets = ["b", "", "_hidden", "../up", "a:b*c", "#d", "é", "b c", "1+1%20"]
    events = [
        event(key, time, version_id, bucket=bucket)
        for bucket in buckets
        for key in keys
        for time, version_id in [(BEFORE, ""), (AFTER, "v2")]
    ]
    result = recover(events, batch_role="role", delete_function="remove")
    expected = [(bucket, key, "") for bucket in buckets for key in keys]
    assert rows(result.manifest_rows()) == multiset(
        *[("copy", *row) for row in expected]
    )
    written = manifests(result.folder)
    assert written.keys() == {f"{name}_restore.csv" for name in buckets}
    for path, (bucket, object_count) in get_batch_job_manifests(result).items():
        assert [record[0] for record in read_csv(path)] == [bucket] * object_count
    assert sorted(row for records in written.values() for row in records) == sorted(
        expected
    )


@pytest.mark.parametrize("size", [5, ROWS_PER_PART + 5])
def test_manifest_is_directory_of_part_files_regardless_of_size(
    spark, settings, tmp_path, output, size
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"})
    constants = {"bucketname": "b", "eventname": CREATED, "eventtime": AFTER}
    constants |= {"version": "v", "sequencer": "1"}
    columns = [f"'{value}' AS {name}" for name, value in constants.items()]
    log_path = str(tmp_path / "log")
    spark.range(0, size, 1, 8).selectExpr("string(id) AS key", *columns).write.parquet(
        log_path
    )
    result = jobs.recover(
        spark, log_path, SNAPSHOT, output, batch_role="role", delete_function="remove"
    )

    manifest_dir = Path(result.folder, "manifests/name=b_delete.csv")
    job_manifests = get_batch_job_manifests(result)
    assert sorted(job_manifests) == sorted(manifest_dir.glob("[!.]*"))
    assert sum(object_count for _, object_count in job_manifests.values()) == size
    for path, (_, object_count) in job_manifests.items():
        assert len(path.read_text().splitlines()) == object_count <= ROWS_PER_PART
    writer_task_ids = {path.name.split("-")[1] for path in job_manifests}
    assert (len(writer_task_ids) > 1) == (size > 5)


def test_keys_can_be_percent_encoded(recover):
    result = recover([event("a b,é+", AFTER)], encode_keys=True)
    assert manifests(result.folder) == {"b_delete.csv": [("b", "a%20b%2C%C3%A9%2B")]}


def test_rerun_supersedes_all_previous_manifests(spark, recover, output):
    with Run(spark, output) as unrelated_run:
        unrelated_run.table("events", spark.range(1))
    first_result = recover(
        OVERWRITTEN_OBJECT_EVENTS + with_bucket("c", NEW_OBJECT_EVENTS)
    )
    result = recover(OVERWRITTEN_OBJECT_EVENTS, snapshot_time=LATE)
    assert get_current_output_dir(spark, output) == result.folder
    assert Path(output, POINTER_FILE).read_text().strip() == Path(result.folder).name
    assert list_active_manifests(output) == []
    assert (
        len(manifests(Path(output, SUPERSEDED_FOLDER, Path(first_result.folder).name)))
        == 2
    )
    assert Path(unrelated_run.folder).is_dir()
    assert not rows(result.manifest_rows())


def test_failed_run_is_not_published_and_next_run_succeeds(
    spark, recover, output, monkeypatch
):
    first_result = recover(NEW_OBJECT_EVENTS)
    original_write_manifests = jobs.write_manifests

    def fail_before_deletes(plan, *args, **options):
        original_write_manifests(plan.filter("action = 'copy'"), *args, **options)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(jobs, "write_manifests", fail_before_deletes)
        recover(with_bucket("c", OVERWRITTEN_OBJECT_EVENTS + NEW_OBJECT_EVENTS))
    assert get_current_output_dir(spark, output) == first_result.folder

    recover(OVERWRITTEN_OBJECT_EVENTS)
    assert list(manifests(published(spark, output))) == ["b_restore.csv"]
    assert list_active_manifests(output) == ["name=b_restore.csv"]


def test_conflict_fails_restore_but_not_deletes(recover):
    result = recover(
        OVERWRITTEN_OBJECT_EVENTS + NEW_OBJECT_EVENTS + CONFLICTING_EVENTS,
        batch_role="role",
        delete_function="remove",
    )
    assert jobs.CONFLICT_LIST in result.error
    assert list(manifests(result.folder)) == ["b_delete.csv"]
    assert rows(result.job_requests, "action") == multiset(("delete",))
    assert rows(result.outcome()) == multiset(
        ("restore", "failed", 1, 0, 0), ("delete", "written", 0, 1, 1)
    )


def test_strict_run_without_conflicts_writes_both_actions(recover):
    result = recover(
        OVERWRITTEN_OBJECT_EVENTS + with_bucket("c", OVERWRITTEN_OBJECT_EVENTS)
    )
    assert rows(result.outcome()) == multiset(
        ("restore", "written", 0, 2, 2), ("delete", "written", 0, 0, 0)
    )


@pytest.mark.parametrize(
    ("only", "skip", "expected"),
    [("", "", "abc"), ("a,b", "b", "a"), ("", "a", "bc"), ("A", "", "")],
)
def test_applies_bucket_filters_and_skip_delete(recover, only, skip, expected):
    events = [
        row
        for bucket in "abc"
        for row in with_bucket(bucket, OVERWRITTEN_OBJECT_EVENTS + NEW_OBJECT_EVENTS)
    ]
    result = recover(events, restore_buckets=only, skip_buckets=skip, skip_delete=True)
    assert sorted(manifests(result.folder)) == [
        f"{bucket}_restore.csv" for bucket in expected
    ]


def test_job_requests_include_all_submission_fields(recover):
    options = {
        "batch_role": "role",
        "delete_function": "remove",
        "report_bucket": "reports",
    }
    requests_df = recover(
        OVERWRITTEN_OBJECT_EVENTS + NEW_OBJECT_EVENTS, **options
    ).job_requests
    action_columns = (
        "operation",
        "target_bucket",
        "metadata_directive",
        "storage_class",
        "delete_function",
    )
    assert rows(requests_df, "manifest_fields", *action_columns) == multiset(
        (
            "Bucket,Key,VersionId",
            "S3PutObjectCopy",
            "b",
            "COPY",
            "INTELLIGENT_TIERING",
            None,
        ),
        ("Bucket,Key", "LambdaInvoke", None, None, None, "remove"),
    )
    shared_values = rows(
        requests_df, "manifest_format", "role", "priority", "confirmation_required"
    )
    assert shared_values == {("S3BatchOperations_CSV_20180820", "role", 10, False): 2}
    expected_report = (
        "reports",
        "Report_CSV_20180820",
        "AllTasks",
        "batch-operations-report",
    )
    assert rows(requests_df, "report.*") == {expected_report: 2}


def test_recovery_from_inventory_reports_matches_recovery_from_table(
    spark, make_lake, tmp_path, output
):
    lake = make_lake(**generate_edge_case_tables(2))
    reports_df = lake.table("object_versions").selectExpr("*", "bucketname AS bucket")
    reports_df.write.options(**WRITE_OPTIONS).partitionBy("bucket").csv(
        str(tmp_path / "reports")
    )
    plan_df = jobs.recover_from_inventory(lake, SNAPSHOT, output)
    expected = rows(plan_df), manifests(published(spark, output))
    assert sum(map(len, expected[1].values())) == expected[0].total() > 0

    locations = {"storage_buckets": lake.location("storage_buckets")}
    reports_lake = Lake(
        spark, None, locations | {"inventory_reports": str(tmp_path / "reports")}
    )
    plan_df = jobs.recover_from_inventory(reports_lake, SNAPSHOT, output)
    assert (rows(plan_df), manifests(published(spark, output))) == expected
    assert len(list_active_manifests(output)) == len(expected[1])
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        jobs.recover_from_inventory(lake, "2024-01-20", output)


def test_rejects_invalid_arguments_before_writing_output(recover, output):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        recover(NEW_OBJECT_EVENTS, snapshot_time="2024-01-20")
    with pytest.raises(ValueError, match="delete function"):
        recover(NEW_OBJECT_EVENTS, batch_role="role")
    with pytest.raises(ValueError, match="batch action"):
        validate_batch_actions(["archive"], "remove")
    assert not Path(output).exists()


def test_rejects_table_missing_event_log_columns(spark, make_lake, output):
    with pytest.raises(ValueError, match="lacks version, eventname"):
        jobs.recover(spark, make_lake().location("object_versions"), SNAPSHOT, output)


def test_recovery_by_tag_rejects_unversioned_buckets(spark, make_lake, output):
    lake = make_lake(
        object_events=[
            row for bucket in "abcd" for row in with_bucket(bucket, NEW_OBJECT_EVENTS)
        ],
        storage_buckets=[
            {
                "bucketname": "a",
                "versioning_status": "Enabled",
                "tags": tags(Keep="yes"),
            },
            {
                "bucketname": "b",
                "versioning_status": "Enabled",
                "tags": tags(Keep="Yes"),
            },
            {
                "bucketname": "c",
                "versioning_status": "Suspended",
                "tags": tags(Keep="yes"),
            },
            {"bucketname": "d", "tags": tags(Keep="yes")},
        ],
    )
    result = jobs.recover_by_tag(
        lake, SNAPSHOT, output, tag_key="Keep", tag_value="yes"
    )
    assert list(manifests(result.folder)) == ["a_delete.csv"]
    rejected_df = read_published_table(spark, output, "refused_buckets")
    assert rows(rejected_df) == multiset(("c", "Suspended"), ("d", "NotEnabled"))


def test_subsecond_listing_timestamps_resolve_conflicts(spark, make_lake, output):
    earlier = "2024-01-19T12:00:00.1"
    later = "2024-01-19T12:00:00.2"
    lake = make_lake(
        object_events=[
            row for bucket in "abcd" for row in with_bucket(bucket, CONFLICTING_EVENTS)
        ],
        object_versions=[
            *[version("conflicted", "v1", later, bucket="a")] * 2,
            version("conflicted", "v2", earlier, bucket="a"),
            version("conflicted", "v1", earlier, bucket="b"),
            version("conflicted", "v2", earlier, bucket="b"),
            version("conflicted", "v1", later, bucket="c", marker=True),
            version("conflicted", "v2", earlier, bucket="c"),
        ],
    )
    repairs_df = jobs.repair_conflicts(lake, SNAPSHOT, output)
    assert rows(repairs_df.drop("key")) == multiset(
        ("a", 2, 2, "v1"), ("b", 2, 2, None), ("c", 2, 1, "v2"), ("d", 2, 0, None)
    )
    assert manifests(published(spark, output)) == {
        "a_restore.csv": [("a", "conflicted", "v1")],
        "c_restore.csv": [("c", "conflicted", "v2")],
    }
    unresolved = read_csv(published(spark, output, "unsettled.csv"))
    assert {record[0] for record in unresolved} == {"bucketname", "b", "d"}


def test_check_recovery_reports_missing_versions_and_residuals(
    spark, make_lake, output
):
    lake = make_lake(
        object_events=OVERWRITTEN_OBJECT_EVENTS
        + CONFLICTING_EVENTS
        + with_bucket("c", OVERWRITTEN_OBJECT_EVENTS),
        object_versions=[version("overwritten", "v1", size=7)],
    )
    feasibility_df = jobs.check_recovery(lake, SNAPSHOT, output)
    assert rows(feasibility_df, "bucketname", "available", "size_bytes") == multiset(
        ("b", True, 7), ("c", False, None)
    )
    assert rows(read_published_table(spark, output, "residuals")) == multiset(
        ("b", "conflicted", "v2", "v3")
    )
