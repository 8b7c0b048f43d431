"""Tests for active manifests, their exact contents, and the job requests pinned to them."""

import csv
import hashlib
import io
from itertools import batched
from pathlib import Path
from random import Random

import pytest

from stratokeep.cli import main
from stratokeep.operators.keyed import with_position
from stratokeep.plans import recovery as jobs
from stratokeep.sinks.manifest_runs import (
    DRY_RUN_FOLDER,
    POINTER_FILE,
    read_active_tasks,
    get_active_runs,
)
from stratokeep.sinks.runs import list_finished_runs
from stratokeep.sources.lake import Lake
from stratokeep.storage import Folder
from tests.awkward_lake import EDGE_CASE_STRINGS
from tests.support import (
    AFTER,
    BEFORE,
    LATE,
    SNAPSHOT,
    multiset,
    event,
    read_published_table,
    rows,
    version,
)
from tests.test_recovery import (
    CONFLICTING_EVENTS,
    NEW_OBJECT_EVENTS,
    OVERWRITTEN_OBJECT_EVENTS,
    with_bucket,
)

JOB_REQUEST_OPTIONS = {"batch_role": "role", "delete_function": "remove"}
RECOVERY_ROWS = [("recovery", "b", "overwritten", "v1"), ("recovery", "b", "new", None)]
REPAIR_ROWS = [("repair", "b", "conflicted", "v2"), ("repair", "c", "conflicted", "v2")]


@pytest.fixture
def lake(make_lake) -> Lake:
    return make_lake(
        object_events=OVERWRITTEN_OBJECT_EVENTS
        + NEW_OBJECT_EVENTS
        + CONFLICTING_EVENTS
        + with_bucket("c", CONFLICTING_EVENTS),
        object_versions=[version("conflicted", "v2", bucket=bucket) for bucket in "bc"],
    )


@pytest.fixture
def recover(spark, lake, output):
    def run(snapshot_time: str = SNAPSHOT, **options) -> jobs.Recovery:
        options = {"skip_conflicts": True} | options
        return jobs.recover(
            spark, lake.location("object_events"), snapshot_time, output, **options
        )

    return run


def read_active_manifest_rows(spark, output: str):
    """Return active rows, asserting the pointer and visible run folders match the active runs."""
    run_names = [run.name for run in get_active_runs(spark, output).values()]
    assert Path(output, POINTER_FILE).read_text().split() == run_names
    assert sorted(path.name for path in Path(output).glob("run-*")) == sorted(run_names)
    return rows(
        read_active_tasks(spark, output), "kind", "bucketname", "key", "version"
    )


def test_repair_extends_recovery_and_dry_runs_preserve_active_manifests(
    spark, lake, recover, output
):
    recover()
    for _ in range(2):
        jobs.repair_conflicts(lake, SNAPSHOT, output)
    assert read_active_manifest_rows(spark, output) == multiset(
        *RECOVERY_ROWS, *REPAIR_ROWS
    )

    recover(LATE, dry_run=True)
    dry_run_result = recover(skip_delete=True, dry_run=True, **JOB_REQUEST_OPTIONS)
    assert rows(dry_run_result.job_requests, "confirmation_required") == multiset(
        (True,)
    )
    assert read_active_manifest_rows(spark, f"{output}/{DRY_RUN_FOLDER}") == multiset(
        RECOVERY_ROWS[0]
    )
    assert read_active_manifest_rows(spark, output) == multiset(
        *RECOVERY_ROWS, *REPAIR_ROWS
    )

    recover(skip_delete=True)
    assert read_active_manifest_rows(spark, output) == multiset(
        RECOVERY_ROWS[0], *REPAIR_ROWS
    )
    recover(LATE)
    assert read_active_manifest_rows(spark, output) == multiset()


def test_repair_can_precede_recovery_and_is_superseded_when_conflicts_change(
    spark, lake, recover, output
):
    jobs.repair_conflicts(lake, SNAPSHOT, output)
    recover()
    assert read_active_manifest_rows(spark, output) == multiset(
        *RECOVERY_ROWS, *REPAIR_ROWS
    )
    recover(skip_buckets="c")
    assert read_active_manifest_rows(spark, output) == multiset(*RECOVERY_ROWS)


def test_repair_is_scoped_to_active_recovery_and_needs_no_event_log(
    spark, lake, recover, output
):
    recover(skip_buckets="c")
    listing_only_lake = Lake(
        spark, None, {"object_versions": lake.location("object_versions")}
    )
    jobs.repair_conflicts(listing_only_lake, SNAPSHOT, output)
    with pytest.raises(ValueError, match="no recovery from the log to"):
        jobs.repair_conflicts(lake, BEFORE, output)
    assert read_active_manifest_rows(spark, output) == multiset(
        *RECOVERY_ROWS, REPAIR_ROWS[0]
    )


def test_failure_while_archiving_old_runs_leaves_only_new_run_active(
    spark, lake, recover, output, monkeypatch
):
    original_rename = Folder.rename

    def fail_on_run_rename(folder: Folder, name: str, new_name: str) -> None:
        if name.startswith("run-"):
            raise OSError("stopped")
        original_rename(folder, name, new_name)

    recover()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "rename", fail_on_run_rename)
        recover(skip_delete=True)
    assert rows(read_active_tasks(spark, output), "key") == multiset(("overwritten",))
    jobs.repair_conflicts(lake, SNAPSHOT, output)
    assert read_active_manifest_rows(spark, output) == multiset(
        RECOVERY_ROWS[0], *REPAIR_ROWS
    )


def uri_to_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_manifest_bytes_match_sorted_records_regardless_of_event_order(
    spark, make_lake, output
):
    keys = {
        *EDGE_CASE_STRINGS,
        *'\r\n\t"#,',
        "\r\n",
        " x ",
        "￿",
        "😀",
        *map(str, range(30)),
    } - {""}
    events = [event(key, AFTER, "v2", bucket=bucket) for key in keys for bucket in "ab"]
    events += [event(key, BEFORE, 'v,"1"', bucket="a") for key in keys]
    expected = {}
    for bucket, action, extra_fields in [("a", "copy", ['v,"1"']), ("b", "delete", [])]:
        for part, part_keys in enumerate(
            batched(sorted(keys, key=str.encode), 7), start=1
        ):
            buffer = io.StringIO()
            csv.writer(buffer).writerows(
                [bucket, key, *extra_fields] for key in part_keys
            )
            expected[bucket, action, part, len(part_keys)] = buffer.getvalue().encode()

    for log in (events, Random(1).sample(events * 2, 2 * len(events))):
        log_path = make_lake(object_events=log).location("object_events")
        result = jobs.recover(
            spark, log_path, SNAPSHOT, output, rows_per_part=7, **JOB_REQUEST_OPTIONS
        )
        actual = {}
        for job in result.job_requests.collect():
            content = uri_to_path(job.manifest_path).read_bytes()
            assert (job.size_bytes, job.etag) == (
                len(content),
                hashlib.md5(content).hexdigest(),
            )
            assert (
                job.invocation_schema_version
                == {"copy": None, "delete": "1.0"}[job.action]
            )
            actual[job.bucketname, job.action, job.part, job.objects] = content
        assert actual == expected
        assert len(list(Path(result.folder).glob("manifests/*/part-*"))) == len(
            expected
        )


def test_no_request_is_published_when_manifest_part_is_missing(
    spark, recover, output, monkeypatch
):
    original_write_manifests = jobs.write_manifests

    def write_and_delete_part(plan, folder: str, **options):
        parts = original_write_manifests(plan, folder, **options)
        next(Path(folder).glob("manifests/*delete.csv/part-*")).unlink()
        return parts

    monkeypatch.setattr(jobs, "write_manifests", write_and_delete_part)
    with pytest.raises(Exception, match="part 1 of b_delete.csv is missing"):
        recover(**JOB_REQUEST_OPTIONS)
    assert list_finished_runs(spark, output) == []


def test_verify_requests_detects_changed_and_missing_manifests(
    spark, lake, recover, output, tmp_path
):
    paths = dict(
        rows(
            recover(**JOB_REQUEST_OPTIONS).job_requests, "action", "manifest_path"
        ).keys()
    )
    jobs.repair_conflicts(lake, SNAPSHOT, output, batch_role="role")
    report_dir = str(tmp_path / "report")
    command = [
        "recovery",
        "verify-requests",
        "--recovery-dir",
        output,
        "--output-dir",
        report_dir,
    ]
    assert main(command, spark) == 0

    changed_path = uri_to_path(paths["copy"])
    changed_path.write_bytes(changed_path.read_bytes().replace(b"v1", b"v9"))
    changed_path.with_name(f".{changed_path.name}.crc").unlink()
    uri_to_path(paths["delete"]).unlink()
    assert main(command, spark) == 1
    assert rows(
        read_published_table(spark, report_dir, "requests"), "kind", "action", "status"
    ) == multiset(
        ("recovery", "copy", "changed"),
        ("recovery", "delete", "missing"),
        *[("repair", "copy", "ready")] * 2,
    )


def test_positions_are_consecutive_across_partitions_of_skewed_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id % 3 % 2 * id % 7 AS g", "md5(string(id)) AS k"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY g ORDER BY k) - 1"
    )
    assert rows(with_position(df, "g", "k", "position")) == rows(expected_df)
