"""End-to-end CLI tests, from argument parsing to published output."""

import subprocess
import sys
from pathlib import Path

import pytest

import stratokeep
from stratokeep.cli import COMMANDS, build_parser, main
from stratokeep.streaming.events import read_hourly_activity
from tests.support import (
    AFTER,
    BEFORE,
    DELETED,
    SNAPSHOT,
    multiset,
    event,
    read_published_table,
    rows,
    write_rows,
)


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for group, jobs in COMMANDS.items():
        for name in jobs:
            with pytest.raises(SystemExit) as exc_info:
                parser.parse_args([group, name, "--help"])
            assert exc_info.value.code == 0
            assert "--output-dir" in capsys.readouterr().out


def test_exit_code_reflects_recovery_status(spark, make_lake, output, capsys):
    events = [
        event("k", BEFORE, "v1"),
        event("k", BEFORE, "v2"),
        event("k", AFTER, "v3"),
    ]
    log_path = make_lake(object_events=events).location("object_events")
    command = [
        "recovery",
        "run",
        "--log-location",
        log_path,
        "--output-dir",
        output,
        "--snapshot-time",
    ]
    assert main([*command, SNAPSHOT], spark) == 1
    assert main([*command, SNAPSHOT, "--skip-conflicts"], spark) == 0
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "yesterday"], spark)
    assert exc_info.value.code == 2
    assert "yyyy-MM-ddTHH:mm:ssZ" in capsys.readouterr().err


def test_list_job_runs_as_first_query_in_new_spark_application(
    spark, sample_root, output
):
    path_args = ["--data-dir", str(sample_root / "sf0.001"), "--output-dir", output]
    job_args = ["imports", "security-group-rules", "--resource", "rule.all"]
    command = [sys.executable, "-m", "stratokeep", *job_args, *path_args]
    subprocess.run(
        command, cwd=Path(stratokeep.__file__).parents[1], check=True, timeout=300
    )
    assert read_published_table(spark, output, "rules").count() > 0


def test_restore_fails_on_empty_backup_bucket(spark, make_lake, output):
    path_args = ["--data-dir", make_lake().root, "--output-dir", output]
    assert main(["restore", "database-dumps", "--bucket", "b", *path_args], spark) == 1


def test_csv_input_overrides_lake_lists(spark, sample_root, tmp_path, output):
    users_csv = tmp_path / "leavers.csv"
    users_csv.write_text("\ufeffuser\r\nnobody\r\n", encoding="utf-8")
    input_args = [
        "--data-dir",
        str(sample_root / "sf0.001"),
        "--input",
        f"user_list={users_csv}",
    ]
    assert main(["access", "offboard", *input_args, "--output-dir", output], spark) == 0
    assert rows(read_published_table(spark, output, "plan")) == multiset(
        ("nobody", 0, "unknown_user", None)
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            'find resources --types ec2:instance,ec2:image --tags {"Team":["platform"]}',
            "resources",
        ),
        ("buckets list-versioned --exclude PROD", "buckets"),
        ("buckets undelete --current-only", "plan"),
        ("cdn audit", "issues"),
        ("cdn check-overrides", "rejects"),
        ("cdn firewall --acl-id a --no-force", "distributions"),
        (
            "compute replicate-images --source-region xa-west-1 --replica-region b",
            "actions",
        ),
        ("compute require-tokens", "plan"),
        ("disks clean-cascade", "plan"),
        ("disks lineage", "lineage"),
        ("dns resolve", "endpoints"),
        ("items drift --source catalog_live --destination catalog_standby", "drift"),
        ("log profile --one-in 100", "hot_objects"),
        (f"recovery from-inventory --snapshot-time {SNAPSHOT}", "plan"),
        ("recovery readiness", "readiness"),
        ("recovery suggest-time --factor 4.5", "suggestions"),
        (f"recovery compare-times --snapshot-times {AFTER},{BEFORE}", "counts"),
    ],
)
def test_commands_publish_their_tables(spark, sample_root, output, command, table):
    path_args = ["--data-dir", str(sample_root / "sf0.01"), "--output-dir", output]
    assert main([*command.split(), *path_args], spark) == 0
    assert read_published_table(spark, output, table).count() > 0


def test_stream_command_processes_landing_files(spark, tmp_path, output):
    write_rows(
        tmp_path / "landing/1.parquet",
        "object_events",
        [event("k", AFTER, name=DELETED)],
    )
    path_args = ["--landing-dir", str(tmp_path / "landing"), "--output-dir", output]
    options = ["--min-deletes", "1", "--files-per-batch", "1"]
    assert main(["stream", "delete-bursts", *path_args, *options], spark) == 0
    assert rows(read_hourly_activity(spark, output), "deletes", "alert") == multiset(
        (1, True)
    )
