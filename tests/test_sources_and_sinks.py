"""Tests for readers and writers: lossless round trips, input splits, and keyed tables."""

import gzip
import json
from contextlib import ExitStack
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from stratokeep.session import changed_settings
from stratokeep.sinks.runs import Run, list_finished_runs
from stratokeep.sources.csv_format import WRITE_OPTIONS, csv_reader
from stratokeep.sources.event_log import read_event_log
from stratokeep.sources.inventory import read_inventory
from stratokeep.sources.lake import Lake
from stratokeep.sources.lines import read_lines
from stratokeep.sources.overrides import parse_override_files
from stratokeep.storage import ScratchTables, materialize, get_checkpoint_dir
from tests.awkward_lake import generate_edge_case_tables
from tests.support import multiset, file_lines, read_csv, rows


def test_line_numbers_are_consecutive_across_input_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        f"{size}.txt": ["x" * (i % 40) for i in range(size)] for size in (2, 3, 500)
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    actual = rows(
        read_lines(spark, str(tmp_path), "user_list"), "file_name", "line_no", "line"
    )
    assert sorted((Path(name).name, *rest) for name, *rest in actual.elements()) == [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]


def test_override_parsing_matches_json_loads(make_lake):
    # Fuzz the parser with two valid files and randomly corrupted variants of them.
    entries = [
        {"distribution_id": "E1", "a{": '"},{\\', "b": None},
        {},
        {"distribution_id": "é"},
    ]
    rng = Random(2)
    texts = [json.dumps(entries), json.dumps(entries, indent=1)]
    for _ in range(1500):
        text = rng.choice(texts[:2])
        offset = rng.randrange(len(text) + 1)
        fragment = rng.choice(["", "", *'{}[],:"\\\n 1', "{},", "null"])
        texts.append(
            text[:offset] + fragment + text[offset + rng.choice([0, 1, 1, 4, 900]) :]
        )

    expected_entries, expected_rejects = [], []
    for file_index, text in enumerate(texts):
        file_name = f"origin_overrides/{file_index}"
        try:
            parsed = json.loads(text)
            values = [value for entry in parsed + [] for value in entry.values()]
        except (ValueError, TypeError, AttributeError):
            values = [0]
        if not all(value is None or isinstance(value, str) for value in values):
            expected_rejects.append((file_name, "unreadable_file"))
            continue
        for position, entry in enumerate(parsed, start=1):
            distribution_id = entry.pop("distribution_id", None)
            expected_entries.append(
                (file_name, position, distribution_id, list(entry.items()))
            )

    lines = [
        row
        for file_index, text in enumerate(texts)
        for row in file_lines(
            "origin_overrides", str(file_index), text.split("\n"), step=5000
        )
    ]
    entries_df, rejects_df = parse_override_files(
        make_lake(input_lines=lines).lines("origin_overrides")
    )
    assert rows(rejects_df) == multiset(*expected_rejects)
    assert sorted(entries_df.collect()) == sorted(expected_entries)


def test_csv_dialect_round_trips_arbitrary_text(spark, output):
    rng, tokens = Random(1), [*'a,"\n\r \t\\#\0é\u2028😀', "\r\n", "null"]

    def generate_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=n)) for n in range(6)]]
        )

    records = [(generate_text(), generate_text(), generate_text()) for _ in range(5000)]
    df = spark.createDataFrame(records, "a string, b string, c string")
    df.write.options(**WRITE_OPTIONS).csv(output)
    assert rows(csv_reader(spark, df.schema).load(output)) == multiset(*records)
    expected_csv_rows = [tuple(value or "" for value in record) for record in records]
    assert multiset(*read_csv(Path(output))) == multiset(*expected_csv_rows)


def test_inventory_reports_round_trip(spark, make_lake, output):
    versions_df = make_lake(**generate_edge_case_tables(8)).table("object_versions")
    writer = versions_df.withColumn("bucket", col("bucketname")).write.partitionBy(
        "bucket"
    )
    writer.options(**WRITE_OPTIONS, maxRecordsPerFile=100).csv(output)
    assert rows(read_inventory(spark, output, "All")) == rows(versions_df)
    assert rows(read_inventory(spark, output, "Current")) == rows(
        versions_df.filter("is_latest")
    )
    with pytest.raises(ValueError, match="All, Current"):
        read_inventory(spark, output, "all")


def test_inventory_reads_gzip_reports_and_skips_other_files(spark, tmp_path):
    (tmp_path / "b/data").mkdir(parents=True)
    (tmp_path / "b/manifest.json").write_text("{}")
    report = '"b","k","v1","true","false","2024-01-19T12:00:00.000Z","5"\n'
    (tmp_path / "b/data/1.csv.gz").write_bytes(gzip.compress(report.encode()))
    assert rows(read_inventory(spark, str(tmp_path)), "key", "size_bytes") == multiset(
        ("k", 5)
    )


def test_json_event_log_fails_fast_on_corrupt_record(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "log.json").write_text(
        '{"bucketName": "b", "key": "k"}\n{"bucketName": "b", "ke'
    )
    with pytest.raises(Exception, match="log.json"):
        read_event_log(spark, str(tmp_path), "json").collect()


def test_run_is_not_published_when_background_write_fails(spark, output):
    with pytest.raises(Exception, match="bad row"), Run(spark, output) as run:
        run.table("good", spark.range(1))
        run.report("bad", spark.range(1).filter(raise_error("bad row").cast("boolean")))
    assert list_finished_runs(spark, output) == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    (file_path,) = materialize(spark.range(0, 1, 1, 1), "test").inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file_path


def test_scratch_tables_are_deleted_on_release_and_exit(spark):
    with ScratchTables(spark, "test") as scratch:
        first_df, second_df = (
            scratch.table(spark.range(0, 1, 1, 1), "step") for _ in range(2)
        )
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        scratch.release(first_df)
        assert [path.exists() for path in files] == [False, True]
    assert not files[1].exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_lake_rejects_unknown_input_name(spark):
    with pytest.raises(ValueError, match="user_list"):
        Lake(spark, "lake", {"users_list": "leavers.csv"})


def test_overlapping_config_overrides_restore_original_value(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(changed_settings(spark, {config_key: "1"}))
        second.enter_context(changed_settings(spark, {config_key: "2"}))
        first.close()
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key) == original_value
