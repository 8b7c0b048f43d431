"""Scalability tests that inspect physical plans and shuffle sizes."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from stratokeep import storage
from stratokeep.operators import (
    activity,
    disks,
    dns,
    key_filter,
    log_upkeep,
    object_state,
    recovery,
    versions,
)
from stratokeep.operators.key_filter import MAX_BYTES_SETTING, prefilter_by_keys
from stratokeep.operators.keyed import with_found_flag
from stratokeep.operators.salting import HotKeys
from stratokeep.plans.event_log import compact_log
from stratokeep.plans.recovery import recover
from stratokeep.sinks import runs
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sources.csv_lists import parse_list_records
from stratokeep.sources.event_log import read_event_log
from stratokeep.sources.listings import parse_pages
from stratokeep.sources.overrides import parse_override_files
from stratokeep.streaming import events as streams
from tests.awkward_lake import generate_edge_case_tables
from tests.plan_metrics import (
    get_executed_plan,
    scanned_rows,
    shuffled_rows,
    get_shuffle_read_sizes,
)
from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    EARLY,
    LATE,
    SNAPSHOT,
    multiset,
    event,
    published,
    rows,
    run_sql,
    write_rows,
)
from tests.test_queries_match_sql import QUERIES

ROW_COUNT = 90_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def large_cluster(settings):
    """Lower Spark's size thresholds so the test data is planned like a large dataset."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stored_steps(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to scratch tables during a test, in write order."""
    steps = []
    original_write_table = storage.write_table

    def record_write(df: DataFrame, *args) -> DataFrame:
        steps.append(df)
        return original_write_table(df, *args)

    monkeypatch.setattr(storage, "write_table", record_write)
    return steps


@pytest.fixture(params=["one object", "one version", "one second", "one event"])
def skewed_log(request, spark) -> DataFrame:
    """Build a combined log and listing: a third of rows share an object, version, second or event."""
    skewed_id = "if(id % 3 = 0, 70000, id)"
    version_expr = skewed_id if request.param in ("one version", "one event") else "id"
    offset_expr = skewed_id if request.param in ("one second", "one event") else "id"
    timestamp_expr = f"timestamp_seconds(1704067200 + {offset_expr} * 28)"
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "'b' AS bucketname",
        "if(id % 3 = 0, 'hot', md5(string(id % 20011))) AS key",
        f"md5(string({version_expr})) AS version",
        f"'{CREATED}' AS eventname",
        f"date_format({timestamp_expr}, \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS eventtime",
        f"hex({version_expr}) AS sequencer",
        f"{timestamp_expr} AS received_at",
        "version AS version_id",
        "received_at AS last_modified",
        "false AS is_latest",
        "true AS is_delete_marker",
        "1L AS size_bytes",
    )


def versioned(df: DataFrame) -> DataFrame:
    return df.sparkSession.sql(
        "SELECT 'b' AS bucketname, 'Enabled' AS versioning_status"
    )


OPERATORS = {
    "state": object_state.current_state,
    "recovery": lambda df: recovery.compute_recovery_decisions(df, SNAPSHOT),
    "candidates": lambda df: recovery.files_to_restore(df, SNAPSHOT),
    "sweep": lambda df: recovery.sweep_snapshot_times(
        df, ["2024-01-10T00:00:00Z", SNAPSHOT]
    ),
    "history": log_upkeep.state_history,
    "compaction": lambda df: log_upkeep.compact_log(df, LATE),
    "hours": activity.hourly_changes,
    "latest versions": versions.latest_versions,
    "hiding markers": lambda df: versions.hiding_markers(df, versioned(df)),
}


def get_max_shuffle_read_fraction(*dfs: DataFrame) -> float:
    """Return the largest per-task shuffle read as a fraction of the largest shuffle."""
    shuffles = [
        sizes for df in dfs for sizes in get_shuffle_read_sizes(get_executed_plan(df))
    ]
    return max(map(max, shuffles)) / max(map(sum, shuffles))


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_distribute_skewed_rows_across_tasks(
    skewed_log, large_cluster, stored_steps, name
):
    assert (
        get_max_shuffle_read_fraction(OPERATORS[name](skewed_log), *stored_steps) < 0.08
    )


def test_decisions_with_events_avoid_shuffle_skew_on_hot_objects(
    spark, skewed_log, large_cluster, stored_steps
):
    with storage.ScratchTables(spark, "evidence") as scratch:
        result_df = recovery.compute_decisions_with_events(
            scratch, skewed_log, SNAPSHOT
        )
        assert get_max_shuffle_read_fraction(result_df, *stored_steps) < 0.08


def test_naive_window_partitioned_by_object_is_skewed(skewed_log, large_cluster):
    next_version_expr = (
        "lead(version) OVER (PARTITION BY bucketname, key ORDER BY eventtime)"
    )
    assert (
        get_max_shuffle_read_fraction(skewed_log.selectExpr(next_version_expr)) > 0.25
    )


def uses_skew_join(df: DataFrame) -> bool:
    return "skew=true" in get_executed_plan(df).toString()


def test_lookup_splits_hot_key_without_adaptive_execution(
    spark, large_cluster, settings
):
    source_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, '0', string(id)) AS source"
    )
    ids_df = spark.range(1000).selectExpr("string(id % 500)")
    settings({"spark.sql.adaptive.enabled": "false"})
    flagged_df = with_found_flag(source_df, "source", ids_df, "found")
    assert rows(flagged_df, "found") == {
        (True,): ROW_COUNT / 2 + 250,
        (False,): ROW_COUNT / 2 - 250,
    }
    assert get_max_task_output_fraction(flagged_df) < 0.08
    assert (
        get_max_task_output_fraction(
            with_found_flag(source_df, "source", ids_df, "found", HotKeys())
        )
        > 0.5
    )


def get_max_task_output_fraction(df: DataFrame) -> float:
    """Return the largest fraction of output rows produced by one task in the final stage."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_snapshot_report_salts_all_three_lookups(spark, no_skew_handling, settings):
    description_expr = (
        "concat('Created by CreateImage(i-', source, ') for ami-', source)"
    )
    snapshots_df = (
        spark.range(0, ROW_COUNT, 1, 8)
        .selectExpr("id", "id % 3 % 2 * id AS source")
        .selectExpr(
            "string(id) AS snapshot_id",
            "concat('vol-', source) AS volume_id",
            f"if(id % 3 = 2, 'by hand', {description_expr}) AS description",
            "timestamp_seconds(id) AS start_time",
            "1 AS size_gb",
        )
    )
    volumes_df = spark.range(1000).selectExpr("concat('vol-', id) AS volume_id")
    resources_expr = (
        "stack(2, concat('i-', id), 'ec2:instance', concat('ami-', id), 'ec2:image')"
    )
    resources_df = spark.range(1000).selectExpr(
        f"{resources_expr} AS (resource_id, resource_type)"
    )
    assert (
        get_max_shuffle_read_fraction(
            disks.snapshot_report(snapshots_df, volumes_df, resources_df)
        )
        < 0.08
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        get_max_task_output_fraction(
            disks.snapshot_report(snapshots_df, volumes_df, resources_df)
        )
        < 0.08
    )


def test_parsing_large_csv_file_uses_skew_join(spark, large_cluster):
    lines_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "if(id % 100 = 1, string(id), 'huge') AS file_name",
        "'sso_user_list' AS kind",
        "id AS line_no",
        "md5(string(id)) AS line",
    )
    assert uses_skew_join(parse_list_records(lines_df))


@pytest.fixture
def no_skew_handling(large_cluster, settings):
    """Disable AQE skew joins so that task balance depends only on the job's own plan."""
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})


def test_lookup_distributes_null_and_empty_join_keys(spark, no_skew_handling):
    source_expr = "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN string(id) END AS source"
    source_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr("id", source_expr)
    ids_df = spark.range(1000)
    assert (
        get_max_shuffle_read_fraction(
            with_found_flag(source_df, "source", ids_df.selectExpr("string(id)"), "f")
        )
        < 0.08
    )


def test_materialize_temporarily_enables_skew_join(
    spark, no_skew_handling, monkeypatch
):
    source_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id", "string(id % 2 * id) AS source"
    )
    joined_df = source_df.join(
        spark.range(1000).selectExpr("string(id) AS source"), "source", "left"
    )
    skew_join_flags = []
    original_write = type(joined_df.write).parquet

    def record_skew_join(*args, **options):
        skew_join_flags.append(uses_skew_join(joined_df))
        original_write(*args, **options)

    monkeypatch.setattr(type(joined_df.write), "parquet", record_skew_join)
    storage.materialize(joined_df, "test")
    assert skew_join_flags == [True]
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"


@pytest.mark.parametrize(
    "line", ["concat(id, ',', md5(string(id)))", "concat('\"', id, '\",')"]
)
def test_contents_of_large_file_without_braces_are_not_materialized(
    spark, no_skew_handling, stored_steps, line
):
    lines_df = spark.range(0, 200_000, 1, 8)
    lines_df = lines_df.selectExpr(
        "'huge' AS file_name", "id AS line_no", f"{line} AS line"
    )
    _, invalid_df = parse_override_files(lines_df)
    assert rows(invalid_df) == multiset(("huge", "unreadable_file"))
    assert [step.count() for step in stored_steps] == [1, 0]


def test_hot_zone_rendering_is_distributed_across_tasks(spark, no_skew_handling):
    records_expr = (
        "transform(sequence(1, 50), at -> named_struct('Name', md5(concat(id, at)), "
    )
    records_expr += "'ResourceRecords', array(named_struct('Value', 'x'))))"
    pages_df = spark.range(0, 2000, 1, 8).selectExpr(
        "'dns_records' AS listing",
        "if(id < 1990, 'hot', string(id)) AS scope_id",
        "id AS page_no",
        f"to_json(named_struct('ResourceRecordSets', {records_expr})) AS body",
    )
    assert (
        get_max_shuffle_read_fraction(
            dns.render_zone_lines(parse_pages(pages_df, "dns_records"), "now")
        )
        < 0.08
    )


def test_branching_alias_chain_materializes_each_route_once(spark, monkeypatch):
    chain_edges = [
        (f"f{i}", target) for i in range(6) for target in (f"f{i + 1}", f"end{i}")
    ]
    unrelated_edges = [
        (f"other{i}", f"{branch}{i}") for i in range(500) for branch in "ab"
    ]
    row_counts = []
    original_table = storage.ScratchTables.table

    def record_row_count(scratch, df: DataFrame, label: str) -> DataFrame:
        materialized_df = original_table(scratch, df, label)
        if "endpoint" in materialized_df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(storage.ScratchTables, "table", record_row_count)
    aliases_df = spark.createDataFrame(
        chain_edges + unrelated_edges, "name string, target string"
    )
    assert dns.resolve_aliases(aliases_df).count() == sum(row_counts)
    assert max(row_counts[1:]) < 10


def find_event_log_scans(*dfs: DataFrame) -> list[str]:
    plans = [df._jdf.queryExecution().sparkPlan().toString() for df in dfs]
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "object_events.parquet" in line
    ]


@pytest.fixture
def small_lake(make_lake, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000", **NO_BROADCAST_CONF})
    return make_lake(object_events=[event("k", AFTER, bucket="a")])


def test_recovery_pushes_down_bucket_and_time_filters_and_prunes_columns(
    spark, small_lake, stored_steps, output
):
    log_path = small_lake.location("object_events")
    recover(spark, log_path, SNAPSHOT, output, restore_buckets="a", skip_buckets="b")
    full_scan, recent_scan = find_event_log_scans(*stored_steps)
    assert f"GreaterThan(eventtime,{SNAPSHOT})" in recent_scan
    for scan in (recent_scan, full_scan):
        assert "EqualTo(bucketname,a)" in scan
        assert not re.search("sourceipaddress|received_at", scan)


@pytest.fixture
def quiet_log(spark) -> DataFrame:
    """Build a log with three events per object, where 100 objects change after the snapshot."""
    timestamp_expr = (
        f"if(id % 3 = 0, '{EARLY}', if(id % 900 = 2, '{AFTER}', '{BEFORE}'))"
    )
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "'b' AS bucketname",
        "md5(string(id DIV 3)) AS key",
        "string(id) AS version",
        f"'{CREATED}' AS eventname",
        f"{timestamp_expr} AS eventtime",
        "hex(id) AS sequencer",
    )


@pytest.mark.parametrize("name", ["recovery", "candidates"])
def test_unchanged_objects_are_not_shuffled_even_with_broadcasts_off(
    quiet_log, settings, stored_steps, name
):
    settings(NO_BROADCAST_CONF)
    result_df = OPERATORS[name](quiet_log)
    (histories_df,) = stored_steps
    assert shuffled_rows(get_executed_plan(histories_df)) <= 100
    assert 300 <= histories_df.count() < ROW_COUNT / 100
    assert rows(result_df, "version") == multiset(
        *[(str(i),) for i in range(1, ROW_COUNT, 900)]
    )


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1 << 20, 0.005), (12_000, 0.1), (1000, 0)]
)
def test_key_filter_has_no_false_negatives_at_any_size(
    spark, settings, max_bytes, most_strangers
):
    settings({MAX_BYTES_SETTING: str(max_bytes), **NO_BROADCAST_CONF})
    df = spark.range(0, ROW_COUNT, 1, 8)
    filtered_df = prefilter_by_keys(df, df.filter("id % 9 = 0"), ["id"])
    retained_keys = {key for (key,) in rows(filtered_df)}
    assert retained_keys >= set(range(0, ROW_COUNT, 9))
    assert len(retained_keys) - ROW_COUNT / 9 <= most_strangers * ROW_COUNT
    assert ("Broadcast" in get_executed_plan(filtered_df).toString()) == (
        most_strangers > 0
    )


@pytest.mark.parametrize(
    "name", ["point_in_time_recovery", "files_to_restore", "undelete_current_only"]
)
def test_key_filter_false_positives_do_not_affect_results(
    spark, make_lake, settings, monkeypatch, name
):
    settings(NO_BROADCAST_CONF)
    monkeypatch.setattr(key_filter, "_BEST_BITS", 3)
    (query, reference_sql), data_dir = (
        QUERIES[name],
        make_lake(**generate_edge_case_tables(7)).root,
    )
    assert rows(query(spark, data_dir)) == run_sql(reference_sql, data_dir)[1]


def test_compacted_log_scans_prune_date_partitions(
    spark, make_lake, settings, stored_steps, output
):
    settings({"spark.sql.maxMetadataStringLength": "1000", **NO_BROADCAST_CONF})
    # Disable pushdown, or Parquet statistics would skip the same rows after opening every file.
    settings({"spark.sql.parquet.filterPushdown": "false"})
    days = [f"2024-01-{day:02d}T12:00:00Z" for day in range(1, 31)]
    compact_log(
        make_lake(object_events=[event(day, day) for day in days]),
        output,
        horizon=EARLY,
    )
    events_df = read_event_log(spark, str(published(spark, output, "events")))
    assert (
        scanned_rows(
            get_executed_plan(object_state.filter_events_after(events_df, LATE))
        )
        == 6
    )
    assert (
        scanned_rows(get_executed_plan(object_state.get_state_as_of(events_df, BEFORE)))
        == 19
    )

    recovery.compute_recovery_decisions(events_df, SNAPSHOT)
    plan = stored_steps[-1]._jdf.queryExecution().sparkPlan().toString()
    assert re.search(
        rf"PartitionFilters: \[[^\]]*event_date[^\]]* >= [^\]]*{SNAPSHOT}", plan
    )


@pytest.mark.parametrize("name", ["candidates", "sweep"])
def test_event_log_is_scanned_only_twice(small_lake, stored_steps, name):
    result_df = OPERATORS[name](small_lake.table("object_events"))
    assert len(find_event_log_scans(result_df, *stored_steps)) == 2


def test_decisions_with_events_need_one_extra_scan_for_hot_object(
    spark, make_lake, stored_steps
):
    events = [event(f"k{i}", BEFORE, "v1") for i in range(500)]
    events += [
        event("hot", f"{year}-01-01T00:00:00Z", str(year)) for year in range(1980, 2080)
    ]
    events_df = make_lake(object_events=events).table("object_events")
    with storage.ScratchTables(spark, "evidence") as scratch:
        result_df = recovery.compute_decisions_with_events(scratch, events_df, SNAPSHOT)
        scanned_counts = [
            scanned_rows(get_executed_plan(step)) for step in (result_df, *stored_steps)
        ]
        assert sum(scanned_counts) == 2 * len(events)
        assert rows(
            result_df.filter("eventtime IS NULL"), "key", "version"
        ) == multiset(("hot", "2024"))


def test_small_micro_batches_read_and_rewrite_only_affected_key_buckets(
    spark, tmp_path, output, monkeypatch
):
    landing_dir = tmp_path / "landing"
    scanned_counts = []
    original_lookup = BucketedTable.rows_of

    def record_scanned_rows(table, keys) -> DataFrame:
        scanned_counts.append(
            scanned_rows(get_executed_plan(original_lookup(table, keys)))
        )
        return original_lookup(table, keys)

    def ingest_and_get_output_size(*batches: list[dict]) -> int:
        for batch in batches:
            write_rows(
                landing_dir / f"{batch[-1]['key']}.parquet", "object_events", batch
            )
        options = {"snapshot_time": SNAPSHOT, "files_per_batch": 1, "key_buckets": 100}
        streams.track_recovery_plan(
            spark, str(landing_dir), output, **options
        ).awaitTermination()
        return sum(path.stat().st_size for path in Path(output).rglob("*.parquet"))

    initial_bytes = ingest_and_get_output_size(
        [event(f"k{i}", BEFORE, "v1") for i in range(ROW_COUNT)]
    )
    monkeypatch.setattr(BucketedTable, "rows_of", record_scanned_rows)
    assert (
        ingest_and_get_output_size(*[[event(f"k{i}", AFTER, "v2")] for i in range(3)])
        < 1.05 * initial_bytes
    )
    assert len(scanned_counts) == 3
    assert max(scanned_counts) < ROW_COUNT / 50
    assert rows(streams.tracked_plan(spark, output), "action", "version") == {
        ("copy", "v1"): 3
    }


def test_large_micro_batch_shuffles_rows_once_for_decisions_and_once_for_write(
    spark, tmp_path, output, settings, monkeypatch
):
    landing_dir = tmp_path / "landing"
    shuffled_counts = []
    original_write_table = storage.write_table
    object_count = 2000

    def record_shuffled_rows(df: DataFrame, *args) -> DataFrame:
        shuffled_counts.append(shuffled_rows(get_executed_plan(df)))
        return original_write_table(df, *args)

    def ingest_batch(event_time: str, version: str) -> None:
        batch = [event(f"k{i}", event_time, version) for i in range(object_count)]
        write_rows(landing_dir / f"{version}.parquet", "object_events", batch)
        query = streams.track_recovery_plan(
            spark, str(landing_dir), output, snapshot_time=SNAPSHOT
        )
        query.awaitTermination()

    settings(NO_BROADCAST_CONF)
    ingest_batch(BEFORE, "v1")
    for module in (storage, runs):
        monkeypatch.setattr(module, "write_table", record_shuffled_rows)
    ingest_batch(AFTER, "v2")
    plan_rows = rows(streams.tracked_plan(spark, output), "action", "version")
    assert plan_rows == {("copy", "v1"): object_count}
    # Each object has two events and one decision to write.
    assert 0 < sum(shuffled_counts) <= 5 * object_count
