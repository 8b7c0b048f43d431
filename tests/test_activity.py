"""Test sketch estimates against exact counts and incident detection on synthetic incidents."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from stratokeep.operators import activity, incidents, recovery
from stratokeep.queries import activity as queries
from tests.awkward_lake import generate_edge_case_tables
from tests.support import BEFORE, CREATED, DELETED, multiset, event, instant, rows

START = instant("2024-01-01")
TRAINING_END = instant("2024-01-20")


def format_event_time(timestamp) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, make_lake, sample_root) -> str:
    if request.param == "sample":
        return str(sample_root / "sf0.1")
    return make_lake(
        **(generate_edge_case_tables(7) if request.param == "awkward" else {})
    ).root


def read_log(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/object_events.parquet").to_pylist()


def read_changes(data_dir: str) -> list[dict]:
    events = read_log(data_dir)
    return [
        row for row in events if row["key"] and row["eventname"] in (CREATED, DELETED)
    ]


def test_changed_object_estimates_are_within_five_percent(spark, data_dir):
    daily_keys = defaultdict(list)
    for row in read_changes(data_dir):
        daily_keys[row["bucketname"], row["eventtime"][:10]].append(row["key"])
    estimates = sorted(
        rows(queries.approx_changed_objects(spark, data_dir)), reverse=True
    )
    assert [row[:2] for row in estimates] == sorted(daily_keys, reverse=True)
    cumulative_keys = defaultdict(set)
    for bucket, day, event_rows, daily_estimate, cumulative_estimate in estimates:
        cumulative_keys[bucket].update(daily_keys[bucket, day])
        assert event_rows == len(daily_keys[bucket, day])
        assert daily_estimate == pytest.approx(
            len(set(daily_keys[bucket, day])), rel=0.05, abs=2
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_keys[bucket]), rel=0.05, abs=2
        )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    events_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "'b' AS bucketname",
        "string(id % 150001) AS key",
        f"'{CREATED}' AS eventname",
        "concat('2024-01-0', 1 + id % 3) AS eventtime",
    )
    estimates = rows(activity.estimate_changed_objects(events_df).drop("event_rows"))
    assert max(row[-1] for row in estimates) == pytest.approx(150_001, rel=0.03)
    for variant_df in [
        events_df.union(events_df).repartition(7),
        events_df.sortWithinPartitions(desc("key")),
    ]:
        assert (
            rows(activity.estimate_changed_objects(variant_df).drop("event_rows"))
            == estimates
        )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    delays = defaultdict(list)
    for row in read_log(data_dir):
        if row["sequencer"]:
            delay = row["received_at"] - instant(row["eventtime"])
            delays[row["bucketname"]].append(delay // timedelta(seconds=1))
    results = rows(queries.approx_delivery_delay(spark, data_dir))
    assert sorted(row[0] for row in results) == sorted(delays)
    for bucket, delivery_count, *quantiles, max_delay in results:
        exact = sorted(delays[bucket])
        assert (delivery_count, max_delay) == (len(exact), exact[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.95, 0.99], quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * delivery_count), 1)
            assert (
                estimate
                in exact[
                    min_rank - 1 : math.ceil((probability + 0.002) * delivery_count) + 1
                ]
            )


def test_hot_object_estimates_are_within_error_bound(spark, data_dir):
    exact = Counter(
        (row["bucketname"], row["key"]) for row in read_log(data_dir) if row["key"]
    )
    total = exact.total()
    actual = rows(queries.approx_hot_objects(spark, data_dir))
    assert {key for key, count in exact.items() if count >= total / 1000} <= {
        r[:2] for r in actual
    }
    for bucket, key, estimate, total_rows in actual:
        assert total_rows == total
        assert exact[bucket, key] >= total / 2000 >= abs(estimate - exact[bucket, key])


def test_detects_hot_objects_when_cardinality_exceeds_sketch_capacity(spark):
    key = "CASE WHEN id % 1000 = 0 THEN ':in' WHEN id % 2010 = 1 THEN 'out' ELSE string(id) END"
    events_df = spark.range(0, 1_000_000, 1, 13).selectExpr(
        "'1:é' AS bucketname", f"{key} AS key"
    )
    ((bucket, key, estimate, total),) = rows(activity.hot_objects(events_df))
    assert (bucket, key, total) == ("1:é", ":in", 1_000_000)
    assert estimate == pytest.approx(1000, abs=250)


def test_invalid_timestamps_are_excluded(make_lake):
    times = [BEFORE, "2024-02-30T00:00:00Z", "soon"]
    events = [event("k", time, sequencer="1", received=BEFORE) for time in times]
    events_df = make_lake(object_events=events).table("object_events")
    assert rows(activity.hourly_changes(events_df), "creates").keys() == {(1,)}
    assert rows(activity.delivery_delays(events_df), "deliveries").keys() == {(1,)}


def test_anomaly_scores_are_within_bounds(spark, data_dir):
    dedup_columns = [
        "bucketname",
        "eventtime",
        "key",
        "version",
        "eventname",
        "sequencer",
    ]
    changes = {
        tuple(row[name] for name in dedup_columns) for row in read_changes(data_dir)
    }
    hourly_counts = Counter(
        (bucket, instant(f"{time[:13]}:00")) for bucket, time, *_ in changes
    )
    training_counts = defaultdict(list)
    for (bucket, hour), count in hourly_counts.items():
        if START <= hour < TRAINING_END:
            training_counts[bucket].append(count)

    scores = rows(queries.bucket_activity_anomalies(spark, data_dir))
    assert {row[:2]: row[2] for row in scores} == {
        key: count for key, count in hourly_counts.items() if key[1] >= TRAINING_END
    }
    for bucket, _, count, expected, flagged in scores:
        peak_count = max(training_counts[bucket], default=0)
        assert 0 <= expected <= peak_count
        assert flagged or count < 10 or count <= 3 * peak_count
        assert not flagged or count > mean(training_counts[bucket] or [0])


def generate_poisson_events(
    rng, bucket, start, hours, hourly_rate, event_name=CREATED
) -> list[dict]:
    """Generate Poisson arrivals; ``hourly_rate`` maps the hour of day to events per hour."""
    events, elapsed = [], 0.0
    while elapsed < hours:
        timestamp = start + timedelta(hours=elapsed)
        key = f"{rng.random()}"
        events.append(
            event(
                key,
                format_event_time(timestamp),
                "v",
                event_name,
                sequencer="1",
                bucket=bucket,
            )
        )
        elapsed += rng.expovariate(hourly_rate(timestamp.hour))
    return events


def office_hours(hour: int) -> float:
    return 24 if 8 <= hour < 18 else 4


# Bucket -> (incident start time, duration in hours, event name).
INCIDENTS = {
    "wiped": (instant("2024-01-22T03:17:40"), 0.5, DELETED),
    "encrypted": (instant("2024-01-24T10:58:30"), 3, CREATED),
}
SECOND_INCIDENT = instant("2024-01-28"), 1, CREATED
LONG_AGO = "2021-06-01T00:00:00Z"


@pytest.fixture
def month_with_incidents(make_lake) -> str:
    rng, events = Random(11), []
    for bucket in [*INCIDENTS, "calm"]:
        events += generate_poisson_events(rng, bucket, START, 30 * 24, office_hours)
    for bucket, (start, hours, event_name) in [
        *INCIDENTS.items(),
        ("wiped", SECOND_INCIDENT),
    ]:
        incident_events = generate_poisson_events(
            rng, bucket, start, hours, lambda _: 900, event_name
        )
        events += incident_events + [
            event(row["key"], LONG_AGO, "old", bucket=bucket) for row in incident_events
        ]
    backfill_times = [
        format_event_time(START - timedelta(hours=hour)) for hour in range(1, 5000)
    ]
    events += [event("old", time, bucket="calm") for time in backfill_times]
    return make_lake(object_events=events).root


def test_baseline_predicts_held_out_hours_and_flags_only_incidents(
    spark, month_with_incidents
):
    scores = rows(queries.bucket_activity_anomalies(spark, month_with_incidents))
    assert {(row[0], format_event_time(row[1])[8:13]) for row in scores if row[4]} == {
        ("wiped", "22T03"),
        ("wiped", "28T00"),
        *[("encrypted", f"24T{hour}") for hour in (11, 12, 13)],
    }
    control_scores = [
        (count, expected)
        for bucket, _, count, expected, _ in scores
        if bucket == "calm"
    ]
    mean_count = mean(count for count, _ in control_scores)
    naive_mae = mean(abs(count - mean_count) for count, _ in control_scores)
    assert (
        mean(abs(count - expected) for count, expected in control_scores)
        < naive_mae / 2
    )
    assert (
        rows(queries.bucket_activity_anomalies(spark, month_with_incidents)) == scores
    )


def test_suggests_snapshot_time_just_before_each_incident(spark, month_with_incidents):
    start_times = {
        ("wiped", 1, "mass_delete"): INCIDENTS["wiped"][0],
        ("wiped", 2, "mass_overwrite"): SECOND_INCIDENT[0],
        ("encrypted", 1, "mass_overwrite"): INCIDENTS["encrypted"][0],
    }
    suggestions_df = queries.suggest_recovery_time(spark, month_with_incidents)
    actual = rows(
        suggestions_df, "bucketname", "incident_no", "incident_kind", "snapshot_time"
    )
    assert sorted(row[:3] for row in actual.elements()) == sorted(start_times)
    for row in actual:
        assert (
            timedelta(0) < start_times[row[:3]] - instant(row[3]) < timedelta(minutes=2)
        )


def sweep(
    bucket: str, object_count: int, start: str, minutes: int, version: str
) -> list[dict]:
    """Generate evenly spaced events, one per object; version 'marker' produces delete events."""
    event_name = DELETED if version == "marker" else CREATED
    interval = timedelta(minutes=minutes) / object_count
    return [
        event(
            f"k{i}",
            format_event_time(instant(start) + i * interval),
            version,
            event_name,
            bucket=bucket,
        )
        for i in range(object_count)
    ]


def test_recovery_to_suggested_time_restores_deleted_objects(make_lake):
    nights = [f"2024-01-{day:02d}T02:00" for day in range(1, 22)]
    tuesdays = [f"2024-01-{day:02d}" for day in range(2, 31, 7)]
    events = [
        *sweep("cold archive", 3000, "2020-01-01", 900_000, "good"),
        *sweep("nearly idle", 500, LONG_AGO, 1, "good"),
        *[
            event("note", f"2024-01-0{day}T09:00:00Z", "v", bucket="nearly idle")
            for day in "258"
        ],
        *sweep("bulk load", 1300, "2024-01-01T00:00:30", 150, "good"),
        *sweep("just loaded", 400, "2024-01-21T13:30", 20, "good"),
        *[
            row
            for night in nights[:-1]
            for row in sweep("nightly", 100, night, 10, night)
        ],
        *sweep("nightly", 100, nights[-1], 10, "good"),
        *sweep("nightly", 2000, LONG_AGO, 1, "good"),
        *[row for night in nights for row in sweep("unharmed", 300, night, 90, night)],
        *[row for day in tuesdays for row in sweep("weekly", 90, day, 5, "v")],
        *sweep("uploads", 2000, "2024-01-10", 30, "good"),
    ]
    deleted_counts = {"cold archive": 3000, "nearly idle": 500, "bulk load": 700}
    deleted_counts |= {"just loaded": 400, "nightly": 1500}
    for bucket, object_count in deleted_counts.items():
        events += sweep(bucket, object_count, "2024-01-21T14:10", 40, "marker")
    events_df = make_lake(object_events=events).table("object_events")

    suggestions = rows(
        incidents.suggest_snapshot_times(events_df), "bucketname", "snapshot_time"
    )
    assert sorted(bucket for bucket, _ in suggestions.elements()) == sorted(
        deleted_counts
    )
    for bucket, snapshot_time in suggestions:
        decisions_df = recovery.compute_recovery_decisions(
            events_df.filter(events_df.bucketname == bucket), snapshot_time
        )
        plan = rows(
            recovery.get_planned_actions(decisions_df), "action", "key", "version"
        )
        assert plan == multiset(
            *[("copy", f"k{i}", "good") for i in range(deleted_counts[bucket])]
        )


@pytest.mark.parametrize("beside_a_busy_bucket", [False, True])
def test_slow_incident_does_not_contaminate_baseline(make_lake, beside_a_busy_bucket):
    start = "2024-01-21T14:10"
    days = [f"2024-01-{day:02d}" for day in range(1, 31)]
    # Bucket -> (object count, incident duration in hours, new version).
    slow_incidents = {
        f"{hours} hours": (5000, hours, "marker") for hours in (13, 4 * 24, 14 * 24)
    }
    slow_incidents |= {
        "trickle": (400, 14 * 24, "marker"),
        "encrypted": (5000, 14 * 24, "bad"),
    }
    events = []
    for bucket, (object_count, hours, new_version) in slow_incidents.items():
        events += sweep(bucket, object_count, days[0], 30, "good")
        events += sweep(bucket, object_count, start, hours * 60, new_version)
    if beside_a_busy_bucket:
        for day in days:
            events += sweep("busy", 1000, day, 24 * 60, day)
            events += sweep("staging", 300, day, 10, day)
            events += sweep("staging", 300, f"{day}T02:00", 20 * 60, "marker")
        events += [
            row for day in days[1::7] for row in sweep("weekly", 600, day, 15 * 60, day)
        ]
    events_df = make_lake(object_events=events).table("object_events")

    suggestions = incidents.suggest_snapshot_times(events_df).collect()
    assert sorted(row.bucketname for row in suggestions) == sorted(slow_incidents)
    for row in suggestions:
        # The last hour may fall below the minimum change threshold.
        assert (
            0
            <= slow_incidents[row.bucketname][0] - row.objects_hit
            < incidents.MIN_CHANGES
        )
        assert (
            timedelta(0)
            < instant(start) - instant(row.snapshot_time)
            < timedelta(hours=6)
        )


def test_empty_log_has_no_incidents(spark, make_lake):
    assert not rows(queries.suggest_recovery_time(spark, make_lake().root))
