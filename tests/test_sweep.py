"""Tests for the snapshot time sweep: shuffle volume and results on edge-case and skewed logs."""

import pytest

from stratokeep.operators import recovery
from stratokeep.operators.object_state import hot_objects
from stratokeep.queries.recovery import SWEEP_TIMES
from stratokeep.queries.recovery_sql import RECOVERY_TIME_SWEEP
from tests.awkward_lake import generate_edge_case_tables
from tests.plan_metrics import get_executed_plan, scanned_rows, shuffled_rows
from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    EARLY,
    LATE,
    SNAPSHOT,
    multiset,
    event,
    rows,
    run_sql,
)


def test_sweep_shuffles_three_rows_per_object_and_time_slot(spark, make_lake, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_objects = 1000
    times = [f"2024-01-{day}T12:00:00Z" for day in range(15, 25)]
    events = [event(f"k{i}", time, time) for i in range(num_objects) for time in times]
    sweep_df = recovery.sweep_snapshot_times(
        make_lake(object_events=events).table("object_events"), [SNAPSHOT]
    )
    plan = get_executed_plan(sweep_df)
    assert scanned_rows(plan) == len(events)
    # Each of an object's two time slots shuffles its latest event twice, plus one end-of-rank row.
    assert shuffled_rows(plan) < 2 * 3 * num_objects + 50
    assert rows(sweep_df) == multiset((SNAPSHOT, "b", num_objects, 0, 0))


@pytest.mark.parametrize("crowded", [False, True])
def test_sweep_matches_sql_on_edge_cases_with_and_without_timestamp_skew(
    make_lake, crowded
):
    events = generate_edge_case_tables(7)["object_events"] * 2
    events += [event(f"quiet{i}", EARLY, "v1") for i in range(2000)]
    times = [f"2024-01-{1 + i % 25:02d}T00:00:{i // 25:02d}Z" for i in range(1000)]
    events += [event("hot", BEFORE if crowded else time, time) for time in times]
    events += [event("hot", LATE, "last")]
    invalid_events = [
        event("hot", None, "v1", received=LATE),
        event("untimed", None, "v1", received=LATE),
        event("homeless", AFTER, "v1", CREATED, bucket=None),
        event(None, AFTER, "v1"),
        event("", AFTER, "v1"),
    ]
    events_df = make_lake(object_events=events + invalid_events).table("object_events")
    assert hot_objects(events_df)[1] == crowded
    _, expected = run_sql(RECOVERY_TIME_SWEEP, make_lake(object_events=events).root)
    assert rows(recovery.sweep_snapshot_times(events_df, SWEEP_TIMES)) == expected


def test_sweep_returns_no_rows_for_empty_log(make_lake):
    assert not rows(
        recovery.sweep_snapshot_times(make_lake().table("object_events"), SWEEP_TIMES)
    )
