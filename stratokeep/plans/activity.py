"""Jobs that profile the event log and detect spikes in change volume."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratokeep.arguments import parse_utc_date
from stratokeep.operators import activity, incidents
from stratokeep.sinks.runs import Run
from stratokeep.sources.lake import Lake


def profile_log(lake: Lake, output_dir: str, *, one_in: int = 1000) -> DataFrame:
    """Estimate daily changed-object counts, delivery delays and the hottest object keys."""
    events = lake.table("object_events")
    with Run(lake.spark, output_dir) as run:
        run.parquet("changed_objects", activity.estimate_changed_objects(events))
        run.parquet("delivery_delays", activity.delivery_delays(events))
        return run.table("hot_objects", activity.hot_objects(events, one_in))


def flag_unusual_hours(
    lake: Lake, output_dir: str, *, first_day: str, last_day: str
) -> DataFrame:
    """Compute each bucket's hourly change baseline over a date range and score later hours."""
    start = parse_utc_date(first_day)
    end = parse_utc_date(last_day) + timedelta(days=1)
    with Run(lake.spark, output_dir) as run:
        hourly_counts = run.table(
            "hours", incidents.count_hourly_changes(lake.table("object_events"))
        )
        baseline = run.table(
            "baseline", incidents.learn_baseline(hourly_counts, start, end)
        )
        hours_to_score = hourly_counts.filter(col("hour_start") >= end)
        return run.table("scores", incidents.score_hours(hours_to_score, baseline))


def suggest_snapshot_times(
    lake: Lake, output_dir: str, *, factor: float = 3.0
) -> DataFrame:
    """Suggest a snapshot time whenever a bucket's data loss reaches ``factor`` times its baseline."""
    suggestions = incidents.suggest_snapshot_times(lake.table("object_events"), factor)
    with Run(lake.spark, output_dir) as run:
        return run.table("suggestions", suggestions)
