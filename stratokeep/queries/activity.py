"""Queries that estimate event log volume and delivery delay, and detect incidents."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import activity, incidents
from stratokeep.plans import activity as jobs
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

TRAINING_DAYS = {"first_day": "2024-01-01", "last_day": "2024-01-19"}


def approx_changed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of objects changed per bucket on each day and from that day onward."""
    return activity.estimate_changed_objects(
        Lake(spark, data_dir).table("object_events")
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the notification delivery delay for each bucket."""
    return activity.delivery_delays(Lake(spark, data_dir).table("object_events"))


def approx_hot_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that account for at least 0.1% of logged events."""
    return activity.hot_objects(
        Lake(spark, data_dir).table("object_events"), one_in=1000
    )


def bucket_activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly activity per bucket after the training period, flagging anomalous spikes."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "anomalies")
    return jobs.flag_unusual_hours(lake, output_dir, **TRAINING_DAYS)


def suggest_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident start time and suggested snapshot time for each affected bucket."""
    return incidents.suggest_snapshot_times(
        Lake(spark, data_dir).table("object_events")
    )
