"""Queries for current object state and state as of the snapshot time."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import object_state
from stratokeep.queries.settings import SNAPSHOT_TIME
from stratokeep.sources.lake import Lake


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lake(spark, data_dir).table("object_events")


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each object in the log."""
    return object_state.current_state(_read_events(spark, data_dir))


def state_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each object as of the snapshot time."""
    return object_state.get_state_as_of(_read_events(spark, data_dir), SNAPSHOT_TIME)


def latest_rows_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events tied for each object's latest second, as of the snapshot time and now."""
    return object_state.get_latest_rows_with_ties(
        _read_events(spark, data_dir), SNAPSHOT_TIME
    )


def last_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's latest event time, plus its latest event and delete times as of the
    snapshot.
    """
    return object_state.get_last_event_times(
        _read_events(spark, data_dir), SNAPSHOT_TIME
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects deleted or newly created since the snapshot time."""
    return object_state.compute_snapshot_diff(
        _read_events(spark, data_dir), SNAPSHOT_TIME
    )


def files_to_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that exist now but did not exist at the snapshot time."""
    return object_state.find_files_to_delete(
        _read_events(spark, data_dir), SNAPSHOT_TIME
    )


def files_to_delete_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects to delete under the legacy rule, which matches keys across buckets."""
    return object_state.find_files_to_delete_by_key(
        _read_events(spark, data_dir), SNAPSHOT_TIME
    )
