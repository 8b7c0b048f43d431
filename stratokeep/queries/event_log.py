"""Queries for event log ingestion and maintenance."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import versions
from stratokeep.plans import event_log as jobs
from stratokeep.queries.settings import IMPORT_SOURCE_IP, RETENTION_HORIZON
from stratokeep.sources.csv_lists import parse_list_records
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw notification files and classify each line as loaded, duplicate, invalid or corrupt."""
    return jobs.load_event_files(
        Lake(spark, data_dir), new_folder(spark, "load-events")
    )


def distinct_ingest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct objects in the object lists, with decoded keys."""
    return versions.listed_objects(
        parse_list_records(Lake(spark, data_dir).lines("object_list"))
    )


def ingest_existing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation events for the latest versions of the objects on the object lists."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "ingest")
    return jobs.ingest_existing_objects(
        lake, output_dir, source_address=IMPORT_SOURCE_IP
    )


def bootstrap_log_from_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill creation events for live objects in versioned buckets that have no logged events."""
    return jobs.bootstrap_log(Lake(spark, data_dir), new_folder(spark, "bootstrap"))


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the events needed for recovery at or after the retention horizon."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "compacted-log")
    return jobs.compact_log(lake, output_dir, horizon=RETENTION_HORIZON)


def object_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each object's state history as contiguous validity intervals (SCD Type 2)."""
    return jobs.build_state_history(Lake(spark, data_dir), new_folder(spark, "history"))


def incremental_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly batches into the state table.

    Return the inserted, updated and unchanged counts for each week.
    """
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "state")
    return jobs.merge_weekly_arrivals(lake, output_dir, log_is_closed=True)
