"""Read the object event log, stored as Parquet or as the producer's JSON Lines files.

A compacted log is partitioned by ``event_date`` and includes that column when read.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from stratokeep.arguments import validate_choice
from stratokeep.functions.events import EVENT_COLUMNS, EVENT_DATE
from stratokeep.functions.text import parse_json_object
from stratokeep.sinks.runs import list_finished_runs
from stratokeep.sources.schemas import SCHEMAS
from stratokeep.storage import Folder

# The file that stores a compacted log's earliest recoverable time.
HORIZON_FILE = "_horizon"

# Notification field names in the producer's casing. The log stores them in lowercase.
PRODUCER_FIELDS = [
    "eventTime",
    "bucketName",
    "key",
    "version",
    "eventName",
    "sequencer",
    "sourceIPAddress",
]
_PRODUCER_SCHEMA = ", ".join(f"{name} string" for name in PRODUCER_FIELDS)


def read_event_log(
    spark: SparkSession, location: str, log_format: str = "parquet"
) -> DataFrame:
    """Read the log from 'parquet' or 'json' files using its fixed schema of string columns."""
    if log_format == "parquet":
        # An explicit schema reads missing columns as null, so a wrong table would yield an empty plan.
        actual_columns = {name.lower() for name in spark.read.parquet(location).columns}
        if missing := [name for name in EVENT_COLUMNS if name not in actual_columns]:
            raise ValueError(
                f"{location} is not an event log: it lacks {', '.join(missing)}"
            )
    return load_events(spark.read, location, log_format)


def read_log_horizon(spark: SparkSession, location: str) -> str | None:
    """Return the time before which the log's history was compacted, or None if uncompacted."""
    log_folder = Folder(spark, location)
    return (
        log_folder.read_text(HORIZON_FILE)
        if log_folder.is_folder() and log_folder.exists(HORIZON_FILE)
        else None
    )


def check_horizon(spark: SparkSession, location: str, timestamp: str) -> None:
    """Raise if ``timestamp`` precedes the compaction horizon, as objects would wrongly look new."""
    if (horizon := read_log_horizon(spark, location)) and timestamp < horizon:
        raise ValueError(
            f"{location} is compacted up to {horizon}, and cannot go back to {timestamp}"
        )


def read_loaded_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the events appended by finished loads in ``output_dir``, ignoring incomplete loads."""
    event_paths = [
        f"{run.folder}/events" for run in list_finished_runs(spark, output_dir)
    ]
    return spark.read.schema(SCHEMAS["object_events"]).parquet(*event_paths)


def union_event_loads(events_df: DataFrame, output_dirs: list[str]) -> DataFrame:
    """Union the log with each directory's loaded events. Raise if one has no finished load."""
    spark = events_df.sparkSession
    for output_dir in output_dirs:
        if not list_finished_runs(spark, output_dir):
            raise ValueError(f"no load has finished in {output_dir}")
        events_df = with_loaded_events(events_df, output_dir)
    return events_df


def with_loaded_events(events_df: DataFrame, output_dir: str) -> DataFrame:
    """Union the log with the rows from ``read_loaded_events``, which have no date partition."""
    loaded_df = read_loaded_events(events_df.sparkSession, output_dir)
    return events_df.unionByName(loaded_df, allowMissingColumns=True).select(
        events_df.columns
    )


def load_events(
    reader: DataFrameReader | DataStreamReader, location: str, log_format: str
) -> DataFrame:
    """Load events using a batch or streaming reader.

    A corrupt JSON line fails the read, because a plan built from a partial log would be incorrect.
    Run files that may contain bad records through ``plans.event_log.load_event_files`` first.
    """
    if validate_choice("the log format", log_format, ["parquet", "json"]) == "parquet":
        events_df = reader.schema(SCHEMAS["object_events"]).parquet(location)
        if EVENT_DATE in events_df.columns:
            # Spark infers a date type for the partition column if there are no monthly partitions.
            return events_df.withColumn(EVENT_DATE, col(EVENT_DATE).cast("string"))
        return events_df
    notifications_df = reader.schema(_PRODUCER_SCHEMA).json(location, mode="FAILFAST")
    return notifications_df.toDF(*[name.lower() for name in PRODUCER_FIELDS])


def parse_event_lines(lines_df: DataFrame) -> DataFrame:
    """Parse JSON lines into file_name, line_no, line, the log's columns and a ``corrupt`` flag."""
    event = col("event")
    return (
        lines_df.filter(col("line") != "")
        .withColumn("event", parse_json_object(col("line"), _PRODUCER_SCHEMA))
        .select(
            "file_name",
            "line_no",
            "line",
            *[event[name].alias(name.lower()) for name in PRODUCER_FIELDS],
            event.isNull().alias("corrupt"),
        )
    )


def producer_columns(events_df: DataFrame) -> list[Column]:
    """Return the notification columns in ``events_df``, using the producer's names and order."""
    present_fields = [
        name for name in PRODUCER_FIELDS if name.lower() in events_df.columns
    ]
    return [col(name.lower()).alias(name) for name in present_fields]
