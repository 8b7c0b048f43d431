"""Read completion reports from storage batch jobs: headerless CSV with one record per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lower, unix_millis, when

from stratokeep.functions.text import null_if_empty
from stratokeep.session import changed_settings, get_file_listing_settings
from stratokeep.sources.csv_format import csv_reader

# The fifth and sixth fields are the HTTP status and the error code, in either order.
_REPORT_SCHEMA = """bucketname string, key string, version string, status string,
    fifth string, sixth string, message string"""


def read_task_results(
    spark: SparkSession, prefix: str, since_millis: int = 0
) -> DataFrame:
    """Read all CSV records under ``prefix``, excluding files modified before ``since_millis``.

    Returns bucketname, key, version, succeeded, http_status, error_code and file. Keys appear as
    they did in the job's manifest. ``succeeded`` is null for malformed records.
    """
    with changed_settings(spark, get_file_listing_settings(spark)):
        records_df = csv_reader(spark, _REPORT_SCHEMA).load(
            prefix, mode="PERMISSIVE", recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
    status = lower("status")
    fifth_as_int = col("fifth").try_cast("int")
    is_http_status_first = fifth_as_int.isNotNull()
    is_valid = status.isin("succeeded", "failed") & col("bucketname").isNotNull()
    is_recent = unix_millis("_metadata.file_modification_time") >= since_millis
    return records_df.filter(is_recent).select(
        "bucketname",
        "key",
        "version",
        when(is_valid, status == "succeeded").alias("succeeded"),
        coalesce(fifth_as_int, col("sixth").try_cast("int")).alias("http_status"),
        when(is_http_status_first, null_if_empty("sixth"))
        .otherwise(null_if_empty("fifth"))
        .alias("error_code"),
        col("_metadata.file_path").alias("file"),
    )
