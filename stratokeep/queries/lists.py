"""Validation query for all operator-supplied CSV lists."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.plans import lists as jobs
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder


def validate_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and counts of records, empty lines and malformed lines per file."""
    return jobs.validate_lists(Lake(spark, data_dir), new_folder(spark, "list-check"))
