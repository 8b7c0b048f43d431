"""Read inventory reports: headerless CSV version listings under ``{prefix}/{bucket}/``."""

import logging
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stratokeep.arguments import validate_choice
from stratokeep.session import changed_settings, get_file_listing_settings
from stratokeep.sources.csv_format import csv_reader
from stratokeep.sources.deliveries import (
    buckets_without_delivery,
    validate_deliveries,
    incomplete_deliveries,
    list_inventory_files,
    verify_chosen_checksums,
)
from stratokeep.sources.schemas import SCHEMAS
from stratokeep.storage import literal_path, materialize

logger = logging.getLogger(__name__)

INVENTORY_MODES = ["All", "Current"]


@dataclass(frozen=True)
class Inventory:
    """The reports under a prefix. Without dated ``deliveries``, all CSV files form one report."""

    prefix: str
    files: DataFrame
    deliveries: DataFrame | None

    @classmethod
    def open(cls, spark: SparkSession, prefix: str) -> Self:
        """List the prefix and validate any deliveries against their manifests and checksums."""
        files_df = list_inventory_files(spark, prefix)
        if not files_df.agg(F.count("folder")).first()[0]:
            return cls(prefix, files_df, None)
        return cls(
            prefix,
            files_df,
            verify_chosen_checksums(
                materialize(validate_deliveries(files_df), "deliveries")
            ),
        )

    def versions(self) -> DataFrame:
        """Read the version listing using the ``object_versions`` schema."""
        if self.deliveries is not None:
            return read_deliveries(self.deliveries).drop("delivered_on")
        read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{csv,csv.gz}"}
        return _scan(self.files.sparkSession, [self.prefix], **read_options)

    def gaps(self, snapshot_time: str | None = None) -> dict[str, DataFrame]:
        """Return reports of gaps in inventory coverage, keyed by report name.

        A delivery dated on or before the day of ``snapshot_time`` is stale: it is not guaranteed
        to include any of the changes that a recovery to that time must undo.
        """
        if self.deliveries is None:
            return {}
        gaps = {
            "incomplete_deliveries": incomplete_deliveries(self.deliveries),
            "buckets_without_delivery": buckets_without_delivery(
                self.files, self.deliveries
            ),
        }
        if snapshot_time:
            is_stale = col("chosen") & (
                col("delivered_on").cast("string") < snapshot_time
            )
            gaps["stale_deliveries"] = self.deliveries.filter(is_stale).select(
                "bucketname", "folder"
            )
        return gaps


def read_inventory(spark: SparkSession, prefix: str, mode: str = "All") -> DataFrame:
    """Read every bucket's report using the ``object_versions`` schema.

    If the prefix contains dated deliveries, each bucket's latest complete delivery is read, and
    buckets without one are skipped with a warning. Otherwise, all CSV files are read as one report
    and other files are ignored. Mode 'All' returns every version; 'Current' returns the rows
    flagged as latest, including delete markers.
    """
    validate_choice("the inventory mode", mode, INVENTORY_MODES)
    inventory = Inventory.open(spark, prefix)
    for name, gap_df in inventory.gaps().items():
        if count := gap_df.count():
            logger.warning("%s in %s: %d", name, prefix, count)
    return (
        inventory.versions()
        if mode == "All"
        else inventory.versions().filter("is_latest")
    )


def read_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Read the rows of the chosen deliveries and add a ``delivered_on`` column.

    Expects materialized ``validate_deliveries`` output. Only files listed in the manifests are
    opened. Their paths are collected to the driver, as they are for any file scan.
    """
    paths_by_date = {None: []}
    for delivery_date, paths in (
        deliveries_df.filter("chosen").select("delivered_on", "paths").collect()
    ):
        paths_by_date.setdefault(delivery_date, []).extend(map(literal_path, paths))
    report_dfs = [
        _scan(deliveries_df.sparkSession, paths).withColumn(
            "delivered_on", lit(delivery_date).cast("date")
        )
        for delivery_date, paths in paths_by_date.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def _scan(spark: SparkSession, paths: list[str], **options) -> DataFrame:
    with changed_settings(spark, get_file_listing_settings(spark)):
        return csv_reader(spark, SCHEMAS["object_versions"]).load(paths, **options)
