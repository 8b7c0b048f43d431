"""Job that builds the version listing from weekly inventory deliveries."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.sinks.runs import Run
from stratokeep.sources.deliveries import (
    validate_deliveries,
    list_inventory_files,
    verify_chosen_checksums,
)
from stratokeep.sources.inventory import Inventory, read_deliveries
from stratokeep.storage import materialize


def load_deliveries(
    spark: SparkSession, prefix: str, output_dir: str, *, verify_checksums: bool = True
) -> DataFrame:
    """Publish each bucket's latest complete inventory delivery as one version listing.

    All rows for a bucket come from a single weekly delivery, validated against its manifest.
    Incomplete deliveries and buckets with no complete delivery are reported with a reason.
    Downstream jobs read the ``listing`` table as their ``object_versions`` input. Disable
    ``verify_checksums`` if a report file is too large to fit in a task's memory.
    """
    files = list_inventory_files(spark, prefix)
    deliveries = materialize(validate_deliveries(files), "deliveries")
    if verify_checksums:
        deliveries = verify_chosen_checksums(deliveries)
    with Run(spark, output_dir) as run:
        run.parquet("deliveries", deliveries)
        for name, gap_report in Inventory(prefix, files, deliveries).gaps().items():
            run.report(name, gap_report)
        return run.table("listing", read_deliveries(deliveries))
