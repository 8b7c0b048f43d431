"""Queries for importing items into the live catalog and copying it to the standby catalog."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import items
from stratokeep.plans import items as jobs
from stratokeep.sources.csv_lists import parse_list_records
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

LIVE_TABLE = "catalog_live"
STANDBY_TABLE = "catalog_standby"


def typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the import: return each typed attribute in the CSV files with its source line."""
    records = parse_list_records(Lake(spark, data_dir).lines("item_csv"))
    return items.explode_attributes(items.parse_typed_items(records))


def import_items_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert items from the CSV files into the live catalog and return its attributes."""
    table = jobs.import_items(
        Lake(spark, data_dir), new_folder(spark, "items"), table=LIVE_TABLE
    )
    return items.explode_attributes(table.select(items.ITEM_COLUMNS))


def copy_item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live catalog items into the standby catalog and return its attributes."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "items")
    table = jobs.copy_table(
        lake, output_dir, source=LIVE_TABLE, destination=STANDBY_TABLE
    )
    return items.explode_attributes(
        table.drop("table_name").withColumnRenamed("written", "copied")
    )


def item_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that differ between the live and standby catalogs."""
    stored_items = Lake(spark, data_dir).table("table_items")
    live = items.get_table_items(stored_items, LIVE_TABLE)
    standby = items.get_table_items(stored_items, STANDBY_TABLE)
    return items.find_item_drift(live, standby)
