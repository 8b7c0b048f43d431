"""Jobs for key-value tables. They update a persisted copy of a table and never modify the lake.

The first job in an output folder initializes the copy from the lake's table scan. The copy is split
into ``key_buckets`` buckets, and later jobs rewrite only those containing upserted items.
``from_scan`` forces a full refresh, which is required when the lake has a newer scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stratokeep.operators import items
from stratokeep.plans.inputs import load_valid_records
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sinks.runs import Run
from stratokeep.sources.item_copies import get_item_copy_table
from stratokeep.sources.lake import Lake


def import_items(
    lake: Lake,
    output_dir: str,
    *,
    table: str,
    key_buckets: int | None = None,
    from_scan: bool = False,
) -> DataFrame:
    """Upsert records from item CSV files into a table, and report the skipped lines."""
    table_copy = get_item_copy_table(lake.spark, output_dir, key_buckets)
    with Run(lake.spark, output_dir) as run:
        records = load_valid_records(run, lake, "item_csv", key_field=items.ID_COLUMN)
        return _upsert_into_copy(
            lake, table_copy, table, items.parse_typed_items(records), from_scan
        )


def copy_table(
    lake: Lake,
    output_dir: str,
    *,
    source: str,
    destination: str,
    key_buckets: int | None = None,
    from_scan: bool = False,
) -> DataFrame:
    """Upsert all source items into the destination table, replacing items with the same key."""
    table_copy = get_item_copy_table(lake.spark, output_dir, key_buckets)
    incoming = items.get_table_items(lake.table("table_items"), source)
    return _upsert_into_copy(lake, table_copy, destination, incoming, from_scan)


def _upsert_into_copy(
    lake: Lake,
    table_copy: BucketedTable,
    table: str,
    incoming: DataFrame,
    from_scan: bool,
) -> DataFrame:
    """Upsert complete items into the table copy, and return its full contents."""
    metadata = table_copy.last_notes()
    if metadata.get("table", table) != table:
        raise ValueError(
            f"{table_copy.location} holds table {metadata['table']}; use another folder"
        )
    full_refresh = from_scan or not metadata
    scanned_items = items.get_table_items(lake.table("table_items"), table).filter(
        lit(full_refresh)
    )
    changes = items.upsert_items(scanned_items, incoming).withColumn(
        "table_name", lit(table)
    )
    table_copy.upsert(
        changes, metadata.get("batch", 0) + 1, anew=full_refresh, table=table
    )
    return table_copy.read()


def compare_tables(
    lake: Lake, output_dir: str, *, source: str, destination: str
) -> DataFrame:
    """List the items that differ between two tables."""
    all_items = lake.table("table_items")
    drift = items.find_item_drift(
        items.get_table_items(all_items, source),
        items.get_table_items(all_items, destination),
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("drift", drift)
