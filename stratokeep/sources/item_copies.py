"""Persisted copies of key-value tables, maintained by import and table copy jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sources.schemas import SCHEMAS

# ``written`` flags items that a job has upserted since the copy was created.
_SCHEMA = f"{SCHEMAS['table_items']}, written boolean"


def get_item_copy_table(
    spark: SparkSession, output_dir: str, key_buckets: int | None = None
) -> BucketedTable:
    """Return the table copy in ``output_dir``. Its metadata names the ``table`` it represents."""
    return BucketedTable(
        spark, f"{output_dir}/items", _SCHEMA, ["item_id"], [], key_buckets
    )


def with_item_copies(items_df: DataFrame, output_dirs: list[str]) -> DataFrame:
    """Replace each table's scanned items with its copy in ``output_dirs``, if it has one."""
    for output_dir in output_dirs:
        copy_table = get_item_copy_table(items_df.sparkSession, output_dir)
        if not (metadata := copy_table.last_notes()):
            raise ValueError(f"{output_dir} holds no copy of a table")
        other_tables_df = items_df.filter(col("table_name") != metadata["table"])
        items_df = other_tables_df.unionByName(copy_table.read().drop("written"))
    return items_df
