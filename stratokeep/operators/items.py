"""Typed imports, whole-item upserts and drift detection for key-value tables.

An item consists of an ``item_id`` and an ``attributes`` array of ``struct<name, n, s>``. An
attribute is numeric if ``n`` is set; otherwise its value is the string ``s``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    get,
    inline_outer,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)

from stratokeep.operators.keyed import aggregate_by, last_per_key
from stratokeep.sources.csv_lists import LINE_ORDER, field

ITEM_COLUMNS = ["item_id", "attributes"]
ID_COLUMN = "id"

# A value is imported as a number only if it consists entirely of Unicode number characters.
_NUMBER_PATTERN = r"\A\p{N}++\z"


def get_table_items(items_df: DataFrame, table_name: str) -> DataFrame:
    """Return the items of one table. The result may include duplicates from the scan."""
    return items_df.filter(col("table_name") == table_name).select(ITEM_COLUMNS)


def parse_typed_items(records_df: DataFrame) -> DataFrame:
    """Parse the last CSV record for each ID into an item, keeping its file_name and line_no."""

    def parse_attribute(column_entry: Column) -> Column:
        value = get("fields", column_entry["value"])
        is_number = value.rlike(_NUMBER_PATTERN)
        return struct(
            column_entry["key"].alias("name"),
            when(is_number, value).alias("n"),
            when(~is_number, value).alias("s"),
        )

    def is_attribute(column_entry: Column) -> Column:
        return (column_entry["key"] != ID_COLUMN) & (
            column_entry["value"] < size("fields")
        )

    attributes = transform(
        F.filter(map_entries("columns"), is_attribute), parse_attribute
    )
    items_df = records_df.select(
        field(ID_COLUMN).alias("item_id"), attributes.alias("attributes"), *LINE_ORDER
    )
    return last_per_key(items_df.filter(col("item_id") != ""), ["item_id"], LINE_ORDER)


def upsert_items(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Insert or fully replace items by ``item_id``, flagging the upserted rows as ``written``."""
    combined_df = existing_df.select(
        *ITEM_COLUMNS, lit(False).alias("written")
    ).unionByName(incoming_df.select(*ITEM_COLUMNS, lit(True).alias("written")))
    return last_per_key(combined_df, ["item_id"], ["written"])


def _typed_attributes() -> Column:
    def to_typed_attribute(attribute: Column) -> Column:
        return struct(
            attribute["name"].alias("name"),
            when(attribute.n.isNotNull(), "N").otherwise("S").alias("attr_type"),
            coalesce(attribute.n, attribute.s).alias("attr_value"),
        )

    return transform("attributes", to_typed_attribute)


def explode_attributes(items_df: DataFrame) -> DataFrame:
    """Explode attributes into (name, attr_type, attr_value) rows; nulls if an item has none."""
    other_cols = [name for name in items_df.columns if name not in ITEM_COLUMNS]
    return items_df.select("item_id", inline_outer(_typed_attributes()), *other_cols)


def find_item_drift(source_df: DataFrame, destination_df: DataFrame) -> DataFrame:
    """Return items that differ between two tables, with a ``status`` and a count of differences."""
    attributes = coalesce(_typed_attributes(), array())
    combined_df = source_df.select("item_id", attributes.alias("ours")).unionByName(
        destination_df.select("item_id", attributes.alias("theirs")),
        allowMissingColumns=True,
    )
    source_attrs = F.max("ours")
    dest_attrs = F.max("theirs")
    symmetric_diff = concat(
        array_except(source_attrs, dest_attrs), array_except(dest_attrs, source_attrs)
    )
    diff_count = size(
        array_distinct(coalesce(symmetric_diff, source_attrs, dest_attrs)["name"])
    )
    status = (
        when(dest_attrs.isNull(), "only_source")
        .when(source_attrs.isNull(), "only_destination")
        .when(diff_count > 0, "different")
    )
    compared_df = aggregate_by(
        combined_df,
        ["item_id"],
        status.alias("status"),
        diff_count.alias("differing_attributes"),
    )
    return compared_df.filter(col("status").isNotNull())
