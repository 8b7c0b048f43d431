"""Aggregates that use fixed-size state instead of collecting a group's rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct, translate, when


def unique_string_at_max(value_col: str, sort_key: Column) -> Column:
    """Return ``value_col`` at the maximum ``sort_key``, or null if tied rows differ in value.

    Rows with a null sort key are ignored. Tied rows agree exactly when their maximum and minimum
    values are equal, and both can be computed with a plain ``max`` aggregate.
    """
    # Inverting the hex digits reverses the sort order. The trailing "G" makes a prefix sort after
    # the longer strings that start with it.
    inverted_hex = translate(F.hex(value_col), "0123456789ABCDEF", "FEDCBA9876543210")
    descending_key = concat(inverted_hex, lit("G"))
    has_key = sort_key.isNotNull()
    max_value = F.max(when(has_key, struct(sort_key, value_col)))[value_col]
    min_value = F.max(when(has_key, struct(sort_key, descending_key, value_col)))[
        value_col
    ]
    return when(max_value == min_value, max_value)
