"""Skew-resistant helpers for per-key aggregations, joins and windows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from stratokeep.operators.salting import HotKeys
from stratokeep.storage import materialize

# Running totals are computed within blocks of 2**14 positions, then across blocks.
_BLOCK_BITS = 14


def aggregate_by(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` with a hash of the keys as the leading grouping column.

    String and struct aggregates use sort-based aggregation, where the hash avoids nearly all
    comparisons of keys with long common prefixes. It also forces a separate shuffle for a later
    join on ``keys``, which adaptive query execution needs in order to split a skewed partition.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def window_by(*keys: Column | str) -> WindowSpec:
    """Return ``Window.partitionBy(keys)`` with a leading hash to speed up the sort."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def last_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Return the last row per key by ``order_cols``. Each task shuffles only one row per key."""
    return _pick_per_key(df, keys, order_cols, F.max)


def first_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Return the first row per key by ``order_cols``. Each task shuffles only one row per key."""
    return _pick_per_key(df, keys, order_cols, F.min)


def _pick_per_key(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in keys + order_cols]
    deduplicated_df = aggregate_by(
        df, keys, agg_func(struct(*order_cols, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def join_on(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables on ``keys``, with a leading hash to speed up the sort."""
    key_hash = xxhash64(*keys)
    left_df = left_df.withColumn("_hash", key_hash)
    right_df = right_df.withColumn("_hash", key_hash)
    return left_df.join(right_df, ["_hash", *keys], how).drop("_hash")


def salted_join_key(key: Column, row_id: Column | None = None) -> Column:
    """Build a join key from ``key``, salting nulls with a hash of ``row_id``.

    Omit ``row_id`` on the lookup side. Rows with a null key still match nothing, but no longer
    end up in a single partition of an outer join.
    """
    prefixed_key = concat(lit("="), key)
    return (
        prefixed_key
        if row_id is None
        else coalesce(prefixed_key, xxhash64(row_id).cast("string"))
    )


def with_found_flag(
    df: DataFrame,
    id_col: str,
    ids_df: DataFrame,
    flag_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``id_col`` occurs in the single-column ``ids_df``.

    Null and empty IDs never match, and ``ids_df`` may contain duplicates. Rows with a hot or
    missing ID are salted by their first column. Pass ``hot_keys`` if they are already known to
    avoid an extra scan of ``df``.
    """
    ids_df = ids_df.toDF("_id").filter(col("_id") != "")
    lookup_df = aggregate_by(ids_df, ["_id"], lit(True).alias(flag_col))
    hot_keys = hot_keys or HotKeys.find(df, id_col)
    joined_df = hot_keys.join(df, lookup_df, id_col, "_id", df.columns[0], "left")
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def with_preceding_total(
    df: DataFrame, group_col: str, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the per-group running total of ``value_col`` excluding the current row.

    Rows are ordered by the integer ``position_col``. A plain window would put the whole group in
    one task, so each window partition holds either one block of positions or the group's block sums.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value_col).over(preceding_window), lit(0))

    block_keys = [group_col, "_block"]
    df = df.withColumn("_block", shiftright(position_col, _BLOCK_BITS))
    block_offset = sum_preceding(Window.partitionBy(group_col).orderBy("_block"))
    within_block_sum = sum_preceding(
        Window.partitionBy(block_keys).orderBy(position_col)
    )
    offsets_df = (
        df.groupBy(block_keys)
        .agg(F.sum(value_col).alias(value_col))
        .select(*block_keys, block_offset.alias("_start"))
    )
    return (
        df.join(offsets_df, block_keys)
        .withColumn(output_col, col("_start") + within_block_sum)
        .drop("_block", "_start")
    )


def with_position(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each group, ordered by ``order_col``.

    A plain window would put the whole group in one task. Instead, rows are range-partitioned,
    sorted and numbered within each partition. Only the per-partition counts go through a window,
    to compute each partition's offset.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    df = materialize(
        df.orderBy(group_col, order_col).withColumns(index_cols), "numbered"
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets_df = (
        df.groupBy(group_col, "_range")
        .agg(count("*").alias("_rows"), F.max("_number").alias("_last"))
        .select(
            group_col, "_range", (cumulative_count - 1 - col("_last")).alias("_offset")
        )
    )
    return (
        df.join(offsets_df, [group_col, "_range"])
        .withColumn(output_col, col("_number") + col("_offset"))
        .drop("_range", "_number", "_offset")
    )
