"""Helpers for normalizing operator input and salting groups to bound their size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
)

from stratokeep.storage import ScratchTables


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the maximum ``content_col`` value for each ``key``.

    The duplicate check shuffles only the keys, so a table with unique keys avoids shuffling
    its content.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter(col("count") > 1).count():
        return df
    max_row = max_by(struct("*"), struct(content_col, to_json(struct("*"))))
    return df.groupBy(key).agg(max_row.alias("winner")).select("winner.*")


def documents(docs: DataFrame, **extra: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``extra`` columns, with one row per id and no null text.

    Rows with a null id are dropped, and duplicate ids resolve to the row with the maximum text
    value. All other columns are dropped, so their names cannot collide with an operator's columns.
    Text is never truncated.
    """
    extra_cols = [column.alias(name) for name, column in extra.items()]
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return deduplicate_by_key(docs).select(
        doc_id, sanitize_text().alias("text"), *extra_cols
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the first of ``num_folds`` folds, by the CRC32 of its id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


def salt_groups(
    scratch: ScratchTables,
    df: DataFrame,
    keys: list[str],
    num_salts: Column,
    salt_hash: Column,
) -> DataFrame:
    """Salt each group's rows with ``salt_hash`` modulo the aggregate expression ``num_salts``.

    Adds ``parts`` (salt count) and ``part`` (salt), dropping groups whose salt count is null or 0.
    The counts are materialized first so that adaptive query execution can split a skewed join.
    """
    salt_counts = (
        df.groupBy(*keys)
        .agg(num_salts.cast("int").alias("parts"))
        .filter(col("parts") > 0)
    )
    joined = df.join(scratch.table(salt_counts, "parts"), keys)
    return joined.withColumn("part", pmod(salt_hash, col("parts")).cast("int"))


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row from ``salt_groups`` to every tile (salt pair) that includes its salt.

    Tiles are keyed by ``low_part`` and ``high_part`` and hold at most two salts. Within a group,
    rows with different salts share exactly one tile; rows with the same salt pair in its diagonal tile.
    """
    other_salt = explode(sequence(lit(0), col("parts") - 1))
    tile_cols = {
        "low_part": least("part", "other"),
        "high_part": greatest("part", "other"),
    }
    return (
        df.withColumn("other", other_salt).withColumns(tile_cols).drop("other", "parts")
    )
