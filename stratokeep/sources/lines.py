"""Read text files as numbered lines, the format that jobs use for input files."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from stratokeep.storage import materialize


def read_lines(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Read a file, directory or glob as file_name, kind, line_no (1-based) and line."""
    return materialize(number_lines(load_text(spark.read, location), kind), "lines")


def load_text(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read each line with its file_name and split_start, the byte offset of its input split."""
    return reader.text(location).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def number_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Add line numbers to the output of ``load_text``, which must not have been shuffled.

    Large files are read in parallel splits. A line's number is its position in its split plus the
    line counts of the file's preceding splits. Each split is read in order, so the numbering is
    deterministic across retries.
    """
    split_keys = ["file_name", "split_start"]
    lines_with_id = lines.withColumn("row_id", monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offset = F.sum("size").over(cumulative_window) - col("last_id")
    split_offsets = (
        lines_with_id.groupBy(split_keys)
        .agg(count("*").alias("size"), F.max("row_id").alias("last_id"))
        .select(*split_keys, offset.alias("shift"))
    )
    line_no = col("row_id") + col("shift")
    return lines_with_id.join(split_offsets, split_keys).select(
        "file_name", lit(kind).alias("kind"), line_no.alias("line_no"), "line"
    )
