"""Incrementally load item CSV files into a key-value table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stratokeep.arguments import validate_choice
from stratokeep.operators.items import parse_typed_items
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sources.csv_lists import LINE_ORDER, parse_list_records
from stratokeep.sources.lines import load_text, number_lines
from stratokeep.sources.schemas import ATTRIBUTES_TYPE, SCHEMAS
from stratokeep.streaming.arrivals import file_stream_reader, start

_KIND = "item_csv"
_ITEMS_SCHEMA = (
    f"item_id string, attributes {ATTRIBUTES_TYPE}, file_name string, line_no bigint"
)


def _get_items_table(
    spark: SparkSession, output_dir: str, key_buckets: int | None = None
) -> BucketedTable:
    location = f"{output_dir}/items"
    return BucketedTable(
        spark, location, _ITEMS_SCHEMA, ["item_id"], LINE_ORDER, key_buckets
    )


def load_item_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    landing_format: str = "csv",
    key_buckets: int | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert items from new CSV files, keeping each item's last record by file name, then line.

    ``landing_format`` is 'csv' for raw files, or 'parquet' for files with the ``input_lines`` schema
    that contain either complete CSV files or chunks of them along with their header line.
    """
    is_csv = (
        validate_choice("the landing format", landing_format, ["csv", "parquet"])
        == "csv"
    )
    table = _get_items_table(spark, output_dir, key_buckets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            number_lines(batch_df, _KIND)
            if is_csv
            else batch_df.filter(col("kind") == _KIND)
        )
        table.upsert(parse_typed_items(parse_list_records(lines)), batch_id)

    reader = file_stream_reader(spark, files_per_batch)
    if is_csv:
        stream_df = load_text(reader, landing_dir)
    else:
        stream_df = reader.schema(SCHEMAS["input_lines"]).parquet(landing_dir)
    return start(
        spark, stream_df.writeStream.foreachBatch(upsert_batch), output_dir, interval
    )


def read_loaded_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by ``load_item_files``, with each item's source file_name and line_no."""
    return _get_items_table(spark, output_dir).read()
