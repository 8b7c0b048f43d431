"""Read and write batch manifests: per-bucket headerless CSV of objects to restore or delete.

A manifest is always a directory, ``manifests/name={bucket}_restore.csv`` or ``..._delete.csv``, of
part files that can each be submitted as one batch job. Records are sorted by key in byte order, so
the same plan always produces identical bytes and a part can be identified by its checksum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    expr,
    format_string,
    get,
    lit,
    md5,
    octet_length,
    pmod,
    raise_error,
    when,
)

from stratokeep.functions.text import (
    csv_fields,
    format_csv_record,
    split_csv_records,
    percent_encode,
)
from stratokeep.operators.keyed import with_position
from stratokeep.session import get_shuffle_partitions
from stratokeep.storage import read_files

MANIFEST_FOLDER = "manifests"
# A task loads a whole part into memory to compute its checksum: 100 MB with 1 KB keys.
ROWS_PER_PART = 100_000

_RECORD_TERMINATOR = "\r\n"
# Manifest name suffix and CSV fields for each action.
_SUFFIXES = {"copy": "_restore.csv", "delete": "_delete.csv"}
_FIELDS = {"copy": ["bucketname", "key", "version"], "delete": ["bucketname", "key"]}


def manifest_name() -> Column:
    """The name of a row's manifest: ``{bucket}_restore.csv`` or ``{bucket}_delete.csv``."""
    return concat("bucketname", _lookup_by_action(_SUFFIXES))


def write_manifests(
    plan: DataFrame,
    run_folder: str,
    *,
    rows_per_part: int = ROWS_PER_PART,
    encode_keys: bool = False,
) -> DataFrame:
    """Write a materialized ``plan`` (action, bucketname, key, version) as manifests.

    ``encode_keys`` percent-encodes keys for batch services that require it. A large bucket's parts
    are distributed round-robin across tasks. Returns the expected parts for ``verify_parts``.
    """
    if encode_keys:
        plan = plan.withColumn("key", percent_encode(col("key")))
    record = _lookup_by_action(
        {action: format_csv_record(*fields) for action, fields in _FIELDS.items()}
    )
    records_df = _assign_part_numbers(
        plan.withColumn("name", manifest_name()), rows_per_part
    )
    records_df = records_df.withColumn("record", record)

    num_partitions = get_shuffle_partitions(plan.sparkSession)
    partition_id = pmod(
        F.hash("name").cast("long") + col("part"), lit(num_partitions)
    ).cast("int")
    partitioned_df = records_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("name", "key")
    # Each partition holds whole parts in order, and only a manifest's last part can be smaller,
    # so file boundaries line up with part boundaries.
    writer = partitioned_df.select("name", "record").write.option(
        "maxRecordsPerFile", rows_per_part
    )
    writer.partitionBy("name").mode("append").text(
        f"{run_folder}/{MANIFEST_FOLDER}",
        compression="none",
        lineSep=_RECORD_TERMINATOR,
    )
    return records_df.groupBy("bucketname", "action", "part").agg(
        F.min("key").alias("first_key"),
        count("*").alias("objects"),
        F.sum(octet_length("record") + len(_RECORD_TERMINATOR)).alias("size_bytes"),
    )


def verify_parts(expected_df: DataFrame, run_folder: str) -> DataFrame:
    """Match each expected part to its file and add the file's ``path`` and ``etag``.

    Evaluating the result fails if a part file is missing or has an unexpected size.
    """
    actual_df = read_part_metadata(expected_df.sparkSession, run_folder)
    parts_df = expected_df.join(
        actual_df, ["bucketname", "action", "first_key", "size_bytes"], "left"
    )
    error_message = format_string(
        "part %d of %s is missing or damaged", "part", manifest_name()
    )
    return parts_df.withColumn(
        "path", coalesce("path", raise_error(error_message))
    ).drop("first_key")


def read_part_metadata(spark: SparkSession, run_folder: str) -> DataFrame:
    """Return action, bucketname, first_key, path, size_bytes and etag for each part file in a run.

    The etag is the MD5 of the file contents, matching an object store's ETag for a simple upload.
    """
    files_df = _read_manifest_files(spark, run_folder).withColumn(
        "fields", csv_fields(get("records", 0))
    )
    action, bucket, key, _ = _manifest_entry_columns()
    size = col("length").alias("size_bytes")
    etag = md5("content").alias("etag")
    return files_df.select(action, bucket, key.alias("first_key"), "path", size, etag)


def read_manifests(spark: SparkSession, run_folder: str) -> DataFrame:
    """Read a run's manifests as action, bucketname, key and version columns."""
    records_df = _read_manifest_files(spark, run_folder).select(
        explode_outer("records").alias("record")
    )
    return (
        records_df.dropna()
        .select(csv_fields(col("record")).alias("fields"))
        .select(_manifest_entry_columns())
    )


def _lookup_by_action(values: dict[str, Column | str]) -> Column:
    return coalesce(
        *[when(col("action") == action, value) for action, value in values.items()]
    )


def _assign_part_numbers(df: DataFrame, rows_per_part: int) -> DataFrame:
    """Add a 1-based ``part`` column, skipping row numbering if every manifest fits in one part."""
    if df.groupBy("name").count().filter(col("count") > rows_per_part).isEmpty():
        return df.withColumn("part", lit(1))
    part_number = expr(f"int(position DIV {rows_per_part}) + 1")
    return with_position(df, "name", "key", "position").withColumn("part", part_number)


def _read_manifest_files(spark: SparkSession, run_folder: str) -> DataFrame:
    # Spark's CSV reader would normalize line endings inside a quoted key to LF.
    files_df = read_files(spark, f"{run_folder}/{MANIFEST_FOLDER}")
    return files_df.withColumn(
        "records", split_csv_records(col("content").cast("string"))
    )


def _manifest_entry_columns() -> list[Column]:
    """Derive the action, bucketname, key and version columns from a record's ``fields``."""
    action = when(F.size("fields") == len(_FIELDS["copy"]), "copy").otherwise("delete")
    fields = [
        get("fields", index).alias(name) for index, name in enumerate(_FIELDS["copy"])
    ]
    return [action.alias("action"), *fields]
