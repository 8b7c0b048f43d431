"""Validate weekly inventory deliveries and select the latest complete one for each bucket.

A delivery is a directory named after its date, such as ``2024-01-21`` or ``2024-01-21T01-00Z``,
anywhere below ``{prefix}/{bucket}/``. Its JSON manifest is written last and lists the CSV files as
``{"files": [{"key": ..., "size": ..., "MD5checksum": ...}]}``. A key is either relative to the
delivery directory or a full object key, so files may be elsewhere under the bucket's directory.
Size and checksum are optional. Directory names may have a Hive-style ``name=`` prefix.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from stratokeep.functions.text import parse_json_object, null_if_empty, percent_decode
from stratokeep.functions.times import DATE_PATTERN
from stratokeep.storage import Folder, literal_path, materialize, read_files

# Captures the path from the prefix to the dated directory, and that directory's timestamp.
_DATED_FOLDER_PATTERN = rf"\A((?:[^/]+/)+?(?:\w+=)?({DATE_PATTERN}(?:T[0-9-]+Z)?))/"
_DELIVERY_KEY_COLUMNS = ["bucket_folder", "folder", "stamp"]
_MANIFEST_SCHEMA = "files array<struct<key string, size bigint, MD5checksum string>>"


def list_inventory_files(spark: SparkSession, prefix: str) -> DataFrame:
    """List the non-empty files under ``prefix``, each with its delivery ``folder``, if any."""
    root = Folder(spark, prefix).root.toString().rstrip("/")
    files_df = read_files(spark, prefix)
    return files_df.withColumn(
        "relative", substr("path", lit(len(root) + 2))
    ).withColumns(
        {
            "bucket_folder": substring_index("relative", "/", 1),
            "folder": null_if_empty(
                regexp_extract("relative", _DATED_FOLDER_PATTERN, 1)
            ),
            "stamp": regexp_extract("relative", _DATED_FOLDER_PATTERN, 2),
        }
    )


def validate_deliveries(files_df: DataFrame) -> DataFrame:
    """Validate each delivery from ``list_inventory_files`` against its manifest.

    Returns one row per delivery, with bucketname, delivered_on, folder, problem, problem_file,
    paths, chosen and the checksums that are still ``unverified``. Report contents are not read.

    ``problem`` is 'no_manifest', 'unreadable_manifest', 'missing_file', 'wrong_size', or null if
    the delivery is complete. Each bucket's latest complete delivery is flagged as ``chosen``. An
    empty file is treated as missing unless the manifest lists its size as zero.
    """
    delivery_files_df = files_df.filter(col("folder").isNotNull())
    entries_df = _resolve_manifest_files(delivery_files_df, files_df).unionByName(
        delivery_files_df.select(_DELIVERY_KEY_COLUMNS), allowMissingColumns=True
    )
    expected_size = col("named.size")
    file_exists = col("path").isNotNull()
    file_problem = when(
        col("named").isNotNull() & ~file_exists & ~expected_size.eqNullSafe(0),
        "missing_file",
    )
    file_problem = file_problem.when(
        expected_size != col("length"), "wrong_size"
    ).alias("problem")
    md5 = lower(null_if_empty("named.MD5checksum"))
    checksum = when(
        file_exists & md5.isNotNull(), struct("path", "named.key", md5.alias("md5"))
    )
    deliveries_df = entries_df.groupBy(_DELIVERY_KEY_COLUMNS).agg(
        F.max("readable").alias("readable"),
        F.min(when(file_problem.isNotNull(), struct(file_problem, "named.key"))).alias(
            "fault"
        ),
        sort_array(collect_set("path")).alias("paths"),
        collect_set(checksum).alias("unverified"),
    )
    is_readable = col("readable")
    problem = when(is_readable.isNull(), "no_manifest").when(
        ~is_readable, "unreadable_manifest"
    )
    problem = problem.otherwise(col("fault.problem"))
    validated_df = deliveries_df.select(
        _bucket_name(),
        substring("stamp", 1, len("yyyy-MM-dd")).try_cast("date").alias("delivered_on"),
        *_DELIVERY_KEY_COLUMNS,
        problem.alias("problem"),
        col("fault.key").alias("problem_file"),
        "paths",
        "unverified",
    )
    return _with_chosen_flag(validated_df)


def verify_chosen_checksums(deliveries_df: DataFrame) -> DataFrame:
    """Verify checksums of the chosen deliveries in materialized ``validate_deliveries`` output.

    A delivery with a corrupt file is marked 'wrong_checksum', and the bucket falls back to its
    previous one. Only the required deliveries are read, regardless of how many are retained. A task
    loads one whole file to hash it, and files with no checksum in the manifest are not opened.
    """
    while True:
        expected_df = deliveries_df.filter("chosen").select(
            "folder", inline("unverified")
        )
        paths = {literal_path(row.path) for row in expected_df.select("path").collect()}
        if not paths:
            return deliveries_df
        files_df = read_files(deliveries_df.sparkSession, sorted(paths))
        actual_df = files_df.select("path", F.md5("content").alias("md5"))
        corrupt_df = expected_df.join(actual_df, ["path", "md5"], "left_anti").groupBy(
            "folder"
        )
        corrupt_df = corrupt_df.agg(
            F.min("key").alias("file"), lit("wrong_checksum").alias("fault")
        )
        column_updates = {
            "problem": coalesce("fault", "problem"),
            "problem_file": coalesce("file", "problem_file"),
            "unverified": when(~col("chosen"), col("unverified")),
        }
        updated_df = deliveries_df.join(corrupt_df, "folder", "left").withColumns(
            column_updates
        )
        deliveries_df = materialize(
            _with_chosen_flag(updated_df.select(deliveries_df.columns)), "deliveries"
        )


def incomplete_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries that failed validation, with the reason."""
    invalid_df = deliveries_df.filter(col("problem").isNotNull())
    return invalid_df.select(
        "bucketname", "delivered_on", "folder", "problem", "problem_file"
    )


def buckets_without_delivery(
    files_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return the buckets that have files under the prefix but no complete delivery."""
    buckets_df = (
        files_df.filter(col("relative").contains("/")).select(_bucket_name()).distinct()
    )
    return buckets_df.join(deliveries_df.filter("chosen"), "bucketname", "left_anti")


def _with_chosen_flag(deliveries_df: DataFrame) -> DataFrame:
    sort_key = when(col("problem").isNull(), struct("stamp", "folder"))
    latest_key = F.max(sort_key).over(Window.partitionBy("bucket_folder"))
    return deliveries_df.withColumn(
        "chosen", coalesce(sort_key == latest_key, lit(False))
    )


def _bucket_name() -> Column:
    return percent_decode(regexp_replace("bucket_folder", r"\A\w+=", "")).alias(
        "bucketname"
    )


def _resolve_manifest_files(
    delivery_files_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return one row per manifest entry (``named``), with ``path`` and ``length`` if found."""
    file_name = substring_index("relative", "/", -1)
    in_delivery_root = col("relative") == concat_ws("/", "folder", file_name)
    manifest = parse_json_object(col("content").cast("string"), _MANIFEST_SCHEMA)
    entries_df = (
        delivery_files_df.filter(
            col("_metadata.file_name").endswith(".json") & in_delivery_root
        )
        .select(*_DELIVERY_KEY_COLUMNS, manifest["files"].alias("listed"))
        .withColumns(
            {"readable": col("listed").isNotNull(), "named": explode_outer("listed")}
        )
        .drop("listed")
    )
    existing_df = files_df.select(
        col("bucket_folder").alias("owner"), "relative", "path", "length"
    )
    key = col("named.key")
    relative_path = col("relative")
    slash = lit("/")
    same_bucket_and_name = (col("owner") == col("bucket_folder")) & (
        file_name == substring_index(key, "/", -1)
    )
    matches_relative_key = relative_path == concat("folder", slash, key)
    matches_full_key = concat(slash, key).endswith(concat(slash, relative_path))
    return entries_df.join(
        existing_df,
        same_bucket_and_name & (matches_relative_key | matches_full_key),
        "left",
    )
