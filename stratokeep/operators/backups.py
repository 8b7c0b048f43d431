"""Plan restores from vault recovery points, database dumps and search index snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    replace,
    struct,
    when,
)

from stratokeep.functions.text import join_with_commas, null_if_empty
from stratokeep.operators.keyed import first_per_key, last_per_key, with_found_flag
from stratokeep.operators.text_joins import join_on_substring
from stratokeep.operators.versions import latest_versions
from stratokeep.sources.csv_lists import LINE_ORDER, field
from stratokeep.sources.listings import LISTING_ORDER, explode_page_entries
from stratokeep.storage import materialize

SUPPORTED_SERVICES = ["S3", "DynamoDB", "EFS"]
DATABASE_ROLE = "readWrite"


def _get_last_value_per_key(records: DataFrame, key: str, value: str) -> DataFrame:
    """Return the last value per key from CSV records, ignoring rows that lack either field."""
    pairs = records.select(
        *LINE_ORDER, field(key).alias(key), field(value).alias(value)
    )
    valid_pairs = pairs.filter((col(key) != "") & (col(value) != ""))
    return last_per_key(valid_pairs, [key], LINE_ORDER).select(key, value)


def parse_restore_targets(records: DataFrame) -> DataFrame:
    """Parse restore lists into (source_resource, dst_resource) pairs."""
    return _get_last_value_per_key(records, "source_resource", "dst_resource")


def parse_database_list(records: DataFrame) -> DataFrame:
    """Parse database lists into (db_name, db_host) pairs."""
    return _get_last_value_per_key(records, "db_name", "db_host")


def _is_usable(vault: str) -> Column:
    return (col("vault_name") == vault) & (col("status") == "COMPLETED")


def get_first_recovery_points(points: DataFrame, vault: str) -> DataFrame:
    """Return the first completed recovery point listed in the vault for each named resource."""
    usable_points = points.filter(_is_usable(vault) & col("resource_name").isNotNull())
    return first_per_key(
        usable_points, ["resource_name"], ["listing_pos", "recovery_point_arn"]
    )


def build_restore_jobs(targets: DataFrame, points: DataFrame, vault: str) -> DataFrame:
    """Build a restore job and its ``metadata`` map for each target with a usable recovery point."""
    selected_points = get_first_recovery_points(points, vault).withColumnRenamed(
        "resource_name", "source_resource"
    )
    return (
        targets.join(selected_points, "source_resource")
        .withColumn(
            "key_arn", when(col("is_encrypted"), null_if_empty("encryption_key_arn"))
        )
        .select(
            "source_resource",
            "dst_resource",
            "recovery_point_arn",
            "resource_type",
            "iam_role_arn",
            "key_arn",
            col("resource_type").isin(SUPPORTED_SERVICES).alias("supported"),
            _build_restore_metadata().alias("metadata"),
        )
    )


def _build_restore_metadata() -> Column:
    """Merge service-specific overrides into the recovery point's stored metadata."""
    target = col("dst_resource")
    key_arn = col("key_arn")
    encrypted = key_arn.isNotNull()
    customer_key = when(col("key_manager") == "CUSTOMER", key_arn)
    # Restore settings per service. A null value leaves the stored setting unchanged.
    settings = {
        "S3": {
            "DestinationBucketName": target,
            "NewBucket": lit("false"),
            "CreationToken": lit("bucket-restore"),
            "Encrypted": encrypted.cast("string"),
            "EncryptionType": when(customer_key.isNotNull(), "SSE-KMS").when(
                encrypted, "SSE-S3"
            ),
            "KMSKey": customer_key,
        },
        "DynamoDB": {
            "targetTableName": target,
            "encryptionType": when(encrypted, "KMS").otherwise("Default"),
            "kmsMasterKeyArn": customer_key,
        },
        "EFS": {
            "newFileSystem": lit("false"),
            "file-system-id": target,
            "Encrypted": encrypted.cast("string"),
            "KmsKeyId": customer_key,
        },
    }

    def merge_metadata(values: dict[str, Column]) -> Column:
        overrides = map_from_arrays(lit(list(values)), array(*values.values()))
        overrides = map_filter(overrides, lambda _, value: value.isNotNull())
        stored = map_from_entries("restore_metadata")
        merged = map_zip_with(overrides, stored, lambda _, new, old: coalesce(new, old))
        return coalesce(merged, overrides)

    service = col("resource_type")
    return coalesce(
        *[
            when(service == name, merge_metadata(settings[name]))
            for name in SUPPORTED_SERVICES
        ],
        create_map(lit("error"), lit("unsupported service")),
    )


def explode_metadata(jobs: DataFrame) -> DataFrame:
    """Explode each restore job's metadata into one row per entry."""
    return jobs.select(
        "source_resource", explode("metadata").alias("entry_key", "entry_value")
    )


def find_missing_restore_targets(
    targets: DataFrame, points: DataFrame, vault: str
) -> DataFrame:
    """Return targets that have no usable recovery point in the vault, with the ``reason``."""
    coverage = points.groupBy(col("resource_name").alias("source_resource")).agg(
        bool_or(_is_usable(vault)).alias("usable"),
        bool_or(col("vault_name") == vault).alias("in_vault"),
    )
    in_vault = col("in_vault")
    reason = (
        when(in_vault, "not_completed")
        .when(~in_vault, "other_vault")
        .otherwise("no_backup")
    )
    return (
        targets.join(coverage, "source_resource", "left")
        .filter(~coalesce("usable", lit(False)))
        .select("source_resource", "dst_resource", reason.alias("reason"))
    )


def list_dump_archives(versions: DataFrame, bucket: str) -> DataFrame:
    """Return the keys of the current, non-deleted objects in a backup bucket."""
    latest = latest_versions(versions.filter(col("bucketname") == bucket))
    return latest.filter(~col("is_delete_marker")).select("key")


def select_dumps(archives: DataFrame, databases: DataFrame) -> DataFrame:
    """Join each archive to every database whose name and host appear in its object key.

    In object keys, the dots in a hostname are replaced with underscores.
    """
    host_in_key = col("key").contains(replace("db_host", lit("."), lit("_")))
    matches = join_on_substring(archives, "key", databases, "db_name")
    return matches.filter(host_in_key).select("key", "db_name", "db_host")


def database_users(records: DataFrame, databases: DataFrame) -> DataFrame:
    """Classify each user list record as 'create', 'duplicate' or 'invalid'.

    Only the first complete record per username creates a user. ``db_listed`` indicates whether
    the record's database is in ``databases``. Passwords are only checked for presence.
    """
    is_complete = (field("username") != "") & (field("pwd") != "") & (field("db") != "")
    users = records.select(
        "line_no",
        "file_name",
        field("username").alias("username"),
        field("db").alias("db"),
        is_complete.alias("complete"),
    )
    users = with_found_flag(users, "db", databases.select("db_name"), "db_listed")
    users = materialize(users, "users")
    # Join the first records back on line position to avoid skew from frequently repeated usernames.
    complete_users = users.filter("complete").select("username", *LINE_ORDER)
    first_records = first_per_key(complete_users, ["username"], LINE_ORDER)
    first_records = first_records.select(*LINE_ORDER, lit(DATABASE_ROLE).alias("role"))
    status = when(col("role").isNotNull(), "create").when(col("complete"), "duplicate")
    return users.join(first_records, LINE_ORDER, "left").select(
        *LINE_ORDER,
        "username",
        "db",
        status.otherwise("invalid").alias("status"),
        "role",
        "db_listed",
    )


def _is_hidden(index: Column) -> Column:
    return index.startswith(".")


def _requested_indices(keep_hidden: bool) -> Column:
    indices = col("indices")
    requested = (
        indices if keep_hidden else F.filter(indices, lambda index: ~_is_hidden(index))
    )
    return join_with_commas(requested).alias("indices")


def get_restorable_indices(pages: DataFrame, *, keep_hidden: bool = False) -> DataFrame:
    """Return the ``indices`` to restore and the ``hidden_count`` for each named search snapshot."""
    hidden_count = coalesce(array_size(F.filter("indices", _is_hidden)), lit(0))
    entries = explode_page_entries(pages).filter(col("snapshot").isNotNull())
    return first_per_key(entries, ["scope_id", "snapshot"], LISTING_ORDER).select(
        col("scope_id").alias("repository"),
        "snapshot",
        _requested_indices(keep_hidden),
        hidden_count.alias("hidden_count"),
    )


def get_latest_index_snapshots(pages: DataFrame, name: str | None = None) -> DataFrame:
    """Return each search repository's latest snapshot by end time; ties go to the first listed.

    If ``name`` is given, only snapshots with that name are considered.
    """
    # Bitwise complement reverses the order of integers and cannot overflow.
    reverse_order = struct(*[bitwise_not(name) for name in LISTING_ORDER])
    entries = explode_page_entries(pages).withColumn("earliness", reverse_order)
    if name is not None:
        entries = entries.filter(col("snapshot") == name)
    return last_per_key(
        entries, ["scope_id"], ["end_time_in_millis", "earliness"]
    ).select(
        col("scope_id").alias("repository"),
        "snapshot",
        "state",
        "end_time_in_millis",
        "indices",
    )


def build_index_restore_requests(
    snapshots: DataFrame, *, keep_hidden: bool = False
) -> DataFrame:
    """Build a restore request for each search snapshot, excluding global cluster state."""
    return snapshots.select(
        "repository",
        "snapshot",
        "end_time_in_millis",
        _requested_indices(keep_hidden),
        lit(False).alias("include_global_state"),
    )
