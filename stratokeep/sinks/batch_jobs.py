"""Build requests for the storage batch jobs that execute recovery manifests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from stratokeep.arguments import validate_choice
from stratokeep.sinks.manifests import MANIFEST_FOLDER, manifest_name

# S3 Batch Operations API values for each action, the manifest format and completion reports.
_OPERATIONS = {
    "copy": {
        "operation": "S3PutObjectCopy",
        "manifest_fields": "Bucket,Key,VersionId",
        "storage_class": "INTELLIGENT_TIERING",
        "metadata_directive": "COPY",
    },
    "delete": {
        "operation": "LambdaInvoke",
        "manifest_fields": "Bucket,Key",
        "invocation_schema_version": "1.0",
    },
}
_MANIFEST_FORMAT = "S3BatchOperations_CSV_20180820"
_REPORT_CONFIG = {
    "format": "Report_CSV_20180820",
    "scope": "AllTasks",
    "prefix": "batch-operations-report",
}
_PRIORITY = 10


def validate_batch_actions(actions: Sequence[str], delete_function: str | None) -> None:
    """Reject unknown actions, and delete actions that have no ``delete_function``."""
    for action in actions:
        validate_choice("a batch action", action, _OPERATIONS)
    if "delete" in actions and not delete_function:
        raise ValueError("delete jobs need a delete function")


@dataclass(frozen=True)
class BatchJobConfig:
    """Execution role, delete function and report bucket for batch jobs.

    With ``dry_run`` set, jobs wait for confirmation instead of starting automatically.
    """

    role: str
    delete_function: str | None = None
    report_bucket: str | None = None
    dry_run: bool = False


def job_requests(parts: DataFrame, config: BatchJobConfig) -> DataFrame:
    """Build one batch job request per manifest part returned by ``verify_parts``.

    ``manifest`` is the name of the bucket's full manifest, and ``manifest_path`` is the part file
    that the job reads. The service rejects the job if the file no longer matches checksum ``etag``.
    """
    action = col("action")

    def build_setting_column(name: str) -> Column:
        action_values = [
            (key, settings[name])
            for key, settings in _OPERATIONS.items()
            if name in settings
        ]
        return coalesce(
            *[when(action == key, value) for key, value in action_values]
        ).alias(name)

    report = {"bucket": config.report_bucket or "", **_REPORT_CONFIG}
    report = struct(*[lit(value).alias(name) for name, value in report.items()])
    return parts.select(
        "bucketname",
        "action",
        "part",
        concat(lit(f"{MANIFEST_FOLDER}/"), manifest_name()).alias("manifest"),
        *map(build_setting_column, _OPERATIONS["copy"] | _OPERATIONS["delete"]),
        lit(_PRIORITY).alias("priority"),
        lit(config.dry_run).alias("confirmation_required"),
        concat(action, lit(" with PITR bucket "), "bucketname").alias("description"),
        "objects",
        "size_bytes",
        "etag",
        col("path").alias("manifest_path"),
        lit(_MANIFEST_FORMAT).alias("manifest_format"),
        lit(config.role).alias("role"),
        when(action == "copy", col("bucketname")).alias("target_bucket"),
        when(action == "delete", config.delete_function)
        .cast("string")
        .alias("delete_function"),
        when(lit(bool(config.report_bucket)), report).alias("report"),
    )


def with_file_status(requests: DataFrame, part_metadata: DataFrame) -> DataFrame:
    """Add a ``status`` column marking each request's file as 'ready', 'changed' or 'missing'.

    Paths and ETags are compared with ``part_metadata``, as returned by ``read_part_metadata``.
    """
    stored_files = part_metadata.select(
        col("path").alias("manifest_path"), col("etag").alias("stored_etag")
    )
    stored_etag = col("stored_etag")
    status = when(stored_etag.isNull(), "missing").when(
        stored_etag == col("etag"), "ready"
    )
    joined = requests.join(stored_files, "manifest_path", "left")
    return joined.select(*requests.columns, status.otherwise("changed").alias("status"))


def summarize_job_requests(requests: DataFrame) -> DataFrame:
    """Sum the object counts of ``job_requests`` per bucket and action, keeping shared settings."""
    shared_columns = [
        "manifest",
        "operation",
        "manifest_fields",
        "storage_class",
        "priority",
    ]
    grouped_requests = requests.groupBy(
        "bucketname", "action", *shared_columns, "confirmation_required", "description"
    )
    return grouped_requests.agg(F.sum("objects").alias("objects"))
