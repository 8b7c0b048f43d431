"""Block volumes and their snapshots: lineage, cleanup and migration.

The inventories contain duplicate rows, and any ID may reference a missing resource. Each operator
deduplicates on only the columns that it uses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    posexplode,
    regexp_extract,
    split,
    when,
)

from stratokeep.functions.tags import tag_value, tags_text
from stratokeep.functions.text import contains_any, null_if_empty
from stratokeep.functions.times import utc_date
from stratokeep.operators.chains import trace_roots
from stratokeep.operators.keyed import with_found_flag
from stratokeep.operators.salting import HotKeys
from stratokeep.storage import materialize

IMAGE_RESOURCE_TYPE = "ec2:image"
INSTANCE_RESOURCE_TYPE = "ec2:instance"

# The description line written by CreateImage, and keywords that protect a snapshot from deletion.
_IMAGE_DESCRIPTION_PATTERN = (
    r"(?:\A|\n)Created by CreateImage\(([^\n]*?)\) for (ami-[^ \n]*)"
)
_PROTECTED_KEYWORDS = ["backup", "copied"]

# Baseline IOPS of a gp3 volume without additional provisioning.
GP3_BASE_IOPS = 3000

_ACCOUNT_REGION_KEYS = ["account_id", "region_name"]


def _get_resource_ids(resources: DataFrame, resource_type: str) -> DataFrame:
    return resources.filter(col("resource_type") == resource_type).select("resource_id")


def _format_size() -> Column:
    return concat("size_gb", lit("gb")).alias("size")


def _flag_if_id_present(id_col: str, flag_col: str) -> Column:
    """Return the existence flag, or null if the ID is null or empty."""
    return when(col(id_col) != "", col(flag_col)).alias(flag_col)


def with_image_origin(snapshots: DataFrame) -> DataFrame:
    """Add the ``ami_id`` and ``instance_id`` parsed from the snapshot description, if present."""
    ami_id = null_if_empty(regexp_extract("description", _IMAGE_DESCRIPTION_PATTERN, 2))
    instance_id = when(
        col("ami_id").isNotNull(),
        regexp_extract("description", _IMAGE_DESCRIPTION_PATTERN, 1),
    )
    return snapshots.withColumn("ami_id", ami_id).withColumn("instance_id", instance_id)


def with_protection(snapshots: DataFrame, resources: DataFrame) -> DataFrame:
    """Add ``ami_id`` and flag backups, copies and snapshots of existing images as ``protected``."""
    flagged = with_found_flag(
        with_image_origin(snapshots),
        "ami_id",
        _get_resource_ids(resources, IMAGE_RESOURCE_TYPE),
        "ami_exists",
    )
    has_protected_keyword = contains_any(lower("description"), _PROTECTED_KEYWORDS)
    return flagged.withColumn("protected", col("ami_exists") | has_protected_keyword)


def snapshot_report(
    snapshots: DataFrame, volumes: DataFrame, resources: DataFrame
) -> DataFrame:
    """Report whether each snapshot's source volume, image and instance still exist.

    All three lookups are salted to handle skew: copied snapshots share one placeholder volume ID,
    and an instance may be imaged many times. A single pass finds the hot keys for all three.
    """
    lookups = {
        "volume": volumes.select("volume_id"),
        "ami": _get_resource_ids(resources, IMAGE_RESOURCE_TYPE),
        "instance": _get_resource_ids(resources, INSTANCE_RESOURCE_TYPE),
    }
    hot_keys = HotKeys.find(
        with_image_origin(snapshots), *[f"{kind}_id" for kind in lookups]
    )
    report = with_image_origin(snapshots.drop(*_ACCOUNT_REGION_KEYS).distinct())
    for kind, ids in lookups.items():
        report = with_found_flag(report, f"{kind}_id", ids, f"{kind}_exists", hot_keys)
    return report.select(
        col("snapshot_id").alias("id"),
        "volume_id",
        "volume_exists",
        "ami_id",
        _flag_if_id_present("ami_id", "ami_exists"),
        "instance_id",
        _flag_if_id_present("instance_id", "instance_exists"),
        _format_size(),
        "start_time",
        "description",
    )


def find_snapshots_to_delete(snapshots: DataFrame, resources: DataFrame) -> DataFrame:
    """Return unprotected snapshots, regardless of whether their volume or instance exists."""
    return (
        with_protection(snapshots, resources)
        .filter(~col("protected"))
        .select("snapshot_id", *_ACCOUNT_REGION_KEYS, "ami_id", "size_gb")
        .distinct()
    )


def _get_unattached_volumes(volumes: DataFrame, snapshots: DataFrame) -> DataFrame:
    available = volumes.filter(col("state") == "available")
    return with_found_flag(
        available, "snapshot_id", snapshots.select("snapshot_id"), "snapshot_exists"
    )


def unattached_volumes(volumes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return available volumes, marked ``deletable`` if the source snapshot is missing or unset."""
    return (
        _get_unattached_volumes(volumes, snapshots)
        .select(
            "volume_id",
            _format_size(),
            utc_date(col("create_time")).cast("string").alias("created"),
            "snapshot_id",
            _flag_if_id_present("snapshot_id", "snapshot_exists"),
            (~col("snapshot_exists")).alias("deletable"),
            tags_text(col("tags")).alias("tags_text"),
        )
        .distinct()
    )


def summarize_reclaimable_storage(
    snapshots: DataFrame, volumes: DataFrame, resources: DataFrame
) -> DataFrame:
    """Aggregate the count and size of deletable snapshots and volumes by account and region."""
    deletable_snapshots = find_snapshots_to_delete(snapshots, resources).select(
        *_ACCOUNT_REGION_KEYS, col("size_gb").alias("snapshot")
    )
    deletable_volumes = (
        _get_unattached_volumes(volumes, snapshots)
        .filter(~col("snapshot_exists"))
        .select("volume_id", *_ACCOUNT_REGION_KEYS, col("size_gb").alias("volume"))
        .distinct()
    )
    aggregations = []
    for kind in ["snapshot", "volume"]:
        aggregations.append(count(kind).alias(f"{kind}_count"))
        aggregations.append(coalesce(F.sum(kind), lit(0)).alias(f"{kind}_gb"))
    return (
        snapshots.select(_ACCOUNT_REGION_KEYS)
        .unionByName(volumes.select(_ACCOUNT_REGION_KEYS))
        .unionByName(deletable_snapshots, allowMissingColumns=True)
        .unionByName(deletable_volumes, allowMissingColumns=True)
        .groupBy(_ACCOUNT_REGION_KEYS)
        .agg(*aggregations)
    )


def find_snapshot_roots(snapshots: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return each snapshot's oldest existing ancestor snapshot and its lineage depth.

    Both are null if the lineage contains a cycle.
    """
    restored_volumes = (
        with_found_flag(
            volumes, "snapshot_id", snapshots.select("snapshot_id"), "found"
        )
        .filter(col("found") & (col("volume_id") != ""))
        .select("volume_id", col("snapshot_id").alias("parent"))
        .distinct()
    )
    edges = (
        snapshots.select(col("snapshot_id").alias("node"), "volume_id")
        .distinct()
        .join(restored_volumes, "volume_id", "left")
        .select("node", "parent")
    )
    return trace_roots(edges).select(
        col("node").alias("snapshot_id"),
        col("root").alias("root_snapshot_id"),
        col("depth").cast("int"),
    )


def plan_cleanup_cascade(
    snapshots: DataFrame, volumes: DataFrame, resources: DataFrame
) -> DataFrame:
    """Plan the cascading deletion of orphaned volumes and snapshots, round by round.

    An available volume is deleted once its source snapshot is gone, and an unprotected snapshot
    once its volume is gone. Each resource has only one parent, so the rounds need no simulation:
    ``round_no`` is its distance from the missing resource at the root of its chain. Chains that
    end in a retained resource or contain a cycle are never deleted.
    """

    def build_nodes(
        df: DataFrame, kind: str, source_kind: str, removable: Column
    ) -> DataFrame:
        node = concat(lit(f"{kind}:"), f"{kind}_id")
        source = concat(lit(f"{source_kind}:"), null_if_empty(f"{source_kind}_id"))
        # A resource with no source ID gets a unique placeholder parent, which counts as missing.
        parent = coalesce(source, concat(lit("none:"), node))
        return df.select(
            node.alias("node"),
            parent.alias("parent"),
            "size_gb",
            removable.alias("removable"),
        )

    nodes = build_nodes(
        volumes, "volume", "snapshot", col("state") == "available"
    ).unionByName(
        build_nodes(
            with_protection(snapshots, resources),
            "snapshot",
            "volume",
            ~col("protected"),
        )
    )
    nodes = materialize(nodes.distinct(), "disks")
    removable = nodes.filter("removable")
    retained = nodes.filter("not removable")
    chains = trace_roots(removable.select("node", "parent")).filter(
        col("root").isNotNull()
    )
    kind, resource_id = (split("node", ":", 2)[index] for index in (0, 1))
    return (
        with_found_flag(chains, "root", retained.select("node"), "held")
        .filter(~col("held"))
        .join(removable, "node")
        .select(
            kind.alias("kind"),
            resource_id.alias("resource_id"),
            col("depth").cast("int").alias("round_no"),
            "size_gb",
        )
    )


def get_gp2_attachments(volumes: DataFrame) -> DataFrame:
    """Return one row per gp2 volume attachment: volume_id, attachment_pos, iops, instance_id."""
    return (
        volumes.filter(col("volume_type") == "gp2")
        .select(
            "volume_id",
            "iops",
            posexplode("attachments.instance_id").alias("index", "id"),
        )
        .select(
            "volume_id",
            (col("index") + 1).alias("attachment_pos"),
            "iops",
            col("id").alias("instance_id"),
        )
        .distinct()
    )


def plan_gp3_migration(
    volumes: DataFrame, resources: DataFrame, environment: str
) -> DataFrame:
    """Mark each gp2 attachment as 'migrate' or 'skip', with any IOPS to provision.

    An attachment is migrated if its instance is tagged with ``environment`` (case-insensitive),
    or if ``environment`` is 'all'.
    """
    environment = environment.lower()
    instances = (
        resources.filter(col("resource_type") == INSTANCE_RESOURCE_TYPE)
        .select(
            col("resource_id").alias("instance_id"),
            lower(tag_value(col("tags"), "Environment")).alias("environment"),
        )
        .distinct()
    )
    should_migrate = (
        lit(True) if environment == "all" else col("environment") == environment
    )
    iops = col("iops")
    return (
        get_gp2_attachments(volumes)
        .join(instances, "instance_id", "left")
        .select(
            "volume_id",
            "attachment_pos",
            "instance_id",
            "environment",
            when(should_migrate, "migrate").otherwise("skip").alias("action"),
            iops,
            when(should_migrate & (iops >= GP3_BASE_IOPS), iops).alias("target_iops"),
        )
    )
