"""Find container images missing from a standby region, as replication only copies new pushes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, struct, when

from stratokeep.operators.keyed import aggregate_by

TAG_KEYS = ["account_id", "repository", "image_tag"]
# Re-pushing an image triggers registry replication.
REPUSH_STEPS = ["pull", "delete_tag", "push"]


def compute_replication_status(
    images_df: DataFrame,
    source_region: str,
    replica_region: str,
    tag: str | None = None,
) -> DataFrame:
    """Per tag of the source region, or just ``tag``: its image there, its replica, and a status.

    A tag that several images hold points to the one pushed last. The status is 'missing',
    'replicated' or 'differs'. Both regions go through one aggregate, so there is no join.
    """
    region = col("region_name")
    image_tag = col("image_tag")
    tagged_df = images_df.filter(region.isin(source_region, replica_region))
    tagged_df = tagged_df.withColumn("image_tag", explode("image_tags"))
    image = struct("pushed_at", "digest", "size_bytes")
    latest_df = aggregate_by(
        tagged_df.filter(image_tag != "" if tag is None else image_tag == tag),
        TAG_KEYS,
        F.max(when(region == source_region, image)).alias("source"),
        F.max(when(region == replica_region, image)).digest.alias("replica_digest"),
    )
    digests_match = col("source.digest") == col("replica_digest")
    status = (
        when(digests_match, "replicated")
        .when(~digests_match, "differs")
        .otherwise("missing")
    )
    return latest_df.filter(col("source").isNotNull()).select(
        *TAG_KEYS,
        "source.digest",
        "source.size_bytes",
        "replica_digest",
        status.alias("status")
    )


def plan_repush_actions(status_df: DataFrame, source_region: str) -> DataFrame:
    """The numbered steps, all in the source region, for each tag that is not replicated."""
    steps = posexplode(lit(REPUSH_STEPS)).alias("step", "action")
    pending_df = status_df.filter(col("status") != "replicated")
    actions_df = pending_df.select(
        *TAG_KEYS, "digest", lit(source_region).alias("region_name"), steps
    )
    return actions_df.withColumn("step", col("step") + 1)
