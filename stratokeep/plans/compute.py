"""Jobs for compute instances and container images."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratokeep.operators import images, instances
from stratokeep.sinks.runs import Run
from stratokeep.sources.lake import Lake


def require_session_tokens(lake: Lake, output_dir: str) -> DataFrame:
    """Plan enforcing metadata session tokens on the listed instances and report unknown IDs."""
    instance_ids = instances.parse_instance_ids(lake.lines("instance_list"))
    resources = lake.table("cloud_resources")
    instance_options = lake.table("instance_options")
    status = col("status")
    with Run(lake.spark, output_dir) as run:
        instance_statuses = run.table(
            "instances",
            instances.build_metadata_token_plan(
                instance_ids, resources, instance_options
            ),
        )
        run.parquet("plan", instance_statuses.filter(status == "modify").drop("status"))
        run.report(
            "unknown_ids",
            instance_statuses.filter(status == "unknown").select("instance_id"),
        )
    return instance_statuses


def replicate_images(
    lake: Lake,
    output_dir: str,
    *,
    source_region: str,
    replica_region: str,
    tag: str = "latest",
    all_tags: bool = False,
) -> DataFrame:
    """Plan re-pushing images missing from the replica region, for one tag or all tags."""
    if not source_region or not replica_region or source_region == replica_region:
        raise ValueError("give a source region, and another region for the replicas")
    if not (tag or all_tags):
        raise ValueError("give a tag, or ask for all tags")
    statuses = images.compute_replication_status(
        lake.table("container_images"),
        source_region,
        replica_region,
        None if all_tags else tag,
    )
    with Run(lake.spark, output_dir) as run:
        statuses = run.table("tags", statuses)
        run.parquet("actions", images.plan_repush_actions(statuses, source_region))
    return statuses
