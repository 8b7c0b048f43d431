"""Queries for CDN distribution failover, configuration and security audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratokeep.operators import cdn_audit, cdn_origins
from stratokeep.operators.cdn_origins import SiteSwitch
from stratokeep.plans import cdn as jobs
from stratokeep.queries.settings import PRIMARY_REGION, STANDBY_REGION
from stratokeep.sources.lake import Lake
from stratokeep.sources.overrides import parse_override_files
from stratokeep.storage import new_folder

PRIMARY_ENVIRONMENT = "prod"
STANDBY_ENVIRONMENT = "dr"
PRIMARY_BACKEND = "backend-prod.xa-west-1.elb.cloud.example"
STANDBY_BACKEND = "backend-dr.xa-south-1.elb.cloud.example"
SITE_CONFIG = {
    "primary_region": PRIMARY_REGION,
    "standby_region": STANDBY_REGION,
    "primary_environment": PRIMARY_ENVIRONMENT,
    "standby_environment": STANDBY_ENVIRONMENT,
}
# Log buckets have no standby replica, and error pages are always served from the standby site.
NON_REPLICATED_PATTERNS = ["-logs-"]
PINNED_STANDBY_DOMAINS = ["shared-errors-dr-1009.s3.xa-south-1.cloud.example"]
# This tag tells the central firewall manager to attach the standard web ACL.
FIREWALL_TAG = {"tag_key": "WebACL", "tag_value": "Centralized-Public-Base-Global"}


def cdn_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's target domain for failover to the standby site."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "failover")
    return jobs.fail_over(
        lake,
        output_dir,
        **SITE_CONFIG,
        backend=STANDBY_BACKEND,
        exclude=NON_REPLICATED_PATTERNS,
    )


def cdn_failback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's target domain for failback to the primary site."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "failback")
    return jobs.fail_back(
        lake,
        output_dir,
        **SITE_CONFIG,
        backend=PRIMARY_BACKEND,
        skip_domains=PINNED_STANDBY_DOMAINS,
    )


def cdn_failover_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins that would not return to their original domain after failover and failback."""
    lake = Lake(spark, data_dir)
    regions = [PRIMARY_REGION, STANDBY_REGION]
    environments = [PRIMARY_ENVIRONMENT, STANDBY_ENVIRONMENT]
    return cdn_origins.find_round_trip_drift(
        lake.table("cdn_distributions"),
        lake.table("storage_buckets"),
        out=SiteSwitch(*regions, *environments, STANDBY_BACKEND),
        back=SiteSwitch(*reversed(regions), *reversed(environments), PRIMARY_BACKEND),
        exclude=NON_REPLICATED_PATTERNS,
    )


def cdn_apply_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's target domain for the distributions listed in the override files."""
    return jobs.apply_overrides(Lake(spark, data_dir), new_folder(spark, "overrides"))


def origin_override_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected override files and entries with the rejection reason."""
    lake = Lake(spark, data_dir)
    entries_df, invalid_files_df = parse_override_files(lake.lines("origin_overrides"))
    return cdn_origins.find_rejected_overrides(
        lake.table("cdn_distributions"), entries_df, invalid_files_df
    )


def cdn_tls_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions whose minimum TLS version needs upgrading."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "tls")
    return jobs.set_tls_version(lake, output_dir, version="TLSv1.2_2021")


def cdn_maintenance_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distribution's web ACL and tags with maintenance mode enabled and disabled."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "maintenance")
    maintenance_config = {"acl_id": "acl-maintenance", **FIREWALL_TAG}
    enable_df = jobs.set_maintenance(
        lake, f"{output_dir}/on", on=True, **maintenance_config
    )
    return enable_df.unionByName(
        jobs.set_maintenance(lake, f"{output_dir}/off", off=True, **FIREWALL_TAG)
    )


def cdn_firewall_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan public web ACL assignments for listed distributions (forced) and unprotected ones."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "firewall")

    def plan_assignment(run_name: str, **options: bool) -> DataFrame:
        changes_df = jobs.assign_firewall(
            lake, f"{output_dir}/{run_name}", acl_id="acl-public-base", **options
        )
        return changes_df.select(lit(run_name).alias("run"), "*")

    return plan_assignment("listed", listed_only=True).unionByName(
        plan_assignment("unprotected", force=False)
    )


def cdn_identity_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bucket origins that use an origin access identity, each with its cache behavior."""
    return cdn_audit.get_access_identity_origins(
        Lake(spark, data_dir).table("cdn_distributions")
    )


def wildcard_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each bucket policy contains a wildcard action."""
    return cdn_audit.flag_wildcard_policies(
        Lake(spark, data_dir).table("storage_buckets")
    )


def cdn_origin_security_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find private origins with a wildcard policy, write methods or unrestricted viewer access."""
    lake = Lake(spark, data_dir)
    return cdn_audit.find_origin_security_issues(
        lake.table("cdn_distributions"), lake.table("storage_buckets")
    )
