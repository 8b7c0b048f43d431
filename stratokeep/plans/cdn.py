"""CDN distribution jobs. Jobs that make changes publish the full table as ``distributions``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratokeep.arguments import Names
from stratokeep.operators import cdn_audit, cdn_origins, cdn_settings
from stratokeep.operators.cdn_origins import STORAGE_DOMAIN_MARKERS, SiteSwitch
from stratokeep.plans.inputs import load_valid_records
from stratokeep.sinks.runs import Run
from stratokeep.sources.csv_lists import field_at
from stratokeep.sources.lake import Lake
from stratokeep.sources.overrides import parse_override_files


def fail_over(
    lake: Lake,
    output_dir: str,
    *,
    primary_region: str,
    standby_region: str,
    primary_environment: str,
    standby_environment: str,
    backend: str,
    include: Names = STORAGE_DOMAIN_MARKERS,
    exclude: Names = "",
) -> DataFrame:
    """Point every distribution's origins at the standby buckets and the standby backend."""
    site_switch = SiteSwitch(
        primary_region,
        standby_region,
        primary_environment,
        standby_environment,
        backend,
    )
    distributions = lake.table("cdn_distributions")
    origins = cdn_origins.get_origin_domains(distributions)
    updated_origins = cdn_origins.fail_over(
        origins, lake.table("storage_buckets"), site_switch, include, exclude
    )
    return _publish_site_switch(distributions, updated_origins, output_dir)


def fail_back(
    lake: Lake,
    output_dir: str,
    *,
    primary_region: str,
    standby_region: str,
    primary_environment: str,
    standby_environment: str,
    backend: str,
    skip_domains: Names = "",
) -> DataFrame:
    """Point standby origins back at the primary buckets and the primary backend."""
    site_switch = SiteSwitch(
        standby_region,
        primary_region,
        standby_environment,
        primary_environment,
        backend,
    )
    distributions = lake.table("cdn_distributions")
    origins = cdn_origins.get_origin_domains(distributions)
    updated_origins = cdn_origins.fail_back(
        origins, lake.table("storage_buckets"), site_switch, skip_domains
    )
    return _publish_site_switch(distributions, updated_origins, output_dir)


def _publish_site_switch(
    distributions: DataFrame, origins: DataFrame, output_dir: str
) -> DataFrame:
    with Run(distributions.sparkSession, output_dir) as run:
        origins = run.table("origins", origins)
        run.report(
            "origins_without_bucket", origins.filter(col("outcome") == "no_match")
        )
        run.parquet(
            "distributions", cdn_origins.with_new_domains(distributions, origins)
        )
    return origins


def apply_overrides(lake: Lake, output_dir: str) -> DataFrame:
    """Apply origin domain overrides; report invalid files and entries with no distribution ID."""
    distributions = lake.table("cdn_distributions")
    overrides, invalid_files = parse_override_files(lake.lines("origin_overrides"))
    with Run(lake.spark, output_dir) as run:
        run.report("unusable_files", invalid_files)
        run.report(
            "entries_without_id", overrides.filter(col("distribution_id").isNull())
        )
        origins = run.table(
            "origins", cdn_origins.apply_overrides(distributions, overrides)
        )
        run.parquet(
            "distributions", cdn_origins.with_new_domains(distributions, origins)
        )
    return origins


def set_tls_version(lake: Lake, output_dir: str, *, version: str) -> DataFrame:
    """Set the minimum TLS version across distributions and report those with no TLS version."""
    distributions = lake.table("cdn_distributions")
    changes = cdn_settings.plan_tls_changes(distributions, version)
    ids_without_tls_version = distributions.filter(col("tls_version").isNull()).select(
        "distribution_id"
    )
    with Run(lake.spark, output_dir) as run:
        run.report("distributions_without_version", ids_without_tls_version)
        run.parquet(
            "distributions", cdn_settings.with_tls_version(distributions, version)
        )
    return changes


def set_maintenance(
    lake: Lake,
    output_dir: str,
    *,
    tag_key: str,
    tag_value: str,
    on: bool = False,
    off: bool = False,
    acl_id: str | None = None,
) -> DataFrame:
    """Enable maintenance mode (using firewall ``acl_id``) or disable it for all distributions.

    The given tag is the one that tells the central firewall manager to attach the standard firewall.
    """
    if on == off:
        raise ValueError("choose exactly one of on and off")
    if on and not acl_id:
        raise ValueError(
            "switching maintenance on needs the id of the maintenance firewall"
        )
    distributions = lake.table("cdn_distributions")
    if on:
        distributions = cdn_settings.enter_maintenance(distributions, acl_id, tag_key)
    else:
        distributions = cdn_settings.leave_maintenance(
            distributions, tag_key, tag_value
        )
    with Run(lake.spark, output_dir) as run:
        updated_distributions = run.table("distributions", distributions)
    return cdn_settings.build_firewall_overview(
        updated_distributions, "on" if on else "off"
    )


def assign_firewall(
    lake: Lake,
    output_dir: str,
    *,
    acl_id: str,
    force: bool = True,
    listed_only: bool = False,
) -> DataFrame:
    """Attach a firewall to all distributions or, with ``listed_only``, to those in the CSV lists.

    Existing firewalls are replaced only if ``force`` is set.
    """
    distributions = lake.table("cdn_distributions")
    with Run(lake.spark, output_dir) as run:
        listed_ids = None
        if listed_only:
            records = load_valid_records(run, lake, "distribution_list")
            distribution_ids = records.select(
                field_at(0).alias("distribution_id")
            ).distinct()
            listed_ids = run.table("listed_ids", distribution_ids)
            run.report(
                "unknown_ids",
                listed_ids.join(distributions, "distribution_id", "left_anti"),
            )
        changes = cdn_settings.plan_firewall_changes(
            distributions, acl_id, force=force, only=listed_ids
        )
        run.parquet(
            "distributions", cdn_settings.with_firewalls(distributions, changes)
        )
    return changes


def check_overrides(lake: Lake, output_dir: str) -> DataFrame:
    """Validate the override files and list the files and entries that cannot be applied."""
    overrides, invalid_files = parse_override_files(lake.lines("origin_overrides"))
    rejected_overrides = cdn_origins.find_rejected_overrides(
        lake.table("cdn_distributions"), overrides, invalid_files
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("rejects", rejected_overrides)


def audit_origins(lake: Lake, output_dir: str) -> DataFrame:
    """List private origins with a wildcard policy, write methods or unrestricted viewer access."""
    distributions = lake.table("cdn_distributions")
    buckets = lake.table("storage_buckets")
    with Run(lake.spark, output_dir) as run:
        return run.table(
            "issues", cdn_audit.find_origin_security_issues(distributions, buckets)
        )
