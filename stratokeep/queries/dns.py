"""Queries for DNS zone export and alias resolution."""

from pyspark.sql import DataFrame, SparkSession

from stratokeep.operators import dns
from stratokeep.plans import dns as jobs
from stratokeep.sources.lake import Lake
from stratokeep.storage import new_folder

EXPORT_TIME = "2024-01-31T00:00:00"


def dns_zone_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all DNS zones and return the zone file lines."""
    lake = Lake(spark, data_dir)
    output_dir = new_folder(spark, "zones")
    return jobs.export_zones(lake, output_dir, export_time=EXPORT_TIME)


def dns_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases across all zones to their endpoints and any matching CDN distributions."""
    lake = Lake(spark, data_dir)
    resolved_df = dns.resolve_aliases(
        dns.extract_alias_edges(lake.pages("dns_records"))
    )
    return dns.with_distributions(resolved_df, lake.table("cdn_distributions"))
