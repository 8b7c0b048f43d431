"""Jobs for DNS zones."""

from pyspark.sql import DataFrame

from stratokeep.arguments import Names
from stratokeep.operators import dns
from stratokeep.plans.inputs import load_valid_pages
from stratokeep.session import MANY_FILES_SETTINGS, changed_settings
from stratokeep.sinks.runs import Run
from stratokeep.sources.lake import Lake


def export_zones(
    lake: Lake, output_dir: str, *, export_time: str, zones: Names = ""
) -> DataFrame:
    """Export each zone in ``zones`` (default: all) to one text file under ``zones/zone_id={id}``.

    Lines are rendered and numbered in parallel; only the write uses a single task per zone.
    Returns the rendered lines.
    """
    with Run(lake.spark, output_dir) as run:
        pages = load_valid_pages(run, lake, "dns_records", zones)
        lines = run.table("lines", dns.render_zone_lines(pages, export_time))
        sorted_lines = lines.repartition("zone_id").sortWithinPartitions(
            "zone_id", "line_no"
        )
        writer = sorted_lines.drop("line_no").write.option("maxRecordsPerFile", 0)
        with changed_settings(lake.spark, MANY_FILES_SETTINGS):
            writer.partitionBy("zone_id").text(run.path("zones"))
    return lines


def resolve_aliases(lake: Lake, output_dir: str) -> DataFrame:
    """Resolve each alias to its endpoints and distributions, and flag alias cycles."""
    with Run(lake.spark, output_dir) as run:
        resolved_aliases = dns.resolve_aliases(
            dns.extract_alias_edges(load_valid_pages(run, lake, "dns_records"))
        )
        resolved_aliases = dns.with_distributions(
            resolved_aliases, lake.table("cdn_distributions")
        )
        return run.table("endpoints", resolved_aliases)
