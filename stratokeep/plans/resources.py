"""Jobs that search all accounts: resources by tag, parameters by value, stale batch jobs."""

import logging

from pyspark.sql import DataFrame

from stratokeep.arguments import Names, parse_name_list
from stratokeep.functions.tags import TagFilters
from stratokeep.operators import resources
from stratokeep.plans.inputs import load_valid_pages
from stratokeep.sinks.runs import Run
from stratokeep.sources.lake import Lake
from stratokeep.sources.listings import unreadable_pages

logger = logging.getLogger(__name__)


def find_resources(
    lake: Lake, output_dir: str, *, types: Names, tags: TagFilters
) -> DataFrame:
    """List resources of the given types that match at least one value of every tag filter."""
    matches = resources.filter_resources_by_tags(
        lake.table("cloud_resources"), tags, parse_name_list(types)
    )
    with Run(lake.spark, output_dir) as run:
        return run.table("resources", matches)


def find_parameters(
    lake: Lake, output_dir: str, *, path: str, value: str, exact_only: bool = False
) -> DataFrame:
    """List the parameters under a path that contain a value or, with ``exact_only``, equal it."""
    with Run(lake.spark, output_dir) as run:
        pages = load_valid_pages(run, lake, "parameters")
        matches = resources.find_parameters(pages, path, value, exact_only=exact_only)
        return run.table("parameters", matches)


def cancel_stale_batch_jobs(
    lake: Lake, output_dir: str, *, cutoff_date: str, dry_run: bool = False
) -> DataFrame:
    """Plan the cancellation of pending batch jobs created before ``cutoff_date`` (yyyy-MM-dd).

    With ``dry_run``, log the counts without writing any output.
    """
    pages = lake.pages("batch_jobs")
    plan = resources.plan_stale_job_cancellations(pages, cutoff_date)
    unreadable = unreadable_pages(pages)
    if dry_run:
        logger.warning(
            "dry run: %d jobs, %d unreadable pages", plan.count(), unreadable.count()
        )
        return plan
    with Run(lake.spark, output_dir) as run:
        run.report("unreadable_batch_jobs", unreadable)
        return run.table("plan", plan)
