"""Queries over the organisation's resources, parameters and storage batch jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from stratokeep.arguments import parse_utc_date
from stratokeep.functions.tags import TagFilters, matches_tags, as_string_list
from stratokeep.functions.times import parse_offset_time
from stratokeep.operators.keyed import first_per_key
from stratokeep.sources.listings import LISTING_ORDER, explode_page_entries


def filter_resources_by_tags(
    resources: DataFrame, tags: TagFilters, types: str | list[str]
) -> DataFrame:
    """Return the distinct ARNs of the given types that match at least one value of every tag filter."""
    matches_type = col("resource_type").isin(
        as_string_list("the resource types", types)
    )
    matching_resources = resources.filter(
        matches_type & matches_tags(col("tags"), tags)
    )
    return matching_resources.select("resource_arn").distinct()


def find_parameters(
    pages: DataFrame, path: str, value: str, *, exact_only: bool = False
) -> DataFrame:
    """Find parameters at any depth under ``path`` whose value contains or equals ``value``."""
    parameters = explode_page_entries(pages).filter(
        col("Name").startswith(path.rstrip("/") + "/")
    )
    # Values can be large or contain secrets, so reduce them to two flags before the shuffle.
    entries = parameters.select(
        col("scope_id").alias("account_id"),
        col("Name").alias("name"),
        *LISTING_ORDER,
        col("Value").contains(value).alias("partial_match"),
        (col("Value") == value).alias("exact_match"),
    )
    return (
        first_per_key(entries, ["account_id", "name"], LISTING_ORDER)
        .filter("exact_match" if exact_only else "partial_match")
        .select("account_id", "name", "exact_match")
    )


def get_pending_batch_jobs(pages: DataFrame) -> DataFrame:
    """Return batch jobs whose first listed entry is awaiting confirmation, with their creation_time."""
    entries = explode_page_entries(pages).filter(col("JobId").isNotNull())
    return (
        first_per_key(entries, ["scope_id", "JobId"], LISTING_ORDER)
        .filter(col("Status") == "Suspended")
        .select(
            col("scope_id").alias("account_id"),
            col("JobId").alias("job_id"),
            parse_offset_time(col("CreationTime")).alias("creation_time"),
        )
    )


def _created_before(cutoff_date: str) -> Column:
    return col("creation_time") < parse_utc_date(cutoff_date)


def plan_stale_job_cancellations(pages: DataFrame, cutoff_date: str) -> DataFrame:
    """Plan a cancellation for each pending job created before ``cutoff_date`` (UTC)."""
    stale_jobs = get_pending_batch_jobs(pages).filter(_created_before(cutoff_date))
    return stale_jobs.withColumn("requested_status", lit("Cancelled"))


def summarize_stale_batch_jobs(pages: DataFrame, cutoff_date: str) -> DataFrame:
    """Count pending jobs, jobs to cancel and unreadable pages for each listed account."""
    job_counts = (
        get_pending_batch_jobs(pages)
        .groupBy("account_id")
        .agg(
            count("*").alias("pending_scanned"),
            count_if(_created_before(cutoff_date)).alias("to_cancel"),
        )
    )
    unreadable_page_count = count_distinct(
        when(col("entries").isNull(), col("page_no"))
    )
    accounts = pages.groupBy(col("scope_id").alias("account_id")).agg(
        unreadable_page_count.alias("unreadable_pages")
    )
    return (
        accounts.join(job_counts, "account_id", "left")
        .fillna(0)
        .select(*job_counts.columns, "unreadable_pages")
    )
