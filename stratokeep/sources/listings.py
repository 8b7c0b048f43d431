"""Parse the raw responses of paginated listings into entries."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from stratokeep.arguments import validate_choice
from stratokeep.functions.text import parse_json_object


class ListingSpec(NamedTuple):
    """Page schema: the entry array's name, the entry DDL and any page-level string fields."""

    array: str
    entry: str
    page_fields: tuple[str, ...] = ()


LISTING_SPECS = {
    "batch_jobs": ListingSpec(
        "Jobs", "JobId string, Status string, CreationTime string"
    ),
    "parameters": ListingSpec("Parameters", "Name string, Value string"),
    "account_assignments": ListingSpec(
        "AccountAssignments",
        "PermissionSetArn string, PrincipalType string, PrincipalId string",
    ),
    "index_snapshots": ListingSpec(
        "snapshots",
        "snapshot string, state string, end_time_in_millis bigint, indices array<string>",
    ),
    "identity_users": ListingSpec("Users", "UserName string, UserId string"),
    "group_memberships": ListingSpec(
        "GroupMemberships", "MembershipId string, MemberId struct<UserId string>"
    ),
    "dns_records": ListingSpec(
        "ResourceRecordSets",
        "Name string, Type string, TTL bigint, ResourceRecords array<struct<Value string>>, "
        "AliasTarget struct<DNSName string>",
        ("ZoneName",),
    ),
}

# Sort columns for the entries within a scope.
LISTING_ORDER = ["page_no", "entry_pos"]


def parse_pages(listing_pages: DataFrame, listing: str) -> DataFrame:
    """Parse a listing's pages into scope_id, page_no, entries and the page-level fields.

    ``entries`` is null if the response body is missing, truncated or an error.
    Duplicate pages are kept, since most callers aggregate the entries anyway.
    """
    spec = LISTING_SPECS[validate_choice("the listing", listing, LISTING_SPECS)]
    fields = [f"{spec.array} array<struct<{spec.entry}>>"]
    fields += [f"{name} string" for name in spec.page_fields]
    page = col("page")
    return (
        listing_pages.filter(col("listing") == listing)
        .withColumn("page", parse_json_object(col("body"), ", ".join(fields)))
        .select(
            "scope_id",
            "page_no",
            page[spec.array].alias("entries"),
            *[page[name].alias(name) for name in spec.page_fields],
        )
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Return one row per entry with scope_id, page_no, entry_pos and the entry's fields."""
    # A non-outer explode makes Spark infer a non-empty filter, which parses every page again.
    entries = posexplode_outer("entries").alias("entry_pos", "entry")
    return (
        pages.select("scope_id", "page_no", entries)
        .filter(col("entry_pos").isNotNull())
        .select("scope_id", *LISTING_ORDER, "entry.*")
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the distinct keys of unparseable pages, omitting bodies as they may contain secrets."""
    return (
        pages.filter(col("entries").isNull()).select("scope_id", "page_no").distinct()
    )
