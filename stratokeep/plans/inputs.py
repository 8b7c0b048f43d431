"""Loaders for CSV lists and listing pages. Invalid input is reported, never silently dropped."""

from pyspark.sql import DataFrame

from stratokeep.arguments import Names
from stratokeep.sinks.runs import Run
from stratokeep.sources.csv_lists import (
    classify_lines,
    unusable_lines,
    filter_valid_records,
)
from stratokeep.sources.lake import Lake
from stratokeep.sources.listings import unreadable_pages


def load_valid_records(
    run: Run,
    lake: Lake,
    kind: str,
    *,
    delimiter: str = ",",
    key_field: str | None = None,
    report: str = "unusable_lines",
) -> DataFrame:
    """Return the valid records of one kind of CSV list, and write invalid lines to ``report``."""
    lines = classify_lines(lake.lines(kind), delimiter)
    run.report(report, unusable_lines(lines, key_field))
    return filter_valid_records(lines)


def load_valid_pages(
    run: Run, lake: Lake, listing: str, scopes: Names = ""
) -> DataFrame:
    """Return the pages of a listing, and report unreadable ones as ``unreadable_{listing}``."""
    pages = lake.pages(listing, scopes)
    run.report(f"unreadable_{listing}", unreadable_pages(pages))
    return pages
