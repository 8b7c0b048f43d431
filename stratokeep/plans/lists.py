"""Validation of operator-supplied CSV lists before downstream jobs use them."""

from pyspark.sql import DataFrame

from stratokeep.arguments import Names, validate_choice, parse_name_list
from stratokeep.sinks.runs import Run
from stratokeep.sources import csv_lists
from stratokeep.sources.lake import Lake


def validate_lists(lake: Lake, output_dir: str, *, kinds: Names = "") -> DataFrame:
    """Count the valid records in each CSV list, and quarantine rejected files and malformed lines.

    Lists that contain passwords are read only if explicitly included in ``kinds``.
    """
    known_kinds = csv_lists.REQUIRED_COLUMNS
    default_kinds = [kind for kind in known_kinds if kind not in csv_lists.SECRET_KINDS]
    kinds = [
        validate_choice("a kind of list", kind, known_kinds)
        for kind in parse_name_list(kinds) or default_kinds
    ]
    lines = csv_lists.classify_lines(lake.lines(*kinds))
    with Run(lake.spark, output_dir) as run:
        run.report("quarantine", csv_lists.unusable_lines(lines))
        return run.table("files", csv_lists.summarize_list_files(lines))
