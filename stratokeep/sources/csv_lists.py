"""Parse operator-supplied CSV lists using each file's own header.

The files arrive as numbered lines and have different columns, so a single fixed-schema CSV scan
cannot read them. Each header is extracted with an aggregation and joined back to the file's lines,
so no task has to load a whole file.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    from_json,
    get,
    lit,
    map_from_arrays,
    reverse,
    size,
    transform,
    when,
)

from stratokeep.functions.text import csv_fields, has_unclosed_quote
from stratokeep.operators.keyed import first_per_key

# Required header columns for each kind of list: either all of them or exactly one.
REQUIRED_COLUMNS = {
    "object_list": {"all_of": ["bucketName", "key"]},
    "item_csv": {"all_of": ["id"]},
    "resource_map": {"all_of": ["source_resource", "dst_resource"]},
    "db_list": {"all_of": ["db_name", "db_host"]},
    "db_users": {"all_of": ["username", "pwd", "db"]},
    "sg_rules": {"all_of": ["security_group"]},
    "user_list": {"one_of": ["user", "username"]},
    "sso_user_list": {"all_of": []},
    "distribution_list": {"all_of": []},
}
HEADERLESS_KINDS = ["distribution_list"]
# These lists contain passwords, so their contents must be redacted from reports.
SECRET_KINDS = ["db_users"]

FILE_KEY_COLUMNS = ["kind", "file_name"]
# Deduplication order: for duplicate keys, keep the row that sorts last on these columns.
LINE_ORDER = ["file_name", "line_no"]


def parse_file_headers(lines_df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return each file's header line number (``header_no``), ``columns`` and ``accepted`` flag.

    ``columns`` maps each header name to its field index, using the last occurrence of duplicates.
    """
    line, header_names = col("line"), col("names")
    distinct_names = array_distinct(header_names)
    indexes = transform(
        distinct_names,
        lambda name: size(header_names)
        - array_position(reverse(header_names), name).cast("int"),
    )
    return (
        first_per_key(lines_df, FILE_KEY_COLUMNS, ["line_no"])
        .withColumn(
            "names", when(~has_unclosed_quote(line), csv_fields(line, delimiter))
        )
        .select(
            *FILE_KEY_COLUMNS,
            when(~col("kind").isin(HEADERLESS_KINDS), col("line_no")).alias(
                "header_no"
            ),
            map_from_arrays(distinct_names, indexes).alias("columns"),
            _has_required_columns(header_names).alias("accepted"),
        )
    )


def _has_required_columns(header_names: Column) -> Column:
    # This predicate is pushed below a join, so it must not use ``header_names`` inside a lambda: in
    # an application's first query, Spark 4.1 misses that and copies the filter to the other side.
    rules_schema = "map<string, struct<all_of array<string>, one_of array<string>>>"
    rule = from_json(lit(json.dumps(REQUIRED_COLUMNS)), rules_schema)[col("kind")]
    matched_names = array_intersect(
        coalesce(header_names, array()), coalesce(rule.all_of, rule.one_of)
    )
    return size(matched_names) == coalesce(array_size(rule.all_of), lit(1))


def classify_lines(lines_df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Join each line to its ``parse_file_headers`` row and add ``fields`` and ``role`` columns.

    The role is 'header', 'empty', 'broken' or 'record'.
    """
    line = col("line")
    role = (
        when(col("line_no") == col("header_no"), "header")
        .when(line == "", "empty")
        .when(has_unclosed_quote(line), "broken")
        .otherwise("record")
    )
    return lines_df.join(
        parse_file_headers(lines_df, delimiter), FILE_KEY_COLUMNS
    ).withColumns({"role": role, "fields": csv_fields(line, delimiter)})


def filter_valid_records(classified_df: DataFrame) -> DataFrame:
    """Keep ``classify_lines`` records from accepted files, for ``field`` and ``field_at``."""
    return classified_df.filter("accepted AND role = 'record'").select(
        *LINE_ORDER, "columns", "fields"
    )


def parse_list_records(lines_df: DataFrame) -> DataFrame:
    """Parse comma-separated lists and return their valid records."""
    return filter_valid_records(classify_lines(lines_df))


def field(name: str) -> Column:
    """Return a field by header name, or null if the column is absent or the line is too short."""
    return get("fields", col("columns")[name])


def field_at(index: int) -> Column:
    """Return a field by 0-based index, or null if the line is too short."""
    return get("fields", index)


def summarize_list_files(classified_df: DataFrame) -> DataFrame:
    """Aggregate ``classify_lines`` output to each file's accepted flag and line counts by role."""
    role = col("role")
    return classified_df.groupBy(*FILE_KEY_COLUMNS, "accepted").agg(
        count_if(col("accepted") & (role == "record")).alias("record_count"),
        count_if(role == "empty").alias("empty_lines"),
        count_if(role == "broken").alias("broken_lines"),
    )


def unusable_lines(classified_df: DataFrame, key_field: str | None = None) -> DataFrame:
    """Return the invalid raw lines from ``classify_lines``, each with a rejection ``reason``.

    Includes all lines of rejected files, malformed lines and, if ``key_field`` is given, records
    where that field is missing or empty. Line text is redacted for ``SECRET_KINDS``.
    """
    role = col("role")
    reason = when(~col("accepted"), "rejected_file").when(
        role == "broken", "broken_line"
    )
    if key_field is not None:
        is_key_missing = coalesce(field(key_field) == "", lit(True))
        reason = reason.when(
            (role == "record") & is_key_missing, f"missing_{key_field}"
        )
    redacted_line = when(~col("kind").isin(SECRET_KINDS), col("line")).alias("line")
    return classified_df.select(
        *FILE_KEY_COLUMNS, "line_no", redacted_line, reason.alias("reason")
    ).filter(col("reason").isNotNull())
