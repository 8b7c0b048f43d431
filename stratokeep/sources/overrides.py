"""Parse origin override files: JSON arrays of flat objects with dynamic field names.

Files can be arbitrarily large, so they are never reassembled in full. JSON strings cannot span
lines, so each line can be split at its opening braces independently. A running brace count assigns
each fragment to an object, and fragments are concatenated and parsed per object. An initial
aggregation rejects files whose tokens cannot form such an array, so their text is never concatenated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_and,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    size,
    sort_array,
    struct,
    when,
)

from stratokeep.operators.keyed import aggregate_by, with_preceding_total
from stratokeep.storage import materialize

ID_FIELD = "distribution_id"

_FRAGMENT_PATTERN = r'(?s)(?=.)\{?(?:[^{"]++|"(?:[^"\\]++|\\.)*+"?)*+'
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_MEMBER_PATTERN = f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|null){_WHITESPACE_PATTERN}"
_OBJECT_PATTERN = rf"\{{{_WHITESPACE_PATTERN}(?:{_MEMBER_PATTERN}(?:,{_WHITESPACE_PATTERN}{_MEMBER_PATTERN})*+)?\}}"
_TOKENS_PATTERN = rf"\A(?:[\[\]{{}}:, \t\r\n]++|{_STRING_PATTERN}|null)*+\z"
# Matches the text before the first object, or an object and its separator. Either may close the array.
_SEGMENT_PATTERN = rf"\A(?:{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]?|{_OBJECT_PATTERN}{_WHITESPACE_PATTERN}[,\]]){_WHITESPACE_PATTERN}\z"


def parse_override_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse override files and return the entries of valid files, plus the rejected files.

    Entries have file_name, entry_pos (1-based), distribution_id and ``settings``, an array of
    ``struct<origin_id, domain>``. Rejected files have file_name and a ``reason``, either
    'unreadable_file' or 'empty_file'.
    """
    text = col("text")
    malformed_files = materialize(_find_malformed_files(lines), "garbled-files")
    non_blank_lines = lines.filter(col("line").rlike(r"[^ \t\r\n]"))
    segments = _split_segments(
        non_blank_lines.join(malformed_files, "file_name", "left_anti")
    ).select(
        "file_name",
        "entry_pos",
        text.rlike(_SEGMENT_PATTERN).alias("well_formed"),
        rtrim(text, lit(" \t\r\n")).endswith("]").alias("closes"),
        map_entries(from_json(text, "map<string, string>")).alias("members"),
    )
    segments = materialize(segments, "overrides")

    position = col("entry_pos")
    is_readable = (
        bool_and("well_formed")
        & (F.min(position) == 0)
        & F.min(when(col("closes"), position)).eqNullSafe(F.max(position))
    )
    reason = when(~is_readable, "unreadable_file").when(
        F.max(position) == 0, "empty_file"
    )
    rejected_files = aggregate_by(
        segments, ["file_name"], reason.alias("reason")
    ).filter(col("reason").isNotNull())

    members = _deduplicate_members(col("members"))
    settings = F.filter(members, lambda member: member["key"] != ID_FIELD)
    entries = (
        segments.filter(position > 0)
        .join(rejected_files, "file_name", "left_anti")
        .select(
            "file_name",
            position.cast("int").alias("entry_pos"),
            map_from_entries(members)[ID_FIELD].alias(ID_FIELD),
            settings.cast("array<struct<origin_id string, domain string>>").alias(
                "settings"
            ),
        )
    )
    return entries, rejected_files.union(
        malformed_files.withColumn("reason", lit("unreadable_file"))
    )


def _find_malformed_files(lines: DataFrame) -> DataFrame:
    """Return the files with invalid JSON tokens or inconsistent token counts."""
    shape = col("shape")

    def count_token(token: str) -> Column:
        return F.sum(octet_length(shape) - octet_length(replace(shape, lit(token))))

    member_count = count_token(":")
    object_count = count_token("{")
    has_valid_tokens = (
        bool_and("only_tokens")
        & (count_token("[") == 1)
        & (count_token("]") == 1)
        & (count_token("}") == object_count)
        & (count_token("v") == 2 * member_count)
        & ((member_count == 0) | (object_count > 0))
        & count_token(",").between(member_count - 1, member_count + object_count)
    )
    normalized_lines = lines.select(
        "file_name",
        col("line").rlike(_TOKENS_PATTERN).alias("only_tokens"),
        regexp_replace("line", f"{_STRING_PATTERN}|null", "v").alias("shape"),
    )
    files = normalized_lines.groupBy("file_name").agg(
        has_valid_tokens.alias("plausible")
    )
    return files.filter(~col("plausible")).select("file_name")


def _split_segments(lines: DataFrame) -> DataFrame:
    """Split each file at its opening braces; entry_pos 0 is the text before the first brace."""
    fragments = col("pieces")
    line = concat("line", lit("\n"))
    split_lines = lines.select(
        "file_name",
        "line_no",
        regexp_extract_all(line, lit(_FRAGMENT_PATTERN), 0).alias("pieces"),
    )
    # Only a line's first fragment can lack a brace, in which case it continues the previous segment.
    split_lines = split_lines.withColumn(
        "braces", size(F.filter(fragments, lambda x: x.startswith("{")))
    )
    lines_with_counts = with_preceding_total(
        split_lines, "file_name", "line_no", "braces", "braces_before"
    )
    first_pos = col("braces_before") + col("braces") - size(fragments) + 1
    sorted_fragments = sort_array(collect_list(struct("line_no", "piece")))
    return (
        lines_with_counts.select(
            "file_name",
            "line_no",
            first_pos.alias("first_pos"),
            posexplode(fragments).alias("offset", "piece"),
        )
        .groupBy("file_name", (col("first_pos") + col("offset")).alias("entry_pos"))
        .agg(array_join(sorted_fragments["piece"], "").alias("text"))
    )


def _deduplicate_members(members: Column) -> Column:
    reversed_keys = reverse(members["key"])
    return F.filter(
        members,
        lambda member, index: size(members)
        - array_position(reversed_keys, member["key"])
        == index,
    )
