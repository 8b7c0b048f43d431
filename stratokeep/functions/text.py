"""String expressions for CSV fields, percent-encoding and strict JSON parsing."""

import re
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    url_decode,
    url_encode,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The field name is random so that input data cannot spoof the sentinel.
_SENTINEL_FIELD = f"field_{uuid.uuid4().hex}"

# Possessive quantifiers keep Java's regex engine from recursing on long fields.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'


def null_string() -> Column:
    """Return a null literal of type string."""
    return lit(None).cast("string")


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def join_with_commas(strings: Column | str) -> Column:
    """Join an array of strings with commas; a null or empty array yields an empty string."""
    return empty_if_null(array_join(strings, ","))


def contains_any(text: Column, substrings: list[str]) -> Column:
    """Return whether ``text`` contains any of the literal ``substrings``; false if it is null."""
    found = lit(False)
    for substring in substrings:
        found |= text.contains(substring)
    return coalesce(found, lit(False))


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a CSV line has an odd number of double quotes, making it malformed."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return quote_count % 2 == 1


def format_csv_record(*fields: str) -> Column:
    """Format string columns as CSV, quoting only fields with a comma, quote or line break."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[,"\r\n]'), quoted).otherwise(field)

    return concat_ws(",", *[quote_if_needed(empty_if_null(field)) for field in fields])


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, each of which must be terminated by CRLF."""
    return regexp_extract_all(text, lit(r'\G((?:[^"\r]++|"[^"]*+")*+)\r\n'))


def csv_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a CSV line into any number of fields, unquoting them without trimming whitespace.

    ``from_csv`` is unsuitable because it needs a fixed field count and reads empty fields as null.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"the delimiter must be one character, not a quote; got {delimiter!r}"
        )
    separator = re.escape(delimiter)
    field_pattern = f'{separator}((?:"{_QUOTED_CONTENT}"?)?[^{separator}]*+)'
    raw_fields = regexp_extract_all(concat(lit(delimiter), line), lit(field_pattern))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, separator)
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(content, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once, as UTF-8.

    ``+`` and any ``%`` that does not start an escape are preserved; invalid bytes become U+FFFD.
    """
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java decodes an encoded surrogate to a single U+FFFD, but Unicode recommends one per byte.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def percent_encode(text: Column) -> Column:
    """Percent-encode everything except ASCII letters, digits, ``.``, ``_`` and ``-``."""
    encoded = replace(url_encode(text), lit("+"), lit("%20"))
    return replace(encoded, lit("*"), lit("%2A"))


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse the DDL ``fields`` from JSON; return null unless ``text`` is one complete object.

    ``from_json`` alone accepts truncated input and ignores trailing content. To detect both, the
    text is wrapped in an array with a sentinel, which must be parsed as the second element.
    """
    sentinel = _SENTINEL_FIELD
    wrapped = concat(lit(f'{{"{sentinel}":['), text, lit(f',{{"{sentinel}":true}}]}}'))
    schema = f"{sentinel} array<struct<{fields}, {sentinel} boolean>>, corrupt string"
    parsed = from_json(wrapped, schema, _STRICT_JSON_OPTIONS)

    def extract_object(document: Column) -> Column:
        values = document[sentinel]
        is_complete = get(values, 1)[sentinel] & document["corrupt"].isNull()
        return when(is_complete, get(values, 0).dropFields(sentinel))

    # A single-element transform binds the result to a lambda variable, so the JSON is parsed once.
    return get(transform(array(parsed), extract_object), 0)
