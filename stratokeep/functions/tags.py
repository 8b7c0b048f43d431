"""Expressions for tags, stored as arrays of ``struct<key, value>``. A null array means no tags."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
)

from stratokeep.functions.text import join_with_commas, empty_if_null

TagFilters = Mapping[str, str | list[str]]


def as_string_list(label: str, values: str | list[str]) -> list[str]:
    """Normalize a string or list of strings to a list; raise ``ValueError`` for other types."""
    if isinstance(values, str):
        return [values]
    if isinstance(values, list) and all(isinstance(value, str) for value in values):
        return values
    raise ValueError(f"{label} must be text or a list of texts; got {values!r}")


def tag_value(tags: Column, key: str) -> Column:
    """Look up a tag's value by exact key, returning null if it is missing."""
    return get(tags["value"], array_position(tags["key"], key).cast("int") - 1)


def matches_tags(tags: Column, filters: TagFilters) -> Column:
    """Return whether every filter key has a tag with one of its allowed values."""
    matched = lit(True)
    for key, values in filters.items():
        matched &= tag_value(tags, key).isin(
            as_string_list(f"the values of tag {key!r}", values)
        )
    return coalesce(matched, lit(False))


def remove_tag(tags: Column, key: str) -> Column:
    """Remove the tag with the given key."""
    return F.filter(tags, lambda tag: tag["key"] != key)


def upsert_tag(tags: Column, key: str, value: str) -> Column:
    """Add a tag, replacing any existing tag with the same key."""
    tag = array(struct(lit(key).alias("key"), lit(value).alias("value")))
    return coalesce(concat(remove_tag(tags, key), tag), tag)


def tags_text(tags: Column) -> Column:
    """Format tags as comma-separated ``key=value`` pairs, sorted by key."""
    pairs = transform(
        sort_array(tags),
        lambda tag: concat(tag["key"], lit("="), empty_if_null(tag["value"])),
    )
    return join_with_commas(pairs)
