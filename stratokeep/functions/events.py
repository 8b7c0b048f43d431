"""Sort keys and related expressions for object events and version listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    ltrim,
    struct,
    translate,
    unhex,
    when,
)

# Event types that change an object's content, and the version id of unversioned objects.
OBJECT_CREATED = "Object Created"
OBJECT_DELETED = "Object Deleted"
UNVERSIONED = "null"

# Key columns for an object, an object version and an event. Duplicate deliveries share a key.
OBJECT_KEY_COLUMNS = ["bucketname", "key"]
VERSION_KEY_COLUMNS = [*OBJECT_KEY_COLUMNS, "version"]
EVENT_COLUMNS = [*VERSION_KEY_COLUMNS, "eventname", "eventtime", "sequencer"]

# Partition column of a compacted log: the day or month prefix of eventtime, or null.
EVENT_DATE = "event_date"


def sequencer_sort_key(sequencer: Column) -> Column:
    """Build a key that sorts hexadecimal sequencers of any length numerically.

    Sequencers often exceed 64 bits, so they are compared by byte length, then by bytes. Case and
    leading zeros are ignored; null, empty and non-hexadecimal values are treated as zero.
    """
    digits = coalesce(unhex(ltrim(sequencer, lit("0"))), lit(b""))
    return struct(length(digits).alias("width"), digits.alias("digits"))


def sequencer_key_to_hex(key: Column) -> Column:
    """Format a ``sequencer_sort_key`` as lowercase hexadecimal without leading zeros."""
    digits = translate(ltrim(F.hex(key.digits), lit("0")), "ABCDEF", "abcdef")
    return when(key.width == 0, "0").otherwise(digits)


def event_sort_key() -> Column:
    """Build a struct sort key for log rows whose maximum is the object's latest event."""
    sequencer = sequencer_sort_key(col("sequencer")).alias("sequencer")
    return struct("eventtime", sequencer, "version", "eventname")


def version_sort_key() -> Column:
    """Build a struct sort key for listing rows whose maximum is the object's latest version.

    ``is_latest`` takes precedence. Modification time and version id break ties when the flag is
    missing or set on multiple rows.
    """
    is_latest = coalesce("is_latest", lit(False)).alias("flagged")
    return struct(
        is_latest, "last_modified", "version_id", "is_delete_marker", "size_bytes"
    )


def version_after_event(event: Column) -> Column:
    """Return the current version id after an event, or null for a delete or missing event."""
    return when(
        event.eventname != OBJECT_DELETED, coalesce(event.version, lit(UNVERSIONED))
    )


def listed_version_id(version: Column) -> Column:
    """Return the version id of a listing row, or null for a delete marker or missing row."""
    return when(
        ~version.is_delete_marker, coalesce(version.version_id, lit(UNVERSIONED))
    )


def is_newly_created(previous: Column, current: Column) -> Column:
    """Return whether ``current`` is a create event and ``previous`` is a delete or missing."""
    return current.eventname.eqNullSafe(OBJECT_CREATED) & coalesce(
        previous.eventname == OBJECT_DELETED, lit(True)
    )
