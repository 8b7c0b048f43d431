"""Timestamp parsing and formatting in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECOND_PATTERN = DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday.


def parse_event_time(text: Column) -> Column:
    """The instant of a real time written exactly ``yyyy-MM-ddTHH:mm:ssZ``, else null."""
    return when(text.rlike(rf"\A{SECOND_PATTERN}Z\z"), text.try_cast("timestamp"))


def parse_offset_time(text: Column) -> Column:
    """Parse like ``parse_event_time``, also accepting an offset such as ``+02:00`` for ``Z``."""
    well_formed = text.rlike(rf"\A{SECOND_PATTERN}(Z|[+-]\d\d:\d\d)\z")
    return when(well_formed, text.try_cast("timestamp"))


def format_event_time(instant: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ``, with fractions of a second cut off."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_epoch_day(instant))


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(floor(seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def hour_of_day(instant: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def week_start(instant: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = _epoch_day(instant)
    return date_from_unix_date(day - pmod(day + _EPOCH_WEEKDAY, 7))


def _epoch_day(instant: Column) -> Column:
    return floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
