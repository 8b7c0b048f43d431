"""Parsing and validation of job arguments, run before any data is read."""

import re
from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from stratokeep.functions.times import DATE_PATTERN, SECOND_PATTERN

Names = str | Sequence[str]


def parse_name_list(names: Names) -> list[str]:
    """Parse a sequence or comma-separated string into a list, dropping empty names."""
    if isinstance(names, str):
        names = names.split(",")
    if not isinstance(names, Sequence):
        raise ValueError(f"expected text or a list of names; got {names!r}")
    return [name for name in names if name]


def validate_choice(label: str, value: str, choices: Collection[str]) -> str:
    """Return ``value`` if it is one of ``choices``; otherwise raise ``ValueError``."""
    if value not in choices:
        raise ValueError(f"{label} must be one of {', '.join(choices)}; got {value!r}")
    return value


def check_time(text: str) -> str:
    """Validate that ``text`` is a timestamp in the event log's format and return it.

    Log timestamps are compared as strings, so any other format would silently select the wrong
    events.
    """
    _parse_datetime(text, f"{SECOND_PATTERN}Z", "yyyy-MM-ddTHH:mm:ssZ")
    return text


def parse_utc_date(text: str) -> datetime:
    """Parse a ``yyyy-MM-dd`` date as midnight UTC."""
    return _parse_datetime(text, DATE_PATTERN, "yyyy-MM-dd").replace(tzinfo=UTC)


def _parse_datetime(text: str, pattern: str, expected_format: str) -> datetime:
    if not isinstance(text, str) or not re.fullmatch(pattern, text):
        raise ValueError(f"{text!r} is not written {expected_format}")
    try:
        return datetime.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real {expected_format}: {error}") from None
