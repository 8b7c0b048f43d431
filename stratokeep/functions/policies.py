"""Checks on bucket policies, which are stored as JSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, exists, from_json, lit, when

from stratokeep.functions.text import parse_json_object


def has_wildcard_action(policy: Column) -> Column:
    """Return whether any statement's action contains ``*``; null if the policy can't be parsed."""

    def statement_has_wildcard(statement: Column) -> Column:
        actions = _parse_scalar_or_array(
            parse_json_object(statement, "Action string").Action
        )
        return exists(actions, lambda action: action.contains("*"))

    document = parse_json_object(policy, "Statement string")
    has_wildcard = exists(
        _parse_scalar_or_array(document.Statement), statement_has_wildcard
    )
    return when(document.isNotNull(), coalesce(has_wildcard, lit(False)))


def _parse_scalar_or_array(value: Column) -> Column:
    """Parse a string holding a single value or a JSON array into an array of strings."""
    return coalesce(from_json(value, "array<string>"), array(value))
