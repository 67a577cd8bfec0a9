"""SQL expressions for parsing and formatting the fields of pipe-delimited change lines.

Spark's built-in casts are lenient: they trim whitespace and accept exponents or partial dates. A
change line is valid only if its fields exactly match the patterns below.
"""

from __future__ import annotations

from livetally.model import MONEY_TYPE

_INTEGER = "[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    MONEY_TYPE: "[+-]?[0-9]{1,13}(?:[.][0-9]{1,2})?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: str, n_fields: int) -> str:
    """Split a line into an array of its first ``n_fields`` fields, followed by any remainder."""
    return f"split({line}, r'\\|', {n_fields + 1})"


def strip_trailing_empty_fields(text: str) -> str:
    """Remove trailing empty fields from pipe-delimited text."""
    return f"trim(TRAILING '|' FROM {text})"


def parse_field(text: str, sql_type: str) -> str:
    """Parse a field as ``sql_type``; null if it is missing, empty, malformed or out of range."""
    if sql_type == "string":
        return f"nullif({text}, '')"
    return f"if({text} RLIKE r'^{_TYPE_PATTERNS[sql_type]}\\z', try_cast({text} AS {sql_type}), NULL)"


def format_field(value: str, sql_type: str) -> str:
    """Format a value as a field. There is no escaping, so delimiters in strings become spaces."""
    if sql_type == "string":
        for separator in ("|", r"\r", r"\n"):
            value = f"replace({value}, '{separator}', ' ')"
    return f"coalesce(cast({value} AS string), '')"
