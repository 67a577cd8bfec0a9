"""SQL expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone and give incorrect
results around daylight saving transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timezone


def timestamp_literal(timestamp: datetime) -> str:
    """Return a timestamp literal in UTC to match the logs. Naive datetimes are used as is."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def hour_start(timestamp: str) -> str:
    return f"cast(cast({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def micros_between(start: str, end: str) -> str:
    return f"cast(cast({end} - {start} AS decimal(20,6)) * 1000000 AS bigint)"
