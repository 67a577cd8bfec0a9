"""Builders for small test change logs. By default, records arrive in creation order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

from livetally.model import CUSTOMER, LINEITEM, ORDER, RELATIONS, Relation
from tests.support import write_tables

_CHANGE_ID_COUNTER = count(1000)


def _make_record(
    relation: Relation, values: tuple, op: str, change_id: int | None
) -> dict:
    resolved_id = next(_CHANGE_ID_COUNTER) if change_id is None else change_id
    envelope = {"change_id": resolved_id, "arrived_at": datetime(2024, 3, 4), "op": op}
    return {**envelope, **dict(zip(relation.core, values))}


def customer(key: int, op: str = "INSERT", change_id: int | None = None) -> dict:
    return _make_record(CUSTOMER, (key, "BUILDING"), op, change_id)


def order(
    key: int,
    customer_key: int,
    op: str = "INSERT",
    day: int = 1,
    change_id: int | None = None,
) -> dict:
    return _make_record(
        ORDER, (key, customer_key, date(1995, 3, day), 0), op, change_id
    )


def line(
    order_key: int, price: int | str, op: str = "INSERT", change_id: int | None = None
) -> dict:
    return _make_record(
        LINEITEM,
        (order_key, Decimal(price), Decimal(0), date(1995, 4, 1)),
        op,
        change_id,
    )


def append_to_logs(log_dir: Path, records: Iterable[dict]) -> str:
    """Append records to the change logs under ``log_dir``, writing one new file per log."""
    records = list(records)
    logs = {
        relation.log: [row for row in records if relation.key in row]
        for relation in RELATIONS
    }
    return write_tables(log_dir, logs)
