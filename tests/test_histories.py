"""Test short change histories of one customer, order and line item against hand-computed results.

``+c`` inserts the customer and ``-o`` deletes the order. ``+5`` inserts a line item worth 5.00.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import pytest

from livetally.catalog import QUERIES
from livetally.model import CUSTOMER, LINEITEM, ORDER, RELATIONS
from livetally.session import run_concurrently
from tests.support import write_tables


class ExpectedOutcome(NamedTuple):
    """The final revenue for each counting mode (None if there is no row) and all emitted totals."""

    signed: int | None
    clamped: int | None
    strict: int | None
    totals: list[int]


HISTORIES = {
    "+c +o +5 +7": ExpectedOutcome(12, 12, 12, [5, 12]),
    "+5 +7 +o +c": ExpectedOutcome(12, 12, 12, [5, 12]),
    "+c +o +5 +7 -5": ExpectedOutcome(7, 7, 7, [5, 12, 7]),
    "+c +o +5 +7 -o": ExpectedOutcome(None, None, None, [5, 12, 7, 0]),
    "+c +o +5 -c +c": ExpectedOutcome(5, 5, 5, [5, 0, 5]),
    "+c +o +5 -5 +5": ExpectedOutcome(5, 5, 5, [5, 0, 5]),
    "+c +o +0": ExpectedOutcome(0, 0, 0, [0]),
    "+5 -5": ExpectedOutcome(None, None, None, []),
    "+5 -5 +c +o": ExpectedOutcome(None, None, None, []),
    "+o +5 -c +c": ExpectedOutcome(None, None, None, [-5, 0]),
    "+c +o -5 +5": ExpectedOutcome(None, None, 5, [-5, 0]),
    "+5 +5 +c +o": ExpectedOutcome(10, 5, 5, [5, 10]),
    "+c +o +5 +5 -5": ExpectedOutcome(5, 5, None, [5, 10, 5]),
    "+c +c +o +5": ExpectedOutcome(10, 5, 5, [5, 10]),
    "+c +o +o -o +5": ExpectedOutcome(5, 5, None, [5]),
    "-c -o +5": ExpectedOutcome(5, None, None, [5]),
}


def _make_row(key: int, symbol: str):
    if symbol == "c":
        return CUSTOMER, (key, "BUILDING")
    if symbol == "o":
        return ORDER, (key, key, date(1995, 3, 14), 0)
    return LINEITEM, (key, Decimal(symbol), Decimal(0), date(1995, 3, 16))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Write each history under its own key and return the rows of each query under test."""
    tables = {
        name: [] for relation in RELATIONS for name in (relation.log, relation.feed)
    }
    for key, history in enumerate(HISTORIES):
        for step, (sign, symbol) in enumerate(history.split()):
            relation, values = _make_row(key, symbol)
            row = dict(
                zip(relation.core, values), op="INSERT" if sign == "+" else "DELETE"
            )
            change_id = 100 * key + step
            arrived_at = datetime(2024, 3, 4) + timedelta(minutes=step)
            line = "|".join(str(row.get(name, "")) for name in (*relation.fields, "op"))
            tables[relation.log].append(
                {**row, "change_id": change_id, "arrived_at": arrived_at}
            )
            tables[relation.feed].append(
                {"line_id": change_id, "delivery": step, "raw_line": line}
            )
    tables_dir = write_tables(tmp_path_factory.mktemp("histories"), tables)
    names = ["current", "clamped", "strict_stream", "emission_trace", "tombstones"]
    jobs = [
        partial(QUERIES[f"order_revenue_{name}"], spark, tables_dir) for name in names
    ]
    return {
        name: df.collect() for name, df in zip(names, run_concurrently(spark, jobs))
    }


@pytest.mark.parametrize(("key", "history"), list(enumerate(HISTORIES)))
def test_history_produces_expected_outcome(results, key, history):
    rows = {
        name: [row for row in rows if row.l_orderkey == key]
        for name, rows in results.items()
    }

    def get_revenue(name):
        return rows[name][0].revenue if rows[name] else None

    trace = sorted(rows["emission_trace"], key=lambda row: row.emission_no)
    totals = [row.revenue for row in trace]
    outcome = ExpectedOutcome(
        get_revenue("current"),
        get_revenue("clamped"),
        get_revenue("strict_stream"),
        totals,
    )
    assert outcome == HISTORIES[history]

    expects_tombstone = any(row.n_live > 0 for row in trace) and not rows["current"]
    assert len(rows["tombstones"]) == expects_tombstone
