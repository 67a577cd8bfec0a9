"""Tests that rollups promote unchanged orders when a top-ranked order's revenue decreases."""

from __future__ import annotations

import pytest

from livetally.streaming.rollups import (
    customer_revenue_stream,
    order_revenue_top_ten_stream,
)
from tests.order_book import customer, append_to_logs, line, order

# Each batch's line items as (order key, op, price), and the expected order totals after it.
BATCHES = [
    ([(1, "INSERT", 30), (2, "INSERT", 30), (3, "INSERT", 10)], {1: 30, 2: 30, 3: 10}),
    ([(3, "INSERT", 40), (2, "INSERT", 1)], {3: 50, 2: 31, 1: 30}),
    ([(3, "DELETE", 40)], {2: 31, 1: 30, 3: 10}),
    ([(1, "DELETE", 30), (2, "DELETE", 30), (2, "DELETE", 1), (3, "DELETE", 10)], {}),
]


@pytest.fixture
def arrivals(tmp_path):
    """Lazily append one customer's batches, yielding (tables_dir, expected_totals) after each."""
    append_to_logs(tmp_path, [customer(7), *(order(key, 7) for key in (1, 2, 3))])
    return (
        (
            append_to_logs(
                tmp_path, (line(key, price, op) for key, op, price in line_items)
            ),
            expected_totals,
        )
        for line_items, expected_totals in BATCHES
    )


def test_evicted_order_can_reenter_top_n(spark, arrivals, tmp_path):
    for tables_dir, expected_totals in arrivals:
        ranking_df = order_revenue_top_ten_stream(
            spark, tables_dir, f"{tmp_path}/output", count=2
        )
        top_orders = [
            (row.l_orderkey, row.revenue) for row in sorted(ranking_df.collect())
        ]
        assert top_orders == list(expected_totals.items())[:2]


def test_customer_aggregates_reflect_order_changes(spark, arrivals, tmp_path):
    for tables_dir, expected_totals in arrivals:
        aggregates = customer_revenue_stream(
            spark, tables_dir, f"{tmp_path}/output"
        ).collect()
        revenues = expected_totals.values()
        assert aggregates == (
            [(7, len(revenues), sum(revenues), max(revenues))]
            if expected_totals
            else []
        )
