"""Unshipped revenue per order, computed by joining customers, orders and line items.

A joined line's weight is the product of the customer, order and line item weights. Since that
product distributes over sums, each relation is aggregated before the join. An order's line items
are reduced to one row map-side, and a frequently changing parent causes no join fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.money import LINE_REVENUE
from livetally.functions.times import timestamp_literal
from livetally.model import (
    CUSTOMER,
    DEFAULT_VIEW,
    GROUP_KEYS,
    LINEITEM,
    ORDER,
    Book,
    Relation,
    RevenueView,
)
from livetally.operators.changelog import WEIGHT, net, with_amount
from livetally.operators.joins import live_join
from livetally.sources.logs import read_book

CUSTOMER_JOIN_KEY = {"c_custkey": "o_custkey"}
ORDER_JOIN_KEY = {"o_orderkey": "l_orderkey"}

# The as-of timestamp for which the recurring audit rebuilds the result.
AUDIT_TIMESTAMP = datetime(2024, 3, 7, 12)

# Order attributes included in the result alongside the order key.
ORDER_DETAILS = ("o_orderdate", "o_shippriority")

# Columns that distinguish line items within an order.
LINE_DETAILS = ("l_extendedprice", "l_discount", "l_shipdate")


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add a ``revenue`` column with the amount each weighted line item adds or retracts."""
    return with_amount(lines, "revenue", LINE_REVENUE)


def with_line_revenue(book: Book) -> Book:
    """Add a ``revenue`` column to the book's line items."""
    return book._replace(lines=with_revenue(book.lines))


def revenue_sort_order() -> list[Column]:
    """Return the shipping-priority report's sort order: highest revenue, then oldest order."""
    return [
        F.desc("revenue"),
        F.asc("o_orderdate"),
        F.asc("l_orderkey"),
        F.asc("o_shippriority"),
    ]


@dataclass(frozen=True)
class Grain:
    """Aggregation grain: the columns a result needs from each relation besides the order key."""

    customer: tuple[str, ...] = ()
    order: tuple[str, ...] = ORDER_DETAILS
    line: tuple[str, ...] = ()

    def identity(self, relation: Relation) -> list[str]:
        """Return the relation's join keys and grain columns."""
        columns = {
            CUSTOMER: ("c_custkey", *self.customer),
            ORDER: ("o_orderkey", "o_custkey", *self.order),
            LINEITEM: ("l_orderkey", *self.line),
        }
        return list(dict.fromkeys(columns[relation]))

    def net(self, changes: DataFrame, relation: Relation) -> DataFrame:
        """Aggregate a relation's changes to this grain, including ``revenue`` for line items."""
        if relation is LINEITEM:
            return net(with_revenue(changes), self.identity(relation), ["revenue"])
        return net(changes, self.identity(relation))

    def join(self, book: Book) -> DataFrame:
        """Join the relations and sum ``weight`` and ``revenue`` by order key and grain columns."""
        orders = live_join(
            self.net(book.customers, CUSTOMER), book.orders, CUSTOMER_JOIN_KEY
        )
        orders = net(orders, ["o_orderkey", *self.customer, *self.order])
        lines = self.net(book.lines, LINEITEM)
        return live_join(
            orders, lines, ORDER_JOIN_KEY, ["revenue"], split_hot_keys=bool(self.line)
        )


PER_ORDER = Grain()


def order_totals(book: Book, view: RevenueView = DEFAULT_VIEW) -> DataFrame:
    """Return ``revenue`` and ``n_live`` per group, even if invalid history makes ``n_live < 1``."""
    joined = PER_ORDER.join(book.map(view.select))
    return joined.selectExpr(*GROUP_KEYS, "revenue", f"{WEIGHT} AS n_live")


def order_revenue(book: Book, view: RevenueView = DEFAULT_VIEW) -> DataFrame:
    """Return the totals for groups that have live line items, regardless of their revenue."""
    return order_totals(book, view).filter("n_live > 0")


def order_revenue_current(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Compute each order's unshipped revenue after all inserts and deletes in the logs."""
    return order_revenue(read_book(spark, tables_dir), view)


def order_revenue_as_of(
    spark: SparkSession,
    tables_dir: str,
    moment: datetime | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Rebuild the result from records that arrived by ``moment``, or all records if it is None."""
    arrival_filter = (
        "true" if moment is None else f"arrived_at <= {timestamp_literal(moment)}"
    )
    return order_revenue(read_book(spark, tables_dir, only=arrival_filter), view)


def order_revenue_at_audit(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Rebuild the result as of the audit timestamp, noon on 7 March 2024."""
    return order_revenue_as_of(spark, tables_dir, AUDIT_TIMESTAMP, view)
