"""Incremental effect of each change record on the joins and the result, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.money import LINE_REVENUE
from livetally.model import (
    CUSTOMER,
    DEFAULT_VIEW,
    GROUP_KEYS,
    LINEITEM,
    ORDER,
    Book,
    RevenueView,
)
from livetally.operators.changelog import WEIGHT, union_all
from livetally.plans.replay import BY_ARRIVAL, positioned
from livetally.plans.revenue import LINE_DETAILS, with_line_revenue
from livetally.sources.logs import read_book


def read_positioned_changes(
    spark: SparkSession, tables_dir: str, view: RevenueView
) -> Book:
    """Read the changes that match the view and add their arrival-order position columns."""
    return read_book(spark, tables_dir, ["arrived_at"]).map(view.select).map(positioned)


def live_order_changes(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Derive the change log of orders that belong to live customers.

    A customer insert emits that customer's existing orders and a delete retracts them. Order
    changes are emitted only while the customer is live.
    """
    book = read_positioned_changes(spark, tables_dir, view)
    changes = BY_ARRIVAL.order_changes(book.customers, book.orders)
    return changes.selectExpr(BY_ARRIVAL.source, "change_id", *ORDER.core, WEIGHT)


def live_line_changes(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Derive the change log of joined line items, each with the record that caused the change."""
    book = read_positioned_changes(spark, tables_dir, view)
    changes = BY_ARRIVAL.timeline(book, LINE_DETAILS, amounts=()).joined_changes()
    return changes.selectExpr(
        BY_ARRIVAL.source,
        "change_id",
        *GROUP_KEYS,
        *LINE_DETAILS,
        WEIGHT,
        f"{LINE_REVENUE} AS line_revenue",
    )


def parent_delete_impact(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Report the orders, line items and revenue retracted by each customer or order delete."""
    book = with_line_revenue(read_positioned_changes(spark, tables_dir, view))
    effects = BY_ARRIVAL.effects(book.customers, BY_ARRIVAL.order_steps(book))
    retractions = effects.filter(
        f"deletes AND relation_rank != {LINEITEM.rank}"
    ).selectExpr(
        "relation_rank",
        "change_id",
        WEIGHT,
        "revenue",
        f"if(relation_rank = {CUSTOMER.rank}, -n_orders, int({WEIGHT} != 0)) AS n_orders",
    )
    # An order delete with no matching line items has no effect, but still gets an output row.
    order_deletes = book.orders.filter("deletes").selectExpr(
        "relation_rank", "change_id"
    )
    impact = union_all([retractions, order_deletes]).groupBy(
        F.expr(BY_ARRIVAL.source), "change_id"
    )
    return impact.agg(
        F.expr("nvl(sum(n_orders), 0) AS n_orders"),
        F.expr(f"nvl(-sum({WEIGHT}), 0) AS n_lines"),
        F.expr("nvl(-sum(revenue), 0) AS revenue_withdrawn"),
    )
