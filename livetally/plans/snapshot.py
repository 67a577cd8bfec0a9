"""Revenue computed from static tables, for the initial load before any change log exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.functions.money import EXACT_LINE_REVENUE
from livetally.model import DEFAULT_VIEW, GROUP_KEYS, TOTAL_TYPE, RevenueView
from livetally.operators.changelog import retractable_sum, with_amount
from livetally.operators.joins import live_join
from livetally.operators.ranking import top_n
from livetally.plans.revenue import (
    CUSTOMER_JOIN_KEY,
    ORDER_JOIN_KEY,
    revenue_sort_order,
    with_revenue,
)
from livetally.sources.plain import read_static_tables
from livetally.storage.published import publish_table
from livetally.storage.scratch import materialize


def _join_line_items(
    spark: SparkSession, tables_dir: str, view: RevenueView
) -> DataFrame:
    customers, orders, line_items = read_static_tables(spark, tables_dir).map(
        view.select
    )
    # The line item join is selective, so materialize orders for size stats and join before aggregating.
    open_orders = materialize(
        live_join(customers, orders, CUSTOMER_JOIN_KEY).drop("c_mktsegment")
    )
    return with_revenue(live_join(open_orders, line_items, ORDER_JOIN_KEY))


def _totals(spark: SparkSession, tables_dir: str, view: RevenueView) -> DataFrame:
    return retractable_sum(
        _join_line_items(spark, tables_dir, view), GROUP_KEYS, ["revenue"]
    )


def order_revenue_snapshot(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Publish the unshipped revenue and unshipped line item count for each order."""
    return publish_table(_totals(spark, tables_dir, view), output_dir)


def order_revenue_top_ten(
    spark: SparkSession,
    tables_dir: str,
    view: RevenueView = DEFAULT_VIEW,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` orders by unshipped revenue, to prioritize for shipping."""
    return top_n(
        _totals(spark, tables_dir, view).drop("n_live"), revenue_sort_order(), count
    )


def rounding_drift(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Return orders whose revenue differs when rounded per line item versus once on the total."""
    line_items = with_amount(
        _join_line_items(spark, tables_dir, view), "exact", EXACT_LINE_REVENUE
    )
    totals = retractable_sum(
        line_items, ["l_orderkey"], ["revenue", "exact"]
    ).selectExpr(
        "l_orderkey",
        "n_live AS n_lines",
        "revenue",
        f"cast(exact AS {TOTAL_TYPE}) AS revenue_rounded_once",
    )
    return totals.selectExpr("*", "revenue - revenue_rounded_once AS drift").filter(
        "drift != 0"
    )
