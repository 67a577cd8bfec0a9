"""Live rows and their revenue after all changes have been applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.functions.money import LINE_REVENUE
from livetally.model import DEFAULT_VIEW, GROUP_KEYS, LINEITEM, ORDER, Book, RevenueView
from livetally.operators.changelog import (
    WEIGHT,
    get_distinct_live_rows,
    get_live_rows,
    retractable_sum,
)
from livetally.operators.joins import skew_join, live_semi_join
from livetally.operators.lookup import KeySet
from livetally.plans.revenue import (
    CUSTOMER_JOIN_KEY,
    LINE_DETAILS,
    ORDER_DETAILS,
    ORDER_JOIN_KEY,
    with_revenue,
)
from livetally.sources.logs import read_book
from livetally.storage.scratch import materialize


def _live_orders(book: Book) -> DataFrame:
    return get_live_rows(
        live_semi_join(book.customers, book.orders, CUSTOMER_JOIN_KEY), ORDER.core
    )


def live_orders(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Return the view's live orders of live customers, with their multiplicity as ``copies``."""
    book = read_book(spark, tables_dir).map(view.select)
    return _live_orders(book).withColumnRenamed(WEIGHT, "copies")


def live_order_lines(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Return the live line items that make up the result, with order attributes and revenue."""
    book = read_book(spark, tables_dir).map(view.select)
    orders = materialize(_live_orders(book).drop(WEIGHT))
    lines = KeySet(orders.select("o_orderkey")).thin_out(book.lines, "l_orderkey")
    return skew_join(
        orders, get_live_rows(lines, LINEITEM.core), ORDER_JOIN_KEY
    ).selectExpr(
        "l_orderkey",
        "o_custkey",
        *ORDER_DETAILS,
        *LINE_DETAILS,
        f"{WEIGHT} AS copies",
        f"{LINE_REVENUE} AS line_revenue",
    )


def order_revenue_clamped(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Compute revenue from deduplicated live rows, for logs with inconsistent histories."""
    book = read_book(spark, tables_dir).map(view.select)
    groups = (
        _live_orders(book)
        .selectExpr("o_orderkey AS l_orderkey", *ORDER_DETAILS)
        .distinct()
    )
    lines = with_revenue(get_distinct_live_rows(book.lines, LINEITEM.core))
    totals = retractable_sum(lines, ["l_orderkey"], ["revenue"])
    return groups.join(totals, "l_orderkey").selectExpr(
        *GROUP_KEYS, "revenue", "n_live"
    )
