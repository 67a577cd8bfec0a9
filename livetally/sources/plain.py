"""Static ``customer``, ``orders`` and ``lineitem`` tables, read as an insert-only change log."""

from __future__ import annotations

from pyspark.sql import SparkSession

from livetally.functions.money import is_valid_amount, to_cents
from livetally.model import Book
from livetally.operators.changelog import WEIGHT
from livetally.sources.files import read_table

_CUSTOMER_SCHEMA = "c_custkey bigint, c_mktsegment string"
_ORDERS_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"
_LINEITEM_SCHEMA = "l_orderkey bigint, l_extendedprice double, l_discount double, l_shipdate timestamp_ntz"


def read_static_tables(spark: SparkSession, tables_dir: str) -> Book:
    """Read rows as inserts, converting timestamps to dates and floating-point amounts to cents.

    The tables have no shipping priority, so it is 0. Line items with invalid amounts are dropped.
    """
    weight_expr = f"1 AS {WEIGHT}"
    customers = read_table(spark, tables_dir, "customer", _CUSTOMER_SCHEMA)
    orders = read_table(spark, tables_dir, "orders", _ORDERS_SCHEMA)
    line_items = read_table(spark, tables_dir, "lineitem", _LINEITEM_SCHEMA)
    return Book(
        customers.selectExpr("*", weight_expr),
        orders.selectExpr(
            "o_orderkey",
            "o_custkey",
            "date(o_orderdate) AS o_orderdate",
            "0 AS o_shippriority",
            weight_expr,
        ),
        line_items.filter(
            f"{is_valid_amount('l_extendedprice')} AND {is_valid_amount('l_discount')}"
        ).selectExpr(
            "l_orderkey",
            f"{to_cents('l_extendedprice')} AS l_extendedprice",
            f"{to_cents('l_discount')} AS l_discount",
            "date(l_shipdate) AS l_shipdate",
            weight_expr,
        ),
    )
