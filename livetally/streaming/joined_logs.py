"""Incremental order and line item joins, appended as signed rows for downstream streams."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from livetally.functions.money import LINE_REVENUE
from livetally.model import (
    CUSTOMER,
    DEFAULT_VIEW,
    GROUP_KEYS,
    LINEITEM,
    ORDER,
    TOTAL_TYPE,
    Book,
    RevenueView,
)
from livetally.operators.changelog import WEIGHT, net
from livetally.operators.incremental import join_changes
from livetally.plans.revenue import (
    CUSTOMER_JOIN_KEY,
    LINE_DETAILS,
    ORDER_DETAILS,
    ORDER_JOIN_KEY,
)
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.streaming.log_streams import apply_changes, stream_records

_ORDERS_SCHEMA = f"{ORDER.schema(ORDER.core)}, {WEIGHT} bigint"
_LINE_ITEMS_SCHEMA = (
    f"l_orderkey bigint, {ORDER.schema(ORDER_DETAILS)}, {LINEITEM.schema(LINE_DETAILS)}, "
    f"line_revenue {TOTAL_TYPE}, {WEIGHT} bigint"
)


def _compute_live_order_changes(changes: Book, batch: Batch) -> DataFrame:
    customers = net(changes.customers, ["c_custkey"])
    orders = net(changes.orders, ORDER.core)
    return join_changes(customers, orders, CUSTOMER_JOIN_KEY, batch, "order_join")


def live_orders_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Append the signed orders of live customers to ``live_orders``, and return their net rows."""
    job_dir = JobDirectory(spark, output_dir, "live-orders", **asdict(view))
    table = job_dir.append_table("live_orders", _ORDERS_SCHEMA)

    def append_batch(changes: Book, batch: Batch) -> None:
        table.append(_compute_live_order_changes(changes, batch), batch.number)

    apply_changes(
        job_dir,
        stream_records(job_dir, tables_dir, view, [CUSTOMER, ORDER]),
        append_batch,
    )
    return net(table.read(), ORDER.core).withColumnRenamed(WEIGHT, "net")


def live_order_lines_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Append the signed, joined line items to ``live_lines``, and return their net rows."""
    job_dir = JobDirectory(spark, output_dir, "live-order-lines", **asdict(view))
    table = job_dir.append_table("live_lines", _LINE_ITEMS_SCHEMA)
    revenue_expr = f"{LINE_REVENUE} AS line_revenue"

    def append_batch(changes: Book, batch: Batch) -> None:
        orders = net(
            _compute_live_order_changes(changes, batch), ["o_orderkey", *ORDER_DETAILS]
        )
        lines = net(changes.lines, LINEITEM.core)
        joined = join_changes(orders, lines, ORDER_JOIN_KEY, batch, "line_join")
        table.append(joined.selectExpr("*", revenue_expr), batch.number)

    apply_changes(job_dir, stream_records(job_dir, tables_dir, view), append_batch)
    key_columns = [*GROUP_KEYS, *LINE_DETAILS]
    return net(table.read(), key_columns).selectExpr(
        *key_columns, f"{WEIGHT} AS net", revenue_expr
    )
