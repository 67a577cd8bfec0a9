"""Unshipped revenue reports by nation, view, cutoff date and shipping priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.model import CUSTOMER, DEFAULT_VIEW, GROUP_KEYS, Book, RevenueView
from livetally.operators.changelog import WEIGHT, retractable_sum, sum_by
from livetally.operators.joins import skew_join, span_join
from livetally.operators.sketches import approx_quantiles
from livetally.plans.revenue import Grain, order_revenue
from livetally.sources.files import read_table
from livetally.sources.logs import read_book, read_changes
from livetally.storage.published import publish_table
from livetally.storage.scratch import materialize

_NATION_SCHEMA = "n_nationkey int, n_name string, n_regionkey int"
_REGION_SCHEMA = "r_regionkey int, r_name string"
_VIEWS_SCHEMA = "view_id bigint, segment string, cutoff date"


def nation_revenue(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Report unshipped revenue per customer nation and order month, with the nation's region."""
    book = read_book(spark, tables_dir)._replace(
        customers=read_changes(spark, tables_dir, CUSTOMER, ["c_nationkey"])
    )
    joined = Grain(customer=("c_nationkey",), order=("o_orderdate",)).join(
        book.map(view.select)
    )
    by_month = joined.selectExpr(
        "c_nationkey AS n_nationkey",
        "trunc(o_orderdate, 'MM') AS order_month",
        "revenue",
        WEIGHT,
    )
    totals = retractable_sum(by_month, ["n_nationkey", "order_month"], ["revenue"])
    nations = read_table(spark, tables_dir, "nation", _NATION_SCHEMA).join(
        read_table(spark, tables_dir, "region", _REGION_SCHEMA),
        F.expr("n_regionkey = r_regionkey"),
        "left",
    )
    enriched = totals.filter("n_live > 0").join(nations, "n_nationkey")
    return enriched.selectExpr(
        "n_nationkey", "n_name", "r_name", "order_month", "revenue", "n_live"
    )


def order_revenue_all_views(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the result of every view in ``revenue_views``, partitioned by ``view_id``.

    The logs are joined only once, over a date range that covers all views.
    """
    views = read_table(spark, tables_dir, "revenue_views", _VIEWS_SCHEMA)
    customers, orders, lines = read_book(spark, tables_dir)
    prefiltered_book = Book(
        customers.join(views, F.expr("c_mktsegment = segment"), "left_semi"),
        orders.filter(F.col("o_orderdate") < views.selectExpr("max(cutoff)").scalar()),
        lines.filter(F.col("l_shipdate") > views.selectExpr("min(cutoff)").scalar()),
    )
    joined = Grain(customer=("c_mktsegment",), line=("l_shipdate",)).join(
        prefiltered_book
    )
    view_condition = F.expr(
        "c_mktsegment = segment AND o_orderdate < cutoff AND l_shipdate > cutoff"
    )
    totals = retractable_sum(
        joined.join(views, view_condition), ["view_id", *GROUP_KEYS], ["revenue"]
    )
    return publish_table(
        totals.filter("n_live > 0"), output_dir, partition_by=["view_id"]
    )


def backlog_by_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each segment's ordered but unshipped revenue, using every order date as a cutoff.

    A line item enters the backlog the day after its order date and leaves on its ship date. A
    cumulative sum of those deltas by date covers all cutoffs at once.
    """
    book = read_book(spark, tables_dir)
    grain = Grain(
        customer=("c_mktsegment",), order=("o_orderdate",), line=("l_shipdate",)
    )
    backlog_lines = grain.join(book).filter("l_shipdate > o_orderdate")
    deltas = backlog_lines.selectExpr(
        "c_mktsegment",
        f"""stack(2, unix_date(o_orderdate) + 1, revenue, {WEIGHT},
                     unix_date(l_shipdate), -revenue, -{WEIGHT}) AS (day, revenue, {WEIGHT})""",
    )
    # The window input is pre-aggregated to one row per segment and calendar day.
    window_spec = "PARTITION BY c_mktsegment ORDER BY day"
    running_totals = sum_by(
        deltas, ["c_mktsegment", "day"], ["revenue", WEIGHT]
    ).selectExpr(
        "c_mktsegment",
        "day AS first_day",
        f"lead(day) OVER ({window_spec}) - 1 AS last_day",
        f"sum(revenue) OVER ({window_spec}) AS revenue",
        f"sum({WEIGHT}) OVER ({window_spec}) AS n_live",
    )
    cutoffs = book.orders.selectExpr(
        "o_orderdate AS cutoff", "unix_date(o_orderdate) AS day"
    )
    backlog = span_join(
        running_totals.filter("n_live > 0"),
        cutoffs.distinct(),
        [],
        "first_day",
        "last_day",
        "day",
    )
    return backlog.selectExpr("c_mktsegment", "cutoff", "revenue", "n_live")


def order_revenue_quantiles(
    spark: SparkSession,
    tables_dir: str,
    view: RevenueView = DEFAULT_VIEW,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order revenue quantiles for each shipping priority."""
    result = order_revenue(read_book(spark, tables_dir), view)
    totals = materialize(
        result.selectExpr("o_shippriority", "revenue", "double(revenue) AS rough")
    )
    quantiles = approx_quantiles(
        totals, ["o_shippriority"], "rough", percents, kind="double"
    )
    # The sketch's doubles can rank totals but lose cents on large ones; join back for exact values.
    with_exact_revenue = skew_join(
        quantiles, totals, {"o_shippriority": "o_shippriority", "quantile": "rough"}
    )
    by_quantile = with_exact_revenue.groupBy(
        "o_shippriority", "pct", F.col("n_rows").alias("n_groups")
    )
    return by_quantile.agg(F.min("revenue").alias("revenue_at"))
