"""Comparisons of two revenue results, computed from the same records in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.money import LINE_REVENUE
from livetally.functions.times import timestamp_literal
from livetally.model import (
    DEFAULT_VIEW,
    GROUP_KEYS,
    LINEITEM,
    Book,
    Relation,
    RevenueView,
)
from livetally.operators.changelog import WEIGHT, net, sum_by
from livetally.operators.joins import skew_join
from livetally.plans.revenue import (
    CUSTOMER_JOIN_KEY,
    ORDER_DETAILS,
    Grain,
    with_line_revenue,
)
from livetally.sources.logs import read_book

# The merge action that turns the "old" result into the "new" one, for each row of their diff.
MERGE_ACTION_EXPR = """CASE WHEN old_n_live IS NULL THEN 'insert'
                 WHEN new_n_live IS NULL THEN 'delete'
                 ELSE 'update' END AS action"""


class Scenario(NamedTuple):
    """One side of a comparison: a SQL filter per relation, plus weight and revenue expressions."""

    name: str
    condition: Callable[[Relation], str] = lambda relation: "true"
    weight: str = WEIGHT
    revenue: str = "revenue"

    def measures(self, relation: Relation) -> list[str]:
        """Return SQL for a row's ``<name>_<relation>`` weight and a line item's ``<name>_amount``."""
        predicate = self.condition(relation)
        columns = [f"if({predicate}, {self.weight}, 0) AS {self.name}_{relation.name}"]
        if relation is LINEITEM:
            columns.append(f"if({predicate}, {self.revenue}, 0) AS {self.name}_amount")
        return columns

    def total(self, measure: str) -> str:
        """Return SQL for a group's total of a line item ``measure``; null if it has no live lines."""
        order_weight = f"{self.name}_order"
        return f"if({order_weight} * {self.name}_lineitem > 0, {order_weight} * {self.name}_{measure}, NULL)"


def compare_results(
    book: Book,
    left: Scenario,
    right: Scenario,
    order_columns: Sequence[str] = ORDER_DETAILS,
) -> DataFrame:
    """Return the groups that differ between two scenarios, given a book from ``with_line_revenue``.

    Rows are grouped by order key and ``order_columns``. Each scenario produces ``<name>_revenue``
    and ``<name>_n_live``, which are null if the group is missing from that scenario.
    """
    grain = Grain(order=tuple(order_columns))
    scenarios = (left, right)

    def select_measures(df: DataFrame, relation: Relation) -> DataFrame:
        filtered_df = df.filter(
            f"({left.condition(relation)}) OR ({right.condition(relation)})"
        )
        return filtered_df.selectExpr(
            *grain.identity(relation),
            *left.measures(relation),
            *right.measures(relation),
        )

    customers, orders, lines = book.map(select_measures)
    customers = sum_by(customers, ["c_custkey"], customers.columns[1:])
    lines = sum_by(lines, ["l_orderkey"], lines.columns[1:])
    live_weights = [
        f"sum({s.name}_order * {s.name}_customer) AS {s.name}_order" for s in scenarios
    ]
    orders = (
        skew_join(customers, orders, CUSTOMER_JOIN_KEY)
        .groupBy(F.expr("o_orderkey AS l_orderkey"), *order_columns)
        .agg(*map(F.expr, live_weights))
    )
    comparison_df = orders.join(lines, "l_orderkey").selectExpr(
        "l_orderkey",
        *order_columns,
        *(f"{s.total('amount')} AS {s.name}_revenue" for s in scenarios),
        *(f"{s.total('lineitem')} AS {s.name}_n_live" for s in scenarios),
    )
    return comparison_df.filter(totals_differ(left.name, right.name))


def totals_differ(left: str, right: str) -> str:
    """Return a null-safe SQL predicate that the totals under two column prefixes differ."""
    return (
        f"NOT ({left}_revenue <=> {right}_revenue AND {left}_n_live <=> {right}_n_live)"
    )


def order_revenue_cutoff_move(
    spark: SparkSession,
    tables_dir: str,
    view: RevenueView = DEFAULT_VIEW,
    days: int = 7,
) -> DataFrame:
    """Return the inserts, updates and deletes that advance the result's cutoff by ``days``."""
    shifted_view = replace(view, cutoff=view.cutoff + timedelta(days=days))
    book = with_line_revenue(read_book(spark, tables_dir))
    changes = compare_results(
        book, Scenario("old", view.condition), Scenario("new", shifted_view.condition)
    )
    return changes.selectExpr(
        *GROUP_KEYS, MERGE_ACTION_EXPR, *changes.columns[len(GROUP_KEYS) :]
    )


def late_change_restatement(
    spark: SparkSession,
    tables_dir: str,
    moment: datetime = datetime(2024, 3, 8),
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Restate a report closed at ``moment`` to include late-arriving changes made before then."""
    close_ts = timestamp_literal(moment)
    book = read_book(
        spark,
        tables_dir,
        extra=[f"arrived_at < {close_ts} AS in_time"],
        only=f"arrived_at < {close_ts} OR changed_at < {close_ts}",
    )
    return compare_results(
        with_line_revenue(book.map(view.select)),
        Scenario("reported", lambda relation: "in_time"),
        Scenario("restated"),
    )


def order_revenue_reconcile(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Reconcile the maintained totals against a recomputation from deduplicated live rows."""
    book = read_book(spark, tables_dir).map(view.select)
    net_book = book.map(lambda changes, relation: net(changes, relation.core))
    return compare_results(
        with_line_revenue(net_book),
        Scenario("maintained"),
        Scenario(
            "recomputed",
            lambda relation: f"{WEIGHT} > 0",
            weight="1",
            revenue=LINE_REVENUE,
        ),
    )
