"""Compaction and history queries over individual change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.money import LINE_REVENUE
from livetally.model import LINEITEM, ORDER, Relation
from livetally.operators.changelog import WEIGHT, with_amount
from livetally.operators.sequences import Sequences
from livetally.plans.revenue import LINE_DETAILS
from livetally.sources.logs import ARRIVAL_ORDER, read_changes
from livetally.storage.published import publish_table


def compact_changes(changes: DataFrame, relation: Relation) -> DataFrame:
    """Return each distinct row with a nonzero ``net`` weight, along with its latest change ID."""
    compacted = changes.groupBy(*relation.core).agg(
        F.expr(f"sum({WEIGHT}) AS net"), F.expr("max(change_id) AS last_change_id")
    )
    return compacted.filter("net != 0")


def lineitem_log_compact(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the compacted line item log, which yields the same joins and sums as the full log."""
    changes = read_changes(spark, tables_dir, LINEITEM)
    return publish_table(compact_changes(changes, LINEITEM), output_dir)


def line_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return an audit trail of each order's revenue and line count after every line item change."""
    changes = read_changes(spark, tables_dir, LINEITEM, ["arrived_at"])
    deltas = with_amount(changes, "delta", LINE_REVENUE).drop(*LINE_DETAILS)
    totals = Sequences.of(changes, ["l_orderkey"], ARRIVAL_ORDER).scan(
        deltas, running={"revenue": "delta", "n_live": WEIGHT}
    )
    return totals.selectExpr("change_id", "l_orderkey", "delta", "revenue", "n_live")


def order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each order delete with the insert that directly follows it for that key in source order.

    The update's ``kind`` is ``moved`` if the customer changed, ``regrouped`` if the date or
    priority changed, and ``same`` otherwise.
    """
    changes = read_changes(spark, tables_dir, ORDER)
    paired = Sequences.of(changes, ["o_orderkey"], ["change_id"]).scan(
        changes,
        following={
            "next": f"struct(change_id, o_custkey, o_orderdate, o_shippriority, {WEIGHT})"
        },
    )
    return paired.filter(f"{WEIGHT} < 0 AND next.{WEIGHT} > 0").selectExpr(
        "change_id AS delete_id",
        "next.change_id AS insert_id",
        "o_orderkey",
        "o_custkey AS old_custkey",
        "next.o_custkey AS new_custkey",
        "o_orderdate AS old_orderdate",
        "next.o_orderdate AS new_orderdate",
        "o_shippriority AS old_shippriority",
        "next.o_shippriority AS new_shippriority",
        """CASE WHEN o_custkey != next.o_custkey THEN 'moved'
                WHEN o_orderdate != next.o_orderdate
                  OR o_shippriority != next.o_shippriority THEN 'regrouped'
                ELSE 'same' END AS kind""",
    )


def order_live_periods(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a history table with the validity intervals of each order version."""
    changes = read_changes(spark, tables_dir, ORDER, ["arrived_at"])
    versions = Sequences.of(changes, ORDER.core, ARRIVAL_ORDER)
    balances = versions.scan(changes, running={"balance": WEIGHT})
    # Transitions between balances 0 and 1 alternate, so the next one closes an open interval.
    transitions = balances.filter(f"balance = if({WEIGHT} > 0, 1, 0)")
    paired = versions.scan(
        transitions, following={"closed_by": "change_id", "valid_to": "arrived_at"}
    )
    periods = paired.filter(f"{WEIGHT} > 0").selectExpr(
        *ORDER.core,
        "change_id AS opened_by",
        "arrived_at AS valid_from",
        "closed_by",
        "valid_to",
    )
    return publish_table(periods, output_dir)
