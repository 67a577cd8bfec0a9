"""Tombstones for groups deleted from the revenue result, with the record that deleted each.

A group's weight is its customer's balance times the group's net weight for that customer. Only the
signs of the two factors matter, so both are reduced to their sign changes. A group exits the result
at one of its own sign changes, or at a customer sign change between two of its own; an as-of lookup
finds the latest of those. This avoids joining customer records to the customer's orders.

The exception is a group that belongs to two customers at the same time, where magnitudes matter as
well as signs. These conflicting orders are replayed record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.model import DEFAULT_VIEW, GROUP_KEYS, TOTAL_TYPE, Book, RevenueView
from livetally.operators.changelog import WEIGHT, get_latest_records, union_all
from livetally.operators.joins import skew_join
from livetally.operators.lookup import KeySet
from livetally.operators.sequences import scan_by
from livetally.operators.timeline import JoinTimeline
from livetally.plans.join_history import read_positioned_changes
from livetally.plans.replay import BY_ARRIVAL
from livetally.plans.revenue import CUSTOMER_JOIN_KEY, ORDER_DETAILS, ORDER_JOIN_KEY
from livetally.storage.scratch import materialize

_POSITION_COLUMNS = BY_ARRIVAL.position


def _find_group_sign_changes(changes: Book) -> DataFrame:
    """Find where a group's net weight for a customer changes sign, from ``was`` to ``side``."""
    orders = KeySet(changes.customers.select("c_custkey")).thin_out(
        changes.orders, "o_custkey"
    )
    version_columns = ["o_custkey", *ORDER_DETAILS]
    timeline = JoinTimeline(
        orders.withColumnsRenamed(ORDER_JOIN_KEY),
        changes.lines,
        "l_orderkey",
        _POSITION_COLUMNS,
        version_columns,
    )
    sign_exprs = (
        f"int(sign({WEIGHT})) AS side",
        f"int(sign({WEIGHT} - {WEIGHT}_change)) AS was",
    )
    return timeline.sign_changes().selectExpr(
        "l_orderkey", *version_columns, *_POSITION_COLUMNS, *sign_exprs
    )


def _find_customer_sign_changes(customers: DataFrame) -> DataFrame:
    """Find records that change a customer balance's sign; ``left_side`` is the previous sign."""
    records = customers.withColumnsRenamed(CUSTOMER_JOIN_KEY).select(
        "o_custkey", *_POSITION_COLUMNS, WEIGHT
    )
    balances = scan_by(
        records, ["o_custkey"], _POSITION_COLUMNS, running={"balance": WEIGHT}
    )
    sign_changes = balances.filter(f"balance IN (0, {WEIGHT})")
    return sign_changes.selectExpr(
        *records.columns, f"int(balance - {WEIGHT}) AS left_side"
    )


def _find_group_exits(sign_changes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find exits caused by group sign changes, plus the last customer-caused exit per interval."""
    group_exits = intervals.filter("was * customer > 0").select(
        *GROUP_KEYS, *_POSITION_COLUMNS
    )
    customer_exits = sign_changes.filter("left_side != 0").selectExpr(
        "o_custkey",
        "left_side AS side",
        "if(left_side > 0, falls, rises) AS exit_no",
        *_POSITION_COLUMNS,
    )
    last_exit_expr = (
        "if(side > 0, nvl(next_falls, all_falls), nvl(next_rises, all_rises))"
    )
    interrupted = intervals.filter(
        f"side != 0 AND {last_exit_expr} > if(side > 0, falls, rises)"
    )
    interrupted = interrupted.selectExpr(
        *GROUP_KEYS, "o_custkey", "side", f"{last_exit_expr} AS exit_no"
    )
    join_keys = {name: name for name in ("o_custkey", "side", "exit_no")}
    return group_exits.unionByName(
        skew_join(customer_exits, interrupted, join_keys).select(group_exits.columns)
    )


def find_deleted_groups(changes: Book) -> DataFrame:
    """Given positioned changes, return groups no longer in the result, each with its last exit."""
    changes = Book.untag(materialize(changes.tagged()))
    # Count how often the customer's balance reaches 0 from above (falls) and from below (rises).
    counters = {"falls": "int(left_side <=> 1)", "rises": "int(left_side <=> -1)"}
    sign_delta = f"nvl({WEIGHT}, 0)"
    sign_changes = scan_by(
        union_all(
            [
                _find_customer_sign_changes(changes.customers),
                _find_group_sign_changes(changes),
            ]
        ),
        ["o_custkey"],
        [*_POSITION_COLUMNS, *ORDER_DETAILS],
        running={"customer": sign_delta, **counters},
        totals={
            "last_sign": sign_delta,
            **{f"all_{name}": expr for name, expr in counters.items()},
        },
    )
    sign_changes = materialize(sign_changes)
    # An interval runs from one of a group's sign changes to the next.
    intervals = scan_by(
        sign_changes.filter("side IS NOT NULL"),
        GROUP_KEYS,
        [*_POSITION_COLUMNS, "o_custkey"],
        running={"n_holders": "abs(side) - abs(was)"},
        following={f"next_{name}": name for name in counters},
    )
    intervals = materialize(intervals)

    live_groups = intervals.filter("next_falls IS NULL AND side * last_sign > 0")
    deleted = get_latest_records(
        _find_group_exits(sign_changes, intervals), GROUP_KEYS, _POSITION_COLUMNS
    ).join(live_groups, list(GROUP_KEYS), "left_anti")
    conflicting_keys = materialize(
        intervals.filter("n_holders > 1").select("l_orderkey").distinct()
    )
    if conflicting_keys.isEmpty():
        return deleted
    filter_orders, filter_line_items = map(
        KeySet(conflicting_keys).exactly, ("o_orderkey", "l_orderkey")
    )
    timeline = BY_ARRIVAL.timeline(
        Book(
            changes.customers,
            filter_orders(changes.orders),
            filter_line_items(changes.lines),
        ),
        amounts=(),
    )
    replayed = get_latest_records(
        timeline.switches(), GROUP_KEYS, _POSITION_COLUMNS
    ).filter(f"{WEIGHT} <= 0")
    return deleted.join(conflicting_keys, "l_orderkey", "left_anti").union(
        replayed.select(deleted.columns)
    )


def order_revenue_tombstones(
    spark: SparkSession, tables_dir: str, view: RevenueView = DEFAULT_VIEW
) -> DataFrame:
    """Return a tombstone for each deleted group, identifying the record that deleted it."""
    return find_deleted_groups(
        read_positioned_changes(spark, tables_dir, view)
    ).selectExpr(
        *GROUP_KEYS,
        BY_ARRIVAL.source,
        "change_id",
        "arrived_at AS ended_at",
        "false AS live",
        f"cast(0 AS {TOTAL_TYPE}) AS revenue",
    )
