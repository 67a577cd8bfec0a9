"""Order totals after every change, using liveness semantics.

A customer is live while its inserts outnumber its deletes. Orders and line items have set
semantics: a row is in state while its latest record is an insert, and ``since`` is that record's
position. An order key's line items count toward the result while the key has a live order. The
date and priority come from the most recently inserted live order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.model import LINEITEM, ORDER, TOTAL_TYPE, Book, Relation
from livetally.operators.changelog import WEIGHT, union_all
from livetally.operators.joins import skew_join, span_max
from livetally.operators.lookup import KeySet
from livetally.operators.sequences import scan_by
from livetally.operators.timeline import JoinTimeline
from livetally.plans.replay import BY_DELIVERY
from livetally.plans.revenue import CUSTOMER_JOIN_KEY, ORDER_DETAILS, ORDER_JOIN_KEY
from livetally.sources.feeds import FEED_ORDER
from livetally.storage.scratch import materialize

POSITION_COLUMNS = BY_DELIVERY.position

_CURRENT_POSITION = f"struct({', '.join(FEED_ORDER)})"
_NEXT_HELD_SINCE = f"if(deletes, NULL, {_CURRENT_POSITION})"


def with_held_since(
    records: DataFrame, initial_state: DataFrame, relation: Relation
) -> DataFrame:
    """Add ``held_since`` to positioned records: the row's prior ``since``, or null if not in state.

    ``initial_state`` contains the rows in state before the first record, with their ``since``.
    """
    combined = union_all(
        [
            records,
            initial_state.selectExpr(*relation.core, "since.*", "false AS deletes"),
        ]
    )
    scanned = scan_by(
        combined, relation.core, FEED_ORDER, preceding={"held_since": _NEXT_HELD_SINCE}
    )
    return scanned.filter("relation_rank IS NOT NULL")


def empty_members(records: DataFrame, relation: Relation) -> DataFrame:
    """Return an empty state for a relation, deriving the type of ``since`` from ``records``."""
    return records.selectExpr(
        *relation.core, f"{_CURRENT_POSITION} AS since", f"1L AS {WEIGHT}"
    ).limit(0)


def member_changes(records: DataFrame, relation: Relation) -> DataFrame:
    """Convert records to weighted set membership changes, treating inserts as upserts."""
    retraction = f"struct(held_since AS since, -1L AS {WEIGHT})"
    insertion = f"struct({_NEXT_HELD_SINCE} AS since, 1L AS {WEIGHT})"
    changes = records.selectExpr(
        *POSITION_COLUMNS, *relation.core, f"inline(array({retraction}, {insertion}))"
    )
    return changes.filter("since IS NOT NULL")


def get_state_deltas(records: Book) -> Book:
    """Compute deltas to customer balances and row state from the output of ``with_held_since``."""
    line_delta_expr = (
        f"bigint(NOT deletes) - bigint(held_since IS NOT NULL) AS {WEIGHT}"
    )
    return Book(
        records.customers.selectExpr(
            *POSITION_COLUMNS, "c_custkey", f"if(deletes, -1L, 1L) AS {WEIGHT}"
        ),
        member_changes(records.orders, ORDER),
        records.lines.selectExpr(
            *POSITION_COLUMNS, *LINEITEM.core, line_delta_expr
        ).filter(f"{WEIGHT} != 0"),
    )


def _live_order_changes(deltas: Book) -> DataFrame:
    """Return the weighted changes to the set of live orders caused by each state delta."""
    customers = deltas.customers.withColumnsRenamed(CUSTOMER_JOIN_KEY)
    transitions = scan_by(
        customers, ["o_custkey"], POSITION_COLUMNS, running={"balance": WEIGHT}
    ).selectExpr(
        "o_custkey",
        *POSITION_COLUMNS,
        f"{_CURRENT_POSITION} AS turn",
        f"bigint(balance > 0) - bigint(balance > {WEIGHT}) AS {WEIGHT}",
    )
    timeline = JoinTimeline(
        transitions.filter(f"{WEIGHT} != 0"),
        deltas.orders.selectExpr("*", "since AS turn"),
        "o_custkey",
        [*POSITION_COLUMNS, "turn"],
        child_columns=["o_orderkey", *ORDER_DETAILS, "since"],
    )
    return materialize(
        timeline.joined_changes().withColumnsRenamed(ORDER_JOIN_KEY).drop("turn")
    )


def _get_latest_live_orders(history: DataFrame) -> DataFrame:
    """Return the most recently inserted live order per order key and ``epoch``, as ``shown``."""
    changes = history.filter("since IS NOT NULL")
    with_end_epoch = scan_by(
        changes, ["l_orderkey", "since"], ["epoch"], following={"until": "epoch"}
    )
    intervals = with_end_epoch.filter(f"{WEIGHT} > 0").selectExpr(
        "l_orderkey",
        "epoch AS first",
        "nvl(until - 1, last_epoch) AS last",
        f"struct(since, {', '.join(ORDER_DETAILS)}) AS shown",
    )
    epochs = history.filter("opened IS NOT NULL AND n_orders > 0")
    return span_max(
        intervals, epochs, ["l_orderkey"], "first", "last", "epoch", "shown"
    )


def liveness_updates(deltas: Book) -> DataFrame:
    """Return an order key's totals after each record that changes ``n_live`` or is a ``duplicate``.

    A duplicate reinserts a live order, or raises the key's live order count to two or more.
    ``deltas`` is the output of ``get_state_deltas`` with line revenue added; rows without a
    position represent the initial state. If a key has no live order, its totals are 0 and it keeps
    its previous date and priority.
    """
    order_changes = _live_order_changes(deltas)
    order_deltas = order_changes.groupBy("l_orderkey", *POSITION_COLUMNS).agg(
        F.expr(f"sum({WEIGHT}) AS order_step"), F.expr(f"max({WEIGHT}) > 0 AS opened")
    )
    lines = KeySet(order_changes.select("l_orderkey")).thin_out(
        deltas.lines, "l_orderkey"
    )
    line_deltas = lines.selectExpr(
        "l_orderkey", *POSITION_COLUMNS, f"{WEIGHT} AS line_step", "revenue"
    )
    # Each change to a key's live orders starts an epoch. Union the changes in to assign their epoch.
    epoch_increment = "int(opened IS NOT NULL)"
    sum_columns = {"n_orders": "order_step", "n_lines": "line_step", "total": "revenue"}
    history = scan_by(
        union_all([order_deltas, line_deltas, order_changes]),
        ["l_orderkey"],
        [*POSITION_COLUMNS, "since"],
        running={
            "epoch": epoch_increment,
            **{name: f"nvl({column}, 0)" for name, column in sum_columns.items()},
        },
        totals={"last_epoch": epoch_increment},
    )
    history = materialize(history.filter("last_epoch > 0"))

    was_live = "n_orders > nvl(order_step, 0)"
    updates = history.filter("since IS NULL AND relation_rank IS NOT NULL").selectExpr(
        *POSITION_COLUMNS,
        "l_orderkey",
        "epoch - int(n_orders = 0) AS epoch",
        f"cast(if(n_orders > 0, total, 0) AS {TOTAL_TYPE}) AS revenue",
        "if(n_orders > 0, n_lines, 0) AS n_live",
        "opened IS TRUE AND (order_step = 0 OR n_orders > 1) AS duplicate",
        f"cast(if({was_live}, total - nvl(revenue, 0), 0) AS {TOTAL_TYPE}) AS old_revenue",
        f"if({was_live}, n_lines - nvl(line_step, 0), 0) AS old_n_live",
    )
    updates = updates.filter("duplicate OR n_live != old_n_live")
    join_keys = {"l_orderkey": "l_orderkey", "epoch": "epoch"}
    enriched = skew_join(_get_latest_live_orders(history), updates, join_keys)
    return enriched.select("*", "shown.*").drop("epoch", "shown", "since")
