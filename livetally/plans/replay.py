"""Record-by-record replay of the customer-to-order and order-to-line-item joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from livetally.model import RELATIONS, Book, Relation
from livetally.operators.changelog import WEIGHT
from livetally.operators.joins import skew_join
from livetally.operators.lookup import KeySet
from livetally.operators.timeline import JoinTimeline
from livetally.plans.revenue import (
    CUSTOMER_JOIN_KEY,
    ORDER_DETAILS,
    ORDER_JOIN_KEY,
    with_revenue,
)
from livetally.storage.scratch import materialize


@dataclass(frozen=True)
class ReplayOrder:
    """The order in which records are applied, defined by the ``position`` columns.

    Every derived change carries its source record's position, which may include the
    ``relation_rank`` and ``deletes`` columns added by ``positioned``. ``sources`` holds the names
    of the three inputs.
    """

    position: tuple[str, ...]
    sources: tuple[str, ...]

    @property
    def source(self) -> str:
        """SQL expression for the ``source`` column, mapping ``relation_rank`` to the input name."""
        names = ", ".join(f"'{name}'" for name in self.sources)
        return f"elt(relation_rank + 1, {names}) AS source"

    def order_changes(self, customers: DataFrame, orders: DataFrame) -> DataFrame:
        """Return the weighted changes to live customers' orders for each positioned record."""
        timeline = JoinTimeline(
            customers.withColumnsRenamed(CUSTOMER_JOIN_KEY),
            orders,
            "o_custkey",
            self.position,
            child_columns=["o_orderkey", *ORDER_DETAILS],
        )
        return timeline.joined_changes()

    def timeline(
        self,
        book: Book,
        line_columns: Sequence[str] = (),
        amounts: Sequence[str] = ("revenue",),
    ) -> JoinTimeline:
        """Build the join timeline of live orders and their line items from a positioned book."""
        # Filter out orders that never have a line item to avoid unnecessary fan-out.
        keys_with_lines = book.lines.select("l_orderkey").distinct()
        orders = skew_join(
            keys_with_lines, book.orders, {"l_orderkey": "o_orderkey"}, "left_semi"
        )
        order_changes = materialize(self.order_changes(book.customers, orders))
        return JoinTimeline(
            order_changes.withColumnsRenamed(ORDER_JOIN_KEY),
            with_revenue(book.lines),
            "l_orderkey",
            self.position,
            ORDER_DETAILS,
            line_columns,
            amounts,
        )

    def order_steps(self, book: Book) -> DataFrame:
        """Compute the delta that each order and line item record applies to its customer's totals.

        ``book`` must have position columns and line revenue. Deltas are computed whether or not the
        customer is live. They cover the joined lines' ``weight`` and ``revenue``, and ``n_orders``:
        the number of order keys whose lines have a nonzero net weight.
        """
        orders = KeySet(book.customers.select("c_custkey")).thin_out(
            book.orders, "o_custkey"
        )
        timeline = JoinTimeline(
            orders.withColumnsRenamed(ORDER_JOIN_KEY),
            book.lines,
            "l_orderkey",
            self.position,
            parent_columns=["o_custkey"],
            amounts=["revenue"],
        )
        deltas = timeline.running_totals().selectExpr(
            "o_custkey",
            *self.position,
            f"{WEIGHT}_change AS {WEIGHT}",
            "revenue_change AS revenue",
            f"int({WEIGHT} != 0) - int({WEIGHT} != {WEIGHT}_change) AS n_orders",
        )
        return materialize(deltas)

    def effects(self, customers: DataFrame, order_deltas: DataFrame) -> DataFrame:
        """Compute each record's delta to the overall ``weight``, ``revenue`` and ``n_orders``.

        Orders are pre-aggregated by customer, so a customer record produces one row regardless of
        how many orders it affects.
        """
        timeline = JoinTimeline(
            customers.withColumnsRenamed(CUSTOMER_JOIN_KEY),
            order_deltas,
            "o_custkey",
            self.position,
            amounts=["revenue", "n_orders"],
        )
        return timeline.effects()


def positioned(records: DataFrame, relation: Relation) -> DataFrame:
    return records.selectExpr(
        "*", f"{relation.rank} AS relation_rank", f"{WEIGHT} < 0 AS deletes"
    )


# Apply log records in arrival order, parents first. "deletes" is a passthrough, not a tiebreaker.
BY_ARRIVAL = ReplayOrder(
    ("arrived_at", "relation_rank", "change_id", "deletes"),
    tuple(r.log for r in RELATIONS),
)

# Within each delivery, read the feeds sequentially.
BY_DELIVERY = ReplayOrder(
    ("delivery", "relation_rank", "line_id"), tuple(r.feed for r in RELATIONS)
)

# Within each delivery, read the three feeds round-robin, one line at a time.
INTERLEAVED = ReplayOrder(
    ("delivery", "turn", "relation_rank", "line_id"), BY_DELIVERY.sources
)
