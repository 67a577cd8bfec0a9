"""Incremental maintenance of the revenue result, shared by streaming and daily batch jobs.

The state is the order book aggregated to a ``Grain``. For order totals, this stores one row per
order instead of its line items. Each batch adds its own aggregates to the state. Totals for the
affected orders are then computed before and after the batch, and the differences are merged into
the result table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from livetally.model import GROUP_KEYS, ORDER, RELATIONS, TOTAL_TYPE, Book, Relation
from livetally.operators.lookup import KeySet
from livetally.plans.comparisons import MERGE_ACTION_EXPR, Scenario, compare_results
from livetally.plans.revenue import PER_ORDER, Grain
from livetally.session import run_concurrently
from livetally.settings import LOOKUP_RATIO
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import materialize
from livetally.storage.tables import NetTable, UpsertTable

RESULT_SCHEMA = f"l_orderkey bigint, o_orderdate date, o_shippriority int, revenue {TOTAL_TYPE}, n_live bigint"

# Key lookups have a fixed overhead, so smaller batches cost as much as a batch of this size.
_MIN_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class BookUpdate:
    """A batch's net ``changes`` and the previously ``stored`` rows for every affected order.

    ``stored`` is None for a job's first batch, and may also include unaffected orders.
    """

    changes: Book
    stored: Book | None

    def combined(self) -> Book:
        """Union the changes with the stored rows, flagging the batch's rows as ``fresh``."""

        def union_with_stored(changes: DataFrame, relation: Relation) -> DataFrame:
            batch_rows = changes.selectExpr("*", "true AS fresh")
            if self.stored is None:
                return batch_rows
            return batch_rows.unionByName(
                self.stored[relation.rank].selectExpr("*", "false AS fresh")
            )

        return self.changes.map(union_with_stored)


def update_book(
    changes: Book, grain: Grain, batch: Batch, touched: Book | None = None
) -> BookUpdate:
    """Add a batch of weighted changes to the job's state tables.

    Stored rows are looked up by the keys in ``touched``, which defaults to the batch's net
    changes.
    """
    spark = batch.folder.spark

    def write_state(
        df: DataFrame, name: str, keys: Sequence[str]
    ) -> tuple[NetTable, DataFrame]:
        table = batch.folder.state(name, df.schema, keys)
        return table, table.add(df, batch.number)

    net_changes = changes.map(grain.net)
    table_specs = [(net_changes[r.rank], r.name, grain.identity(r)) for r in RELATIONS]
    # Orders are looked up by both order key and customer key, so store a copy sorted by each.
    customer_sort_keys = list(dict.fromkeys(["o_custkey", *grain.identity(ORDER)]))
    table_specs.append((net_changes.orders, "order_by_customer", customer_sort_keys))
    tables, written = zip(
        *run_concurrently(spark, (partial(write_state, *spec) for spec in table_specs))
    )
    *tables, orders_by_customer = tables
    net_changes = Book(*written[: len(RELATIONS)])
    stored_bytes = sum(table.size_in_bytes(batch.previous) for table in tables)
    if not stored_bytes:
        return BookUpdate(net_changes, None)
    batch_bytes = sum(table.changes.size_in_bytes([batch.number]) for table in tables)
    if stored_bytes < LOOKUP_RATIO.of(spark) * max(batch_bytes, _MIN_BATCH_BYTES):
        return BookUpdate(
            net_changes, Book(*(table.signed_rows(batch.previous) for table in tables))
        )
    stored = _read_affected_rows(
        tables, orders_by_customer, touched or net_changes, batch.previous
    )
    return BookUpdate(net_changes, stored)


def _read_affected_rows(
    tables: Sequence[NetTable],
    orders_by_customer: NetTable,
    changes: Book,
    as_of_batch: int,
) -> Book:
    """Read the stored rows for orders affected by a customer, order or line item change."""
    customers, orders, lines = tables
    changed_customer_filter = KeySet(changes.customers.select("c_custkey")).exactly(
        "o_custkey"
    )
    order_keys = KeySet(
        orders_by_customer.signed_rows(as_of_batch, changed_customer_filter).select(
            "o_orderkey"
        ),
        changes.orders.select("o_orderkey"),
        changes.lines.select("l_orderkey"),
    )
    order_versions = materialize(
        orders.signed_rows(as_of_batch, order_keys.exactly("o_orderkey"))
    )
    customer_keys = KeySet(
        order_versions.select("o_custkey"), changes.orders.select("o_custkey")
    )
    return Book(
        customers.signed_rows(as_of_batch, customer_keys.exactly("c_custkey")),
        order_versions,
        lines.signed_rows(as_of_batch, order_keys.exactly("l_orderkey")),
    )


def to_merge_rows(differences: DataFrame) -> DataFrame:
    """Derive the merge ``action`` and totals (0 for deletes) from ``old_`` and ``new_`` columns."""
    return differences.selectExpr(
        "*",
        MERGE_ACTION_EXPR,
        "nvl(new_revenue, 0) AS revenue",
        "nvl(new_n_live, 0) AS n_live",
    )


def changed_totals(changes: Book, batch: Batch, grain: Grain = PER_ORDER) -> DataFrame:
    """Store a batch of weighted changes and return ``to_merge_rows`` output for changed totals."""
    book = update_book(changes, grain, batch).combined()
    before = Scenario("old", lambda relation: "NOT fresh")
    after = Scenario("new")
    return to_merge_rows(compare_results(book, before, after, grain.order))


def result_table(job_dir: JobDirectory) -> UpsertTable:
    """Return the job's revenue result table, which contains the groups with live line items."""
    return job_dir.upsert_table("result", RESULT_SCHEMA, GROUP_KEYS)
