"""Hourly revenue added to and removed from the result.

A joined line item is attributed to the latest of its three source records. In-order records are
newer than all stored state, so they only join against net balances. For a late record, only the
stored records that sort after it are retracted from the balances and replayed with it.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.times import hour_start
from livetally.model import (
    DEFAULT_VIEW,
    LINEITEM,
    TOTAL_TYPE,
    Book,
    Relation,
    RevenueView,
)
from livetally.operators.changelog import WEIGHT, negate_changes, net, sum_by, union_all
from livetally.operators.incremental import (
    OutOfOrderRecords,
    journal_records,
    update_running_sums,
)
from livetally.operators.lookup import KeySet
from livetally.plans.maintained import update_book
from livetally.plans.replay import BY_ARRIVAL, positioned
from livetally.plans.revenue import Grain, with_line_revenue
from livetally.session import run_concurrently
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import materialize
from livetally.streaming.log_streams import apply_changes, stream_records

_MOVEMENT_KEYS = ("hour_start", "source", "op")
_MOVEMENTS_SCHEMA = (
    "hour_start timestamp_ntz, source string, op string, "
    f"n_live_change bigint, revenue_change {TOTAL_TYPE}"
)

_BALANCES_GRAIN = Grain(order=())


def _aggregate_hourly_movement(*books: Book, sign: int = 1) -> DataFrame:
    """Sum joined line items by their latest record's hour. Books need positions and revenue."""
    book = Book(*map(union_all, zip(*books)))
    deltas = BY_ARRIVAL.effects(book.customers, BY_ARRIVAL.order_steps(book))
    deltas = deltas.filter("arrived_at IS NOT NULL").selectExpr(
        f"{hour_start('arrived_at')} AS hour_start",
        BY_ARRIVAL.source,
        "if(deletes, 'DELETE', 'INSERT') AS op",
        f"{sign} * {WEIGHT} AS n_live_change",
        f"{'-' * (sign < 0)}revenue AS revenue_change",
    )
    return materialize(
        sum_by(deltas, _MOVEMENT_KEYS, ["n_live_change", "revenue_change"])
    )


def _get_opening_balances(state: Book, replayed: Book | None = None) -> Book:
    """Return balances excluding ``replayed`` records. With no arrival time, they sort first."""

    def compute_balances(rows: DataFrame, relation: Relation) -> DataFrame:
        sum_columns = ["revenue"] if relation is LINEITEM else []
        if replayed:
            rows = union_all(
                [rows, negate_changes(replayed[relation.rank], sum_columns)]
            )
        rows = net(rows, _BALANCES_GRAIN.identity(relation), sum_columns)
        return positioned(rows, relation).withColumn("change_id", F.col(relation.key))

    return Book.untag(materialize(state.map(compute_balances).tagged()))


def _compute_late_record_adjustment(
    records: Book, out_of_order: OutOfOrderRecords, batch: Batch
) -> DataFrame:
    """Diff the movement with and without the batch, replaying rows its late records can join."""
    late = Book.untag(out_of_order.late)
    newer = Book.untag(out_of_order.ahead)
    late_customer_filter = KeySet(late.customers.select("c_custkey")).exactly(
        "o_custkey"
    )
    late_line_filter = KeySet(late.lines.select("l_orderkey")).exactly("o_orderkey")
    orders = union_all(
        [late_customer_filter(newer.orders), late_line_filter(newer.orders)]
    ).distinct()
    orders = materialize(orders)
    affected = records._replace(orders=union_all([records.orders, orders]))
    state = update_book(records, _BALANCES_GRAIN, batch, affected).stored
    parent_orders = (
        late.orders,
        late_customer_filter(orders),
        late_customer_filter(state.orders),
    )
    order_filter = KeySet(
        *(rows.select("o_orderkey") for rows in parent_orders)
    ).exactly("l_orderkey")
    replayed = with_line_revenue(
        Book(newer.customers, orders, order_filter(newer.lines))
    )
    aggregate = partial(
        _aggregate_hourly_movement, _get_opening_balances(state, replayed), replayed
    )
    tasks = [
        partial(aggregate, with_line_revenue(records)),
        partial(aggregate, sign=-1),
    ]
    return union_all(run_concurrently(batch.folder.spark, tasks))


def _compute_movement(changes: Book, batch: Batch) -> DataFrame:
    records = changes.map(positioned)
    if out_of_order := journal_records(records.tagged(), BY_ARRIVAL.position, batch):
        return _compute_late_record_adjustment(records, out_of_order, batch)
    if state := update_book(records, _BALANCES_GRAIN, batch, touched=records).stored:
        return _aggregate_hourly_movement(
            _get_opening_balances(state), with_line_revenue(records)
        )
    return _aggregate_hourly_movement(with_line_revenue(records))


def revenue_movement_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Maintain the ``movements`` table of hourly revenue changes by source log and operation.

    Late records are still attributed to the hour of their ``arrived_at``.
    """
    job_dir = JobDirectory(spark, output_dir, "revenue-movement", **asdict(view))
    movements = job_dir.upsert_table("movements", _MOVEMENTS_SCHEMA, _MOVEMENT_KEYS)

    def upsert_batch(changes: Book, batch: Batch) -> None:
        deltas = _compute_movement(changes, batch)
        sums = update_running_sums(
            deltas, movements, batch, lookup=f"xxhash64({', '.join(_MOVEMENT_KEYS)})"
        )
        action = (
            "if(n_live_change = 0 AND revenue_change = 0, 'delete', 'upsert') AS action"
        )
        movements.merge(sums.selectExpr("*", action), batch.number)

    apply_changes(
        job_dir,
        stream_records(job_dir, tables_dir, view, extra=["arrived_at"]),
        upsert_batch,
    )
    return movements.read()
