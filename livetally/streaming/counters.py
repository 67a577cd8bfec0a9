"""Running aggregates per order key over a single change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from livetally.model import LINEITEM, ORDER, TOTAL_TYPE, Book
from livetally.operators.changelog import WEIGHT, net
from livetally.operators.incremental import journal_records, update_running_sums
from livetally.operators.joins import skew_join
from livetally.operators.lookup import KeySet
from livetally.operators.sequences import scan_by
from livetally.plans.revenue import with_revenue
from livetally.session import run_concurrently
from livetally.sources.logs import ARRIVAL_ORDER
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.tables import NetTable
from livetally.streaming.log_streams import apply_changes, stream_records

_TOTALS_SCHEMA = f"l_orderkey bigint, revenue {TOTAL_TYPE}, n_live bigint, live boolean"
_COUNTERS_SCHEMA = f"o_orderkey bigint, {WEIGHT} bigint"
_ALERTS_SCHEMA = f"change_id bigint, arrived_at timestamp_ntz, {ORDER.schema(ORDER.core)}, live_count bigint"


def line_totals_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-order line item sums in ``totals``, adding inserts and subtracting deletes.

    An order whose line items are all deleted is retained with ``live`` set to false.
    """
    job_dir = JobDirectory(spark, output_dir, "line-totals")
    totals = job_dir.upsert_table("totals", _TOTALS_SCHEMA, ["l_orderkey"])

    def upsert_batch(changes: Book, batch: Batch) -> None:
        lines = with_revenue(changes.lines)
        deltas = lines.selectExpr("l_orderkey", "revenue", f"{WEIGHT} AS n_live")
        sums = update_running_sums(deltas, totals, batch, lookup="l_orderkey")
        totals.merge(
            sums.selectExpr("*", "n_live > 0 AS live", "'upsert' AS action"),
            batch.number,
        )

    apply_changes(
        job_dir, stream_records(job_dir, tables_dir, relations=[LINEITEM]), upsert_batch
    )
    return totals.read()


def _compute_alert_changes(
    orders: DataFrame, counters: NetTable, batch: Batch
) -> DataFrame:
    """Return the batch's new alerts and any corrections to earlier ones caused by late records."""
    replayed = orders.selectExpr("*", "true AS fresh")
    if out_of_order := journal_records(orders, ARRIVAL_ORDER, batch):
        newer = KeySet(out_of_order.late.select("o_orderkey")).exactly("o_orderkey")(
            out_of_order.ahead
        )
        replayed = replayed.unionByName(newer.selectExpr("*", "false AS fresh"))
    running_counts = scan_by(
        replayed,
        ["o_orderkey"],
        ARRIVAL_ORDER,
        running={"in_replay": WEIGHT, "shift": f"if(fresh, {WEIGHT}, 0)"},
        totals={"taken_back": f"if(fresh, 0, {WEIGHT})"},
    )
    key_filter = KeySet(orders.select("o_orderkey")).at_least("o_orderkey")
    previous_counts = counters.read(batch.previous, key_filter).withColumnRenamed(
        WEIGHT, "earlier"
    )
    inserts = running_counts.filter(f"{WEIGHT} > 0")
    counts = skew_join(previous_counts, inserts, {"o_orderkey": "o_orderkey"}, "left")
    counts = counts.selectExpr(
        "*", "nvl(earlier, 0) - taken_back + in_replay AS live_count"
    )
    is_corrected = "shift != 0 AND greatest(live_count, live_count - shift) > 1"
    alert_changes = counts.filter(f"if(fresh, live_count > 1, {is_corrected})")
    return alert_changes.selectExpr(
        "*", "if(live_count > 1, 'upsert', 'delete') AS action"
    )


def duplicate_order_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write to the ``alerts`` table whenever an insert leaves an order key's live count above one.

    Records are counted in arrival order. A late record triggers a recount of newer records with the
    same key, which may raise, correct or retract their alerts. Otherwise an alert is written once.
    """
    job_dir = JobDirectory(spark, output_dir, "duplicate-order-alerts")
    alerts = job_dir.upsert_table("alerts", _ALERTS_SCHEMA, ["change_id"])
    counters = job_dir.state("counters", _COUNTERS_SCHEMA, ["o_orderkey"])

    def process_batch(changes: Book, batch: Batch) -> None:
        def update_alerts() -> None:
            alerts.merge(
                _compute_alert_changes(changes.orders, counters, batch), batch.number
            )

        update_counters = partial(
            counters.add, net(changes.orders, ["o_orderkey"]), batch.number
        )
        run_concurrently(spark, [update_alerts, update_counters])

    records = stream_records(
        job_dir, tables_dir, relations=[ORDER], extra=["arrived_at"]
    )
    apply_changes(job_dir, records, process_batch)
    return alerts.read()
