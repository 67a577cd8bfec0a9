"""Rollups maintained incrementally from changing order totals.

Unlike a sum, a maximum or ranking does not support retraction. Both jobs therefore store every open
order's total and recompute from those totals when the top values decrease or are deleted.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.model import DEFAULT_VIEW, GROUP_KEYS, TOTAL_TYPE, Book, RevenueView
from livetally.operators.changelog import WEIGHT, negate_changes, net, union_all
from livetally.operators.lookup import KeySet
from livetally.operators.ranking import top_n
from livetally.plans.maintained import RESULT_SCHEMA, changed_totals, result_table
from livetally.plans.revenue import Grain, revenue_sort_order
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.published import read_published, get_version_dirs
from livetally.storage.scratch import materialize
from livetally.storage.tables import UpsertTable
from livetally.streaming.log_streams import apply_changes, stream_records

_RANKING_SCHEMA = f"place int, {RESULT_SCHEMA}"
_OPEN_ORDERS_SCHEMA = f"o_custkey bigint, l_orderkey bigint, revenue {TOTAL_TYPE}, old_revenue {TOTAL_TYPE}"
_CUSTOMER_ROLLUP_SCHEMA = f"c_custkey bigint, n_orders bigint, revenue {TOTAL_TYPE}, max_order_revenue {TOTAL_TYPE}"
_CANDIDATES_SCHEMA = f"{RESULT_SCHEMA}, floor {TOTAL_TYPE}, {WEIGHT} bigint"
_RESERVE_GROUPS = 4096

_REVENUE_DECREASED = "action = 'delete' OR revenue < old_revenue"


def _update_top_n_candidates(
    result: UpsertTable, merged_df: DataFrame, count: int, batch: Batch
) -> DataFrame:
    """Update the top-N candidate state after a merge and return the ranked candidates.

    The state holds every group with revenue above the ``floor`` threshold, or all groups if it is
    null. The full result table is scanned only when too few candidates remain.
    """
    candidate_state = batch.folder.state(
        "reserve", _CANDIDATES_SCHEMA, [*result.columns, "floor"]
    )
    previous_df = materialize(candidate_state.read(batch.previous))
    threshold = previous_df.selectExpr("max(floor)").first()[0]
    unchanged_df = previous_df.join(merged_df, list(GROUP_KEYS), "left_anti").select(
        *result.columns
    )
    candidates_df = unchanged_df.unionByName(
        merged_df.filter("action != 'delete'").drop("action")
    )
    if threshold is not None:
        candidates_df = candidates_df.filter(F.col("revenue") > threshold)
    if previous_df.isEmpty() or (
        threshold is not None and len(candidates_df.take(count)) < count
    ):
        candidates_df = result.read(batch.number)
        threshold = None

    ranked_df = materialize(
        top_n(candidates_df, revenue_sort_order(), count + _RESERVE_GROUPS)
    )
    if cutoff_row := ranked_df.filter(f"place = {count + _RESERVE_GROUPS}").first():
        threshold = cutoff_row.revenue
    retained_df = ranked_df.withColumns(
        {"floor": F.lit(threshold).cast(TOTAL_TYPE), WEIGHT: F.lit(1)}
    ).drop("place")
    retained_df = retained_df.filter("floor IS NULL OR revenue > floor")
    candidate_state.add(
        net(retained_df.unionByName(negate_changes(previous_df)), candidate_state.keys),
        batch.number,
    )
    return ranked_df


def order_revenue_top_ten_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
    count: int = 10,
) -> DataFrame:
    """Publish the top orders by unshipped revenue as ``ranking`` after every batch."""
    job_dir = JobDirectory(spark, output_dir, "top-orders", count=count, **asdict(view))
    result = result_table(job_dir)
    ranking_path = f"{job_dir.path}/ranking"

    def publish_ranking(changes: Book, batch: Batch) -> None:
        merged_df = result.merge(changed_totals(changes, batch), batch.number)
        top_orders_df = _update_top_n_candidates(
            result, merged_df, count, batch
        ).filter(f"place <= {count}")
        get_version_dirs(spark, ranking_path).commit(
            batch.number, top_orders_df.write.parquet
        )

    apply_changes(job_dir, stream_records(job_dir, tables_dir, view), publish_ranking)
    return read_published(spark, ranking_path, _RANKING_SCHEMA)


def _compute_customer_rollups(
    changed_orders_df: DataFrame, customers: UpsertTable, batch: Batch
) -> DataFrame:
    """Compute the affected customers' rollups from their stored values and the order changes.

    ``max_order_revenue`` is null if the largest order decreased or was deleted, since any of the
    customer's orders could then be the maximum.
    """
    deltas_df = changed_orders_df.selectExpr(
        "o_custkey AS c_custkey",
        "int(action = 'insert') - int(action = 'delete') AS n_orders",
        "revenue - nvl(old_revenue, 0) AS revenue",
        "if(action = 'delete', NULL, revenue) AS max_order_revenue",
        f"if({_REVENUE_DECREASED}, old_revenue, NULL) AS fell_from",
    )
    stored_df = customers.read(
        batch.previous, KeySet(deltas_df.select("c_custkey")).exactly("c_custkey")
    )
    by_customer = union_all([deltas_df, stored_df]).groupBy("c_custkey")
    return by_customer.agg(
        F.expr("sum(n_orders) AS n_orders"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("nullif(max(max_order_revenue), max(fell_from)) AS max_order_revenue"),
        F.expr("if(sum(n_orders) = 0, 'delete', 'upsert') AS action"),
    )


def _fill_missing_max_revenue(
    rollups_df: DataFrame, open_orders: UpsertTable, batch: Batch
) -> DataFrame:
    """Recompute null ``max_order_revenue`` values, reading only those customers' orders."""
    rollups_df = materialize(rollups_df)
    missing_max_keys = KeySet(
        rollups_df.filter("max_order_revenue IS NULL").select("c_custkey")
    )
    orders_df = open_orders.read(batch.number, missing_max_keys.exactly("o_custkey"))
    max_revenue_df = orders_df.groupBy(F.expr("o_custkey AS c_custkey")).agg(
        F.expr("max(revenue) AS found")
    )
    joined_df = rollups_df.join(max_revenue_df, "c_custkey", "left")
    return joined_df.withColumn(
        "max_order_revenue", F.coalesce("max_order_revenue", "found")
    )


def customer_revenue_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Maintain each customer's open order count, revenue and max order revenue in ``customers``."""
    job_dir = JobDirectory(spark, output_dir, "customer-revenue", **asdict(view))
    open_orders = job_dir.upsert_table(
        "open_orders", _OPEN_ORDERS_SCHEMA, ["o_custkey", "l_orderkey"]
    )
    customers = job_dir.upsert_table(
        "customers", _CUSTOMER_ROLLUP_SCHEMA, ["c_custkey"]
    )

    def upsert_batch(changes: Book, batch: Batch) -> None:
        totals_df = changed_totals(changes, batch, Grain(order=("o_custkey",)))
        rollups_df = _compute_customer_rollups(
            open_orders.merge(totals_df, batch.number), customers, batch
        )
        if batch.number > 0:
            rollups_df = _fill_missing_max_revenue(rollups_df, open_orders, batch)
        customers.merge(rollups_df, batch.number)

    apply_changes(job_dir, stream_records(job_dir, tables_dir, view), upsert_batch)
    return customers.read()
