"""Current-state tables with one row per key, maintained from a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.model import CUSTOMER, ORDER, Relation
from livetally.operators.changelog import get_latest_records
from livetally.sources.logs import IS_DELETE, stream_log
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import materialize
from livetally.streaming.runner import Flow, run_flows


def upsert_current_rows(
    spark: SparkSession, tables_dir: str, relation: Relation, output_dir: str | None
) -> DataFrame:
    """Merge a change log into the ``current`` table, applying the highest ``change_id`` per key.

    The streaming state retains deletes as tombstones, so an older record that arrives late can
    neither overwrite a newer one nor restore a deleted row.
    """
    job_dir = JobDirectory(spark, output_dir, f"current-{relation.name}")
    log = stream_log(spark, tables_dir, relation)
    records = log.filter(f"{relation.key} IS NOT NULL").selectExpr(
        *relation.fields, "change_id", f"if({IS_DELETE}, 'delete', 'upsert') AS action"
    )
    table = job_dir.upsert_table(
        "current", records.drop("action").schema, [relation.key]
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Spark commits state as the batch is consumed, so materialize it once on every run.
        table.merge(materialize(batch_df, spark), batch.number)

    latest_records = get_latest_records(records, [relation.key], ["change_id"])
    run_flows(job_dir, Flow(latest_records, upsert_batch, output_mode="update"))
    return table.read()


def customer_table_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current customers, tolerating late and duplicate records."""
    return upsert_current_rows(spark, tables_dir, CUSTOMER, output_dir)


def order_table_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current orders, tolerating late and duplicate records."""
    return upsert_current_rows(spark, tables_dir, ORDER, output_dir)
