"""Restart a stream from a compacted snapshot instead of replaying the full history."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from livetally.functions.times import timestamp_literal
from livetally.model import DEFAULT_VIEW, GROUP_KEYS, RELATIONS, Book, RevenueView
from livetally.operators.changelog import net, union_all
from livetally.plans.maintained import changed_totals, result_table
from livetally.plans.revenue import order_totals
from livetally.session import run_concurrently
from livetally.sources.logs import read_book
from livetally.storage.folders import NumberedFolders
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.streaming.log_streams import (
    CHANGE_ID_COLUMNS,
    apply_changes,
    stream_records,
)

# The base snapshot is the job's first batch; streaming batches are numbered after it.
_BASE_BATCH = 0


def _write_base_snapshot(
    history: Book, view: RevenueView, job_dir: JobDirectory
) -> tuple[Book, DataFrame]:
    """Atomically commit each log's net rows and the IDs of the in-view changes they cover.

    Rows with a negative net weight are retained because the matching insert may still arrive.
    """
    spark = job_dir.spark
    tables = {
        relation.name: net(history[relation.rank], relation.core)
        for relation in RELATIONS
    }
    covered_ids_df = history.map(view.select).tagged().select(*CHANGE_ID_COLUMNS)
    tables["covered"] = covered_ids_df.sortWithinPartitions(*CHANGE_ID_COLUMNS)

    def write_tables(path: str) -> None:
        write_tasks = (
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        )
        run_concurrently(spark, write_tasks)

    snapshot_path = NumberedFolders(spark, f"{job_dir.path}/base").commit(
        _BASE_BATCH, write_tables
    )
    *relation_dfs, covered_ids_df = (
        spark.read.schema(df.schema).parquet(f"{snapshot_path}/{name}")
        for name, df in tables.items()
    )
    return Book(*relation_dfs), covered_ids_df


def order_revenue_compact_restart(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
    moment: datetime = datetime(2024, 3, 8),
) -> DataFrame:
    """Compact changes that arrived before ``moment`` into a base snapshot, then stream the rest.

    The stream applies every change the snapshot does not cover. Changes from before ``moment`` that
    landed too late for the snapshot are also appended to ``stragglers``. ``base_revenue`` is a
    group's revenue from the snapshot and those late records.
    """
    job_dir = JobDirectory(
        spark, output_dir, "compact-restart", moment=moment, **asdict(view)
    )
    result = result_table(job_dir)
    snapshot_filter = f"arrived_at < {timestamp_literal(moment)}"
    snapshot, covered_ids_df = _write_base_snapshot(
        read_book(spark, tables_dir, only=snapshot_filter), view, job_dir
    )
    records_df = stream_records(job_dir, tables_dir, view, extra=["arrived_at"])
    late_records_table = job_dir.append_table("stragglers", records_df.schema)

    def merge_changes(changes: Book, batch_id: int) -> None:
        result.merge(changed_totals(changes, Batch(job_dir, batch_id)), batch_id)

    def process_batch(changes: Book, batch: Batch) -> None:
        append_late_records = partial(
            late_records_table.append,
            changes.tagged().filter(snapshot_filter),
            batch.number,
        )
        run_concurrently(
            spark,
            [
                partial(merge_changes, changes, _BASE_BATCH + 1 + batch.number),
                append_late_records,
            ],
        )

    if result.last_batch() < _BASE_BATCH:
        merge_changes(snapshot.map(view.select), _BASE_BATCH)
    apply_changes(job_dir, records_df, process_batch, covered_ids_df)

    history = Book(
        *map(union_all, zip(snapshot, Book.untag(late_records_table.read())))
    )
    base_revenue_df = order_totals(history, view).selectExpr(
        *GROUP_KEYS, "revenue AS base_revenue"
    )
    joined_df = result.read().join(base_revenue_df, list(GROUP_KEYS), "left")
    return joined_df.selectExpr(*result.columns, "nvl(base_revenue, 0) AS base_revenue")
