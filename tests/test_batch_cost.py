"""Test that a batch's cost scales with its changes rather than with state or history size."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from livetally.plans.tombstones import order_revenue_tombstones
from livetally.settings import LOOKUP_RATIO, SMALL_BYTES
from livetally.storage.tables import NetTable, UpsertTable
from livetally.streaming import rollups
from livetally.streaming.movement import revenue_movement_stream
from livetally.streaming.rollups import order_revenue_top_ten_stream
from livetally.streaming.strict import order_revenue_strict_stream
from tests.order_book import customer, append_to_logs, line, order
from tests.support import new_session_with_settings


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read by its file scans. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@pytest.fixture
def rows_written(monkeypatch) -> list[int]:
    """Record the row count of every subsequent Parquet write, including temporary tables."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def counting_write(self, path):
        original_write(self, path)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows for file in Path(path).glob("*.parquet")
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", counting_write)
    return row_counts


def test_small_batch_scan_does_not_grow_with_state_size(spark, tmp_path, monkeypatch):
    session = new_session_with_settings(
        spark, {SMALL_BYTES.key: 1 << 14, LOOKUP_RATIO.key: 0}
    )
    original_signed_rows = NetTable.signed_rows
    scan_counts = []

    def counting_read(self, *args):
        df = original_signed_rows(self, *args)
        scan_counts.append(count_scanned_rows(df))
        return df

    def measure_small_batch_scan(n_orders: int) -> int:
        base_dir = tmp_path / str(n_orders)
        history = [customer(key) for key in range(n_orders // 2)]
        history += [order(key, key % (n_orders // 2)) for key in range(n_orders)]
        history += [line(key, 1) for key in range(n_orders)]
        order_revenue_strict_stream(
            session, append_to_logs(base_dir, history), f"{base_dir}/output"
        )
        new_lines = [line(key, 2) for key in range(5, n_orders, n_orders // 20)]
        tables_dir = append_to_logs(base_dir, [customer(1234, "DELETE"), *new_lines])
        scan_counts.clear()
        with monkeypatch.context() as patch:
            patch.setattr(NetTable, "signed_rows", counting_read)
            result_df = order_revenue_strict_stream(
                session, tables_dir, f"{base_dir}/output"
            )
        totals = result_df.selectExpr("count(*)", "sum(revenue)").first()
        assert totals == (n_orders - 2, n_orders - 2 + 2 * len(new_lines))
        return sum(scan_counts)

    small_state_reads, large_state_reads = map(
        measure_small_batch_scan, (20_000, 200_000)
    )
    assert 0 < large_state_reads <= 1.25 * small_state_reads


def test_in_order_line_item_does_not_replay_order_history(
    spark, tmp_path, rows_written
):
    cancelled_lines = [line(1, 5, op) for op in ("INSERT", "DELETE") * 10_000]
    tables_dir = append_to_logs(tmp_path, [customer(7), order(1, 7), *cancelled_lines])
    revenue_movement_stream(spark, tables_dir, f"{tmp_path}/output")
    rows_written.clear()
    movements_df = revenue_movement_stream(
        spark, append_to_logs(tmp_path, [line(1, 3)]), f"{tmp_path}/output"
    )
    assert max(rows_written) <= 3
    revenue_change_by_op = dict(movements_df.select("op", "revenue_change").collect())
    assert revenue_change_by_op == {"INSERT": 50_003, "DELETE": -50_000}


def test_tombstones_avoid_customer_order_join_fanout(spark, tmp_path, rows_written):
    order_records = [
        row for key in range(5000) for row in (order(key, 7), line(key, 1))
    ]
    later_arrival = {"arrived_at": datetime(2024, 3, 5)}
    customer_changes = [
        customer(7, op) | later_arrival for op in ("INSERT", "DELETE") * 100
    ]
    tombstones_df = order_revenue_tombstones(
        spark, append_to_logs(tmp_path, order_records + customer_changes)
    )
    assert tombstones_df.groupBy("change_id").count().collect() == [
        (customer_changes[-1]["change_id"], 5000)
    ]
    assert max(rows_written) <= len(order_records + customer_changes)


def test_top_n_avoids_full_scan_until_reserve_is_exhausted(
    spark, tmp_path, monkeypatch
):
    original_read, full_scans = UpsertTable.read, []
    monkeypatch.setattr(rollups, "_RESERVE_GROUPS", 4)
    monkeypatch.setattr(
        UpsertTable, "read", lambda *args: full_scans.append(1) or original_read(*args)
    )

    def run_top_n(*records):
        tables_dir = append_to_logs(tmp_path, records)
        ranking_df = order_revenue_top_ten_stream(
            spark, tables_dir, f"{tmp_path}/output", count=2
        )
        return [row.l_orderkey for row in sorted(ranking_df.collect())], len(full_scans)

    order_records = [
        row for key in range(1, 21) for row in (order(key, 7), line(key, key))
    ]
    assert run_top_n(customer(7), *order_records) == ([20, 19], 1)
    assert run_top_n(order(20, 7, "DELETE"), line(19, -9), line(1, "16.5")) == (
        [18, 1],
        1,
    )
    assert run_top_n(*(order(key, 7, "DELETE") for key in (18, 1, 17))) == ([16, 15], 2)
