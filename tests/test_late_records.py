"""Test how order-sensitive jobs handle late-arriving records, against hand-computed results."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

from livetally.cli import main
from livetally.plans.update_text import read_latest_totals
from livetally.storage.job_folder import JobDirectory, find_obsolete_state_dirs
from livetally.streaming.counters import duplicate_order_alerts
from livetally.streaming.strict import order_revenue_strict_stream
from tests.order_book import customer, append_to_logs, line, order
from tests.support import create_df, read_text_lines


def test_tombstones_only_empty_orders_and_ignores_stale_inserts(spark, tmp_path):
    output_dir = f"{tmp_path}/output"
    first_batch = [customer(7), order(1, 7), order(2, 7), line(1, 10), line(2, 20)]
    first_batch.append(line(1, 5, "DELETE", change_id=9))
    order_revenue_strict_stream(
        spark, append_to_logs(tmp_path, first_batch), output_dir
    )
    second_batch = [
        order(1, 7, "DELETE"),
        order(1, 7, day=2),
        line(2, 20, "DELETE"),
        line(1, 5, "", 8),
    ]
    result_df = order_revenue_strict_stream(
        spark, append_to_logs(tmp_path, second_batch), output_dir
    )

    assert result_df.collect() == [(1, date(1995, 3, 2), 0, 10, 1)]
    template = "RealTimeResult(isValid={}, l_orderkey={}, o_orderdate={}, o_shippriority=0, revenue={})"
    assert sorted(read_text_lines(f"{output_dir}/text")[2:]) == [
        template.format("false", 2, "1995-03-01", "0.00"),
        template.format("true", 1, "1995-03-02", "10.00"),
    ]
    latest_totals_df = read_latest_totals(spark, f"{output_dir}/text", by_order=True)
    assert latest_totals_df.collect() == [(1, date(1995, 3, 2), 0, 10, 2)]


def test_late_records_retract_update_and_create_alerts(spark, tmp_path):
    def run_alerts(*records):
        rows = (
            order(key, 7, op, change_id=change_id) for change_id, key, op in records
        )
        alerts_df = duplicate_order_alerts(
            spark, append_to_logs(tmp_path, rows), f"{tmp_path}/output"
        )
        return dict(alerts_df.select("change_id", "live_count").collect())

    first_batch = [(1, 1, ""), (3, 1, ""), (11, 2, ""), (13, 2, ""), (23, 3, "")]
    assert run_alerts(*first_batch) == {3: 2, 13: 2}
    assert run_alerts((2, 1, "DELETE"), (12, 2, ""), (22, 3, "")) == {
        12: 2,
        13: 3,
        23: 2,
    }


def test_obsolete_state_is_listed_and_safe_to_delete(spark, tmp_path, capsys):
    schema = "id int, weight bigint"

    def run_batch(batch_id):
        table = JobDirectory(spark, str(tmp_path), "moves").state("ids", schema, ["id"])
        table.add(
            create_df(spark, [(batch_id, -1), (batch_id + 1, 1)], schema).coalesce(1),
            batch_id,
        )
        return table

    for batch_id in range(20):
        run_batch(batch_id)
    main(["superseded", str(tmp_path)])
    for obsolete_dir in map(Path, capsys.readouterr().out.splitlines()):
        assert obsolete_dir.is_relative_to(tmp_path / "state")
        shutil.rmtree(obsolete_dir)

    assert not list(find_obsolete_state_dirs(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("state/ids/*/batch=*"))) == 5
    table = run_batch(20)
    for batch_id in (18, 19, 20):
        assert dict(table.read(batch_id).collect()) == {0: -1, batch_id + 1: 1}
