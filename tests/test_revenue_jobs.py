"""Tests for the revenue jobs' outputs and CLI, using synthetic change records."""

from __future__ import annotations

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from livetally.catalog import QUERIES
from livetally.cli import build_parser, main
from livetally.model import GROUP_KEYS, RELATIONS
from livetally.plans.batch_job import publish_order_revenue
from livetally.plans.daily_merge import order_revenue_daily_merge
from livetally.plans.feed_loads import feed_strict_load
from livetally.plans.reports import order_revenue_all_views
from livetally.plans.revenue import order_revenue_current
from livetally.plans.update_text import read_latest_totals, order_revenue_update_text
from livetally.settings import BATCH_BYTES, POLL_SECONDS
from livetally.sources.change_files import ChangeFiles
from livetally.sources.change_lines import MalformedLineError
from livetally.storage.published import get_current_version_path
from livetally.streaming.ingest import feed_ingest_stream
from livetally.streaming.liveness_job import ChangeFileLivenessJob
from livetally.streaming.revenue_job import RevenueStream
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql_definition,
    collect_row_counts,
    read_text_lines,
    new_session_with_settings,
    write_tables,
)

CUSTOMERS = ["1|N|a|3|p|1.00|BUILDING|c|", "2|N|a|3|p|1.00|O'HARE|c|"]
ORDERS = [f"{key}|{key // 10}|O|5.00|1995-03-01|p|k|0|c|" for key in (10, 11, 20)]


def line(order, price, op=""):
    return f"{order}|2|3|1|1.00|{price}|0.10|0.00|N|O|1995-04-01|||i|m|naïve|{op}"


def total(order, revenue):
    group = f"l_orderkey={order}, o_orderdate=1995-03-01, o_shippriority=0"
    return f"RealTimeResult(isValid=true, {group}, revenue={revenue})"


def collect_revenue_by_order(df):
    return {row.l_orderkey: str(row.revenue) for row in df.collect()}


def write_file_atomically(directory, *lines):
    """Atomically add a new file to ``directory``, as the file stream source requires."""
    staging_path = Path(directory, "_draft")
    staging_path.parent.mkdir(parents=True, exist_ok=True)
    staging_path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    staging_path.rename(
        staging_path.with_name(f"{len(list(staging_path.parent.iterdir()))}.tbl")
    )


@pytest.fixture
def files(tmp_path):
    files = ChangeFiles.under(f"{tmp_path}/input")
    write_file_atomically(files.customers, *CUSTOMERS)
    write_file_atomically(files.orders, *ORDERS)
    write_file_atomically(
        files.lines,
        line(10, "10.00"),
        line(10, "0.05"),
        line(11, "-0.50"),
        line(20, "1.00"),
    )
    return files


@pytest.fixture
def output_dir(tmp_path):
    return f"{tmp_path}/output"


def test_batch_job_publishes_table_text_and_quarantine(spark, files, output_dir):
    publish_order_revenue(spark, files, output_dir)
    write_file_atomically(files.lines, line(11, "-0.50", "DELETE"), "broken")
    assert collect_revenue_by_order(
        publish_order_revenue(spark, files, output_dir)
    ) == {10: "9.05"}
    version_path = get_current_version_path(spark, output_dir)
    assert read_text_lines(f"{version_path}/text") == [total(10, "9.05")]
    (quarantined_row,) = spark.read.parquet(f"{version_path}/quarantine").collect()
    assert (quarantined_row.raw_line, Path(quarantined_row.file).name) == (
        "broken",
        "2.tbl",
    )

    with pytest.raises(MalformedLineError, match="broken"):
        publish_order_revenue(spark, files, output_dir, strict=True)
    assert get_current_version_path(spark, output_dir) == version_path


def test_stream_writes_changed_totals_and_reads_each_file_once(
    spark, files, output_dir
):
    write_file_atomically(files.orders, "")
    job = RevenueStream(spark, files, output_dir)
    assert job.run().batches == 1
    assert sorted(read_text_lines(f"{output_dir}/text")) == [
        total(10, "9.05"),
        total(11, "-0.45"),
    ]

    Path(files.lines, "1.tbl").write_text("would be rejected if it were read again\n")
    write_file_atomically(files.orders, f"{ORDERS[1]}DELETE")
    assert RevenueStream(spark, files, output_dir).run().batches == 1
    assert RevenueStream(spark, files, output_dir).run().batches == 0
    assert read_text_lines(f"{output_dir}/text")[2:] == [total(11, "0.00")]
    assert collect_revenue_by_order(job.result.read()) == {10: "9.05"}
    assert collect_revenue_by_order(
        read_latest_totals(spark, f"{output_dir}/text")
    ) == {10: "9.05", 11: "0.00"}
    assert [row.raw_line for row in job.quarantine.read().collect()] == [""]


def test_strict_stream_fails_before_writing_and_resumes_in_lenient_mode(
    spark, files, output_dir
):
    write_file_atomically(files.customers, f"{CUSTOMERS[0]}UPSERT")
    job = RevenueStream(spark, files, output_dir, strict=True)
    with pytest.raises(MalformedLineError, match="unknown_op"):
        job.run()
    assert not list(Path(output_dir).rglob("part-*"))
    RevenueStream(spark, files, output_dir).run()
    assert collect_revenue_by_order(job.result.read()) == {10: "9.05", 11: "-0.45"}


def test_stream_result_is_unchanged_when_reading_one_file_at_a_time(
    spark, files, output_dir
):
    for i in range(8):
        write_file_atomically(
            files.customers, CUSTOMERS[0] + ("INSERT" if i % 2 else "DELETE")
        )
        write_file_atomically(files.lines, line(10, "1.00"))
    session = new_session_with_settings(
        spark, {**LARGE_INPUT_SETTINGS, BATCH_BYTES.key: 1}
    )
    job = RevenueStream(session, files, output_dir)
    assert job.run().batches == 9
    assert job.result.snapshots.batches.numbers() == [7]
    assert collect_revenue_by_order(job.result.read()) == {10: "16.25", 11: "-0.45"}


def test_polling_stream_ingests_new_files_until_stopped(spark, files, output_dir):
    session = new_session_with_settings(spark, {POLL_SECONDS.key: 1})
    original_settings = session.conf.getAll
    job = RevenueStream(session, files, output_dir)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(output_dir, f"checkpoints/main/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run)
        try:
            wait_for_batch(0)
            write_file_atomically(files.lines, line(11, "1.50"))
            wait_for_batch(1)
        finally:
            for query in session.streams.active:
                query.stop()
        assert future.result().batches == 2
    assert collect_revenue_by_order(job.result.read()) == {10: "9.05", 11: "0.90"}
    assert session.conf.getAll == original_settings


def test_ingest_supports_feeds_partitioned_by_delivery(spark, awkward_dir, tmp_path):
    for relation in RELATIONS:
        feed_df = spark.read.parquet(f"{awkward_dir}/{relation.feed}.parquet")
        feed_df.write.partitionBy("delivery").parquet(
            f"{tmp_path}/{relation.feed}.parquet"
        )
    assert_matches_sql_definition(
        feed_ingest_stream(spark, str(tmp_path)), feed_ingest_stream, awkward_dir
    )


def test_restored_feeds_preserve_leading_byte_order_mark(spark, tmp_path, output_dir):
    bom_row = {
        "line_id": 1,
        "delivery": 1,
        "raw_line": f"\N{BYTE ORDER MARK}{CUSTOMERS[0]}",
    }
    tables_dir = write_tables(
        tmp_path, {relation.feed: [bom_row] for relation in RELATIONS}
    )
    job = RevenueStream(spark, ChangeFiles.under(f"{tmp_path}/input"), output_dir)
    job.files.restore(spark, tables_dir)
    job.run()
    assert [row.raw_line for row in job.quarantine.read().collect()] == [
        bom_row["raw_line"]
    ] * 3


def test_update_text_lists_each_groups_totals_in_the_order_applied(
    spark, awkward_dir, output_dir
):
    session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    updates = order_revenue_update_text(session, awkward_dir, output_dir).collect()
    sort_keys = {
        (relation.feed, row.line_id): (row.delivery, relation.rank, row.line_id)
        for relation in RELATIONS
        for row in spark.read.parquet(
            f"{awkward_dir}/{relation.feed}.parquet"
        ).collect()
    }
    updates.sort(
        key=lambda row: (
            [row[name] for name in GROUP_KEYS],
            sort_keys[row.source, row.line_id],
        )
    )
    assert len(list(Path(output_dir).rglob("part-*.txt"))) > 1
    assert read_text_lines(output_dir) == [row.result_line for row in updates]


def test_daily_merge_stops_at_last_complete_day_and_resumes(
    spark, awkward_dir, output_dir
):
    merges_df = order_revenue_daily_merge(
        spark, awkward_dir, output_dir, last_day=date(2024, 3, 7)
    )
    assert {row.merge_day for row in merges_df.collect()} == {date(2024, 3, 7)}
    merges_df = order_revenue_daily_merge(spark, awkward_dir, output_dir)
    assert_matches_sql_definition(merges_df, order_revenue_daily_merge, awkward_dir)


def test_strict_load_appends_late_lines_or_rolls_back_the_delivery(
    spark, tmp_path, output_dir
):
    def load(*records):
        rows = [
            dict(zip(("line_id", "delivery", "raw_line"), record)) for record in records
        ]
        tables_dir = write_tables(
            tmp_path, {relation.feed: rows for relation in RELATIONS}
        )
        report_df = feed_strict_load(spark, tables_dir, output_dir).filter(
            "source = 'order_feed'"
        )
        return {row.delivery: (row.status, row.n_loaded) for row in report_df.collect()}

    assert load((1, 1, ORDERS[0]), (2, 2, ORDERS[1])) == {
        1: ("loaded", 1),
        2: ("loaded", 1),
    }
    assert load((3, 1, ORDERS[2]), (4, 2, "broken")) == {
        1: ("loaded", 2),
        2: ("refused", 0),
    }


def test_liveness_emits_total_per_change_and_warns_on_duplicates(
    spark, files, output_dir, caplog
):
    write_file_atomically(files.customers, CUSTOMERS[0])
    write_file_atomically(files.orders, ORDERS[0], "broken")
    write_file_atomically(files.lines, line(10, "10.00"), line(11, "-0.50", "DELETE"))
    main(["liveness", *files, output_dir])
    expected_totals = [
        total(10, "9.00"),
        total(10, "9.05"),
        total(11, "-0.45"),
        total(11, "0.00"),
    ]
    assert read_text_lines(f"{output_dir}/text") == expected_totals
    (warning,) = read_text_lines(f"{output_dir}/warnings")
    assert warning.startswith("duplicate order 10 ") and "2.tbl" in warning
    assert warning in caplog.text
    assert spark.read.parquet(f"{output_dir}/quarantine").first().raw_line == "broken"

    write_file_atomically(files.lines, "broken too")
    with pytest.raises(MalformedLineError, match="broken too"):
        main(["liveness", *files, output_dir, "--strict"])


def test_liveness_sorts_files_numerically_and_handles_late_arriving_file(
    spark, files, output_dir
):
    Path(files.lines, "lines-10.tbl").write_text(
        line(10, "5.00", "DELETE"), encoding="utf-8"
    )
    Path(files.lines, "more-009.tbl").write_text(line(10, "5.00"), encoding="utf-8")
    ChangeFileLivenessJob(spark, files, output_dir).run()
    expected_totals = [
        total(10, revenue) for revenue in ("9.00", "9.05", "13.55", "9.05")
    ]
    assert read_text_lines(f"{output_dir}/text") == [
        *expected_totals,
        total(11, "-0.45"),
    ]

    Path(files.orders, "rest-of-1.tbl").write_text(
        f"{ORDERS[1]}DELETE", encoding="utf-8"
    )
    job = ChangeFileLivenessJob(spark, files, output_dir)
    job.run()
    assert [row.l_orderkey for row in job.result().collect()] == [10] * 4
    assert collect_revenue_by_order(
        read_latest_totals(spark, f"{output_dir}/text", True)
    ) == {10: "9.05", 11: "0.00"}


@pytest.mark.parametrize("command", ["stream", "batch", "liveness"])
def test_cli_runs_job_on_single_files(spark, files, output_dir, capsys, command):
    paths = [f"{directory}/1.tbl" for directory in files]
    options = [
        "--segment",
        "O'HARE",
        "--cutoff",
        "1995-03-31",
        "--save",
        f"{output_dir}-copy",
    ]
    main([command, *paths, output_dir, *options])
    assert "finished in" in capsys.readouterr().out
    assert read_text_lines(output_dir) == [total(20, "0.90")]
    saved_df = spark.read.parquet(f"{output_dir}-copy").select("l_orderkey", "revenue")
    assert collect_row_counts(saved_df) == Counter([(20, Decimal("0.90"))])


def test_cli_reads_latest_totals_and_rejects_malformed_lines(
    spark, tmp_path, output_dir
):
    text_dir = f"{tmp_path}/text"
    write_file_atomically(
        text_dir, total(10, "1.00"), total(11, "2.00"), total(10, "-3.00")
    )
    main(["latest", text_dir, "--save", output_dir])
    assert collect_revenue_by_order(spark.read.parquet(output_dir)) == {
        10: "-3.00",
        11: "2.00",
    }
    write_file_atomically(text_dir, "something else")
    with pytest.raises(PySparkException, match="not a result line"):
        main(["latest", text_dir])


def test_cli_passes_options_to_query(spark, awkward_dir, output_dir):
    main(["order_revenue_top_ten", awkward_dir, "--count", "3", "--save", output_dir])
    assert sorted(row.place for row in spark.read.parquet(output_dir).collect()) == [
        1,
        2,
        3,
    ]


def test_cli_help_lists_every_query():
    help_text = build_parser().format_help()
    assert [name for name in QUERIES if name not in help_text] == []
