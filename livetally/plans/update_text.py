"""Write running total updates to a text log and read the latest totals back from it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.money import LINE_REVENUE
from livetally.functions.result_text import format_result, parse_result
from livetally.model import DEFAULT_VIEW, GROUP_KEYS, Book, RevenueView
from livetally.operators.changelog import WEIGHT, explode_weights
from livetally.operators.sequences import Sequences
from livetally.plans.replay import BY_DELIVERY, INTERLEAVED, positioned
from livetally.plans.revenue import LINE_DETAILS
from livetally.session import run_concurrently
from livetally.sources.change_lines import book_records, get_malformed_lines, parse_book
from livetally.sources.feeds import FEED_ORIGIN_COLUMNS, read_feed
from livetally.storage.published import publish, publish_table
from livetally.storage.scratch import materialize
from livetally.storage.text import read_ordered_text, write_ordered_text


def _read_feeds(spark: SparkSession, tables_dir: str) -> Book:
    return Book.of(lambda relation: read_feed(spark, tables_dir, relation))


def _publish_updates(
    updates_df: DataFrame,
    order: Sequence[str],
    parsed_df: DataFrame,
    output_dir: str | None,
) -> str:
    """Publish updates to ``text``, sorted by group and ``order``, and malformed lines to ``quarantine``."""

    def write_outputs(target_dir: str) -> None:
        write_updates = partial(
            write_ordered_text,
            updates_df,
            format_result(),
            f"{target_dir}/text",
            [*GROUP_KEYS, *order],
        )
        write_quarantine = partial(
            get_malformed_lines(parsed_df, FEED_ORIGIN_COLUMNS).write.parquet,
            f"{target_dir}/quarantine",
        )
        run_concurrently(updates_df.sparkSession, [write_updates, write_quarantine])

    return publish(updates_df.sparkSession, output_dir, write_outputs)


def _replay_updates(
    spark: SparkSession, tables_dir: str, output_dir: str | None, view: RevenueView
) -> tuple[DataFrame, str]:
    """Publish the running total after each record that changes it; return the updates and output path."""
    parsed_df = materialize(parse_book(_read_feeds(spark, tables_dir), view))
    totals_df = BY_DELIVERY.timeline(
        book_records(parsed_df).map(positioned)
    ).running_totals()
    updates_df = materialize(
        totals_df.selectExpr(*BY_DELIVERY.position, *GROUP_KEYS, "revenue")
    )
    return updates_df, _publish_updates(
        updates_df, BY_DELIVERY.position, parsed_df, output_dir
    )


def order_revenue_update_text(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Replay the feeds and publish one text line for each total that each record changes."""
    updates_df, _ = _replay_updates(spark, tables_dir, output_dir, view)
    result_df = updates_df.selectExpr(
        BY_DELIVERY.source, "line_id", *GROUP_KEYS, "revenue"
    )
    return result_df.withColumn("result_line", format_result())


def read_latest_totals(
    spark: SparkSession, text_dir: str, by_order: bool = False
) -> DataFrame:
    """Return each group's latest ``revenue`` and update count from a job's text output.

    Groups whose last line is a tombstone are excluded. Jobs that aggregate by liveness keep one
    total per order, regardless of date and priority, so read their output with ``by_order=True``.
    """
    lines_df = read_ordered_text(spark, text_dir).withColumn(
        "total", parse_result("line")
    )
    grouped = lines_df.groupBy(
        *(f"total.{key}" for key in (GROUP_KEYS[:1] if by_order else GROUP_KEYS))
    )
    latest_df = grouped.agg(
        F.expr("max_by(total, place) AS last"), F.expr("count(*) AS n_updates")
    )
    return latest_df.filter("last.valid").select("last.*", "n_updates").drop("valid")


def result_text_compact(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Replay the feeds into a text log, read it back, and publish each group's latest total."""
    _, published_dir = _replay_updates(spark, tables_dir, None, view)
    return publish_table(read_latest_totals(spark, f"{published_dir}/text"), output_dir)


def _with_delivery_progress(parsed_df: DataFrame, feeds: Book) -> DataFrame:
    """Add ``turn``, each parsed line's offset from the start of its feed's delivery."""
    delivery_keys = ["relation", "delivery"]
    first_ids_df = materialize(
        feeds.tagged().groupBy(*delivery_keys).agg(F.expr("min(line_id) AS first_id"))
    )
    return parsed_df.join(first_ids_df, delivery_keys).selectExpr(
        *parsed_df.columns, "line_id - first_id AS turn"
    )


def order_revenue_emission_trace(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Publish an updated total for each joined line item that is inserted or retracted.

    The feeds are interleaved round-robin, one line at a time. A parent record that affects multiple
    line items emits a total after each one. ``emission_no`` is the sequence number within a group.
    """
    feeds = _read_feeds(spark, tables_dir)
    parsed_df = materialize(parse_book(feeds, view))
    records = book_records(_with_delivery_progress(parsed_df, feeds)).map(positioned)
    timeline = INTERLEAVED.timeline(records, LINE_DETAILS, amounts=())
    changes_df = materialize(explode_weights(timeline.joined_changes()))
    sort_columns = [*INTERLEAVED.position, *LINE_DETAILS, "copy"]
    totals_df = Sequences.of(changes_df, GROUP_KEYS, sort_columns).scan(
        changes_df.selectExpr("*", f"{LINE_REVENUE} AS line_revenue"),
        running={
            "emission_no": "1",
            "revenue": f"{WEIGHT} * line_revenue",
            "n_live": WEIGHT,
        },
    )
    trace_df = totals_df.selectExpr(
        *GROUP_KEYS,
        "emission_no",
        INTERLEAVED.source,
        *FEED_ORIGIN_COLUMNS,
        f"if({WEIGHT} < 0, 'DELETE', 'INSERT') AS op",
        *LINE_DETAILS,
        "line_revenue",
        "revenue",
        "n_live",
    )
    trace_df = materialize(trace_df)
    _publish_updates(trace_df, ["emission_no"], parsed_df, output_dir)
    return trace_df.withColumn("result_line", format_result())
