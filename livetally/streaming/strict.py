"""Revenue with set semantics, for sources that send duplicate inserts or unmatched deletes.

Orders and line items are treated as sets: a row is stored once if its latest record is an insert. A
customer is live while its inserts outnumber its deletes, and its stored orders count only then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from livetally.model import (
    DEFAULT_VIEW,
    GROUP_KEYS,
    LINEITEM,
    ORDER,
    Book,
    Relation,
    RevenueView,
)
from livetally.operators.changelog import (
    get_latest_records,
    get_live_rows,
    retractable_sum,
)
from livetally.operators.incremental import set_changes
from livetally.operators.joins import live_semi_join
from livetally.plans.maintained import RESULT_SCHEMA, to_merge_rows, update_book
from livetally.plans.revenue import (
    CUSTOMER_JOIN_KEY,
    ORDER_DETAILS,
    ORDER_JOIN_KEY,
    Grain,
)
from livetally.session import run_concurrently
from livetally.sources.change_lines import book_records, get_malformed_lines, parse_book
from livetally.sources.feeds import (
    FEED_ORDER,
    FEED_ORIGIN_COLUMNS,
    read_feed,
    stream_feed,
)
from livetally.sources.logs import ARRIVAL_ORDER, read_book
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import materialize
from livetally.storage.tables import UpsertTable
from livetally.streaming.log_streams import apply_changes, stream_records
from livetally.streaming.revenue_job import write_totals
from livetally.streaming.runner import Flow, run_flows

_VALUE_COLUMNS = (*ORDER_DETAILS, "revenue", "n_live")


def _compute_state_totals(state: Book, order: Sequence[str], prefix: str) -> DataFrame:
    """Sum the line items in ``state`` and join to the latest inserted order with a live customer."""
    active_orders_df = live_semi_join(
        state.customers, state.orders, CUSTOMER_JOIN_KEY
    ).withColumnsRenamed(ORDER_JOIN_KEY)
    latest_orders_df = get_latest_records(
        get_live_rows(active_orders_df, [*GROUP_KEYS, *order]), ["l_orderkey"], order
    )
    totals_df = retractable_sum(state.lines, ["l_orderkey"], ["revenue"]).filter(
        "n_live > 0"
    )
    return latest_orders_df.join(totals_df, "l_orderkey").selectExpr(
        "l_orderkey", *(f"{name} AS {prefix}_{name}" for name in _VALUE_COLUMNS)
    )


def _compute_changed_totals(
    changes: Book, batch: Batch, order: Sequence[str], source: Callable[[], Book]
) -> DataFrame:
    """Apply a batch to the state in ``order`` and return changed totals via ``to_merge_rows``."""

    def update_set_state(
        relation: Relation, detail_columns: Sequence[str] = ()
    ) -> DataFrame:
        records_df = changes[relation.rank]
        relation_index = relation.rank
        return set_changes(
            records_df,
            relation.core,
            order,
            batch,
            relation.name,
            detail_columns,
            lambda: source()[relation_index],
        )

    set_deltas = run_concurrently(
        batch.folder.spark,
        [partial(update_set_state, ORDER, order), partial(update_set_state, LINEITEM)],
    )
    grain = Grain(order=(*ORDER_DETAILS, *order))
    update = update_book(Book(changes.customers, *set_deltas), grain, batch)
    new_totals_df = _compute_state_totals(update.combined(), order, "new")
    previous_state = update.stored or update.changes.map(lambda df, _: df.limit(0))
    joined_df = _compute_state_totals(previous_state, order, "old").join(
        new_totals_df, "l_orderkey", "full"
    )
    changed_df = joined_df.filter(
        " OR ".join(f"NOT old_{name} <=> new_{name}" for name in _VALUE_COLUMNS)
    )
    detail_exprs = (f"nvl(new_{name}, old_{name}) AS {name}" for name in ORDER_DETAILS)
    return to_merge_rows(changed_df.selectExpr("*", *detail_exprs))


def _get_result_table(job_dir: JobDirectory) -> UpsertTable:
    return job_dir.upsert_table("result", RESULT_SCHEMA, ["l_orderkey"])


def _upsert_totals(
    changes: Book, batch: Batch, order: Sequence[str], source: Callable[[], Book]
) -> None:
    """Upsert changed totals. ``source`` reads all landed records and is called only for late data."""
    totals_df = _compute_changed_totals(changes, batch, order, source)
    write_totals(
        _get_result_table(batch.folder).merge(totals_df, batch.number),
        batch,
        "action != 'delete'",
    )


def order_revenue_strict_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Maintain ``result`` with set semantics, so duplicate inserts are never double-counted.

    A delete removes its row from the state. Changed totals are also written to ``text``, where a
    line marked invalid is the tombstone for an order that became empty. Records are applied in
    arrival order even if they land out of order. Late records are reconciled against the log, so
    log retention must cover the maximum delay.
    """
    job_dir = JobDirectory(spark, output_dir, "strict-revenue", **asdict(view))
    records_df = stream_records(job_dir, tables_dir, view, extra=["arrived_at"])
    read_logs = partial(read_book, spark, tables_dir, ["arrived_at"])
    apply_changes(
        job_dir,
        records_df,
        partial(_upsert_totals, order=ARRIVAL_ORDER, source=read_logs),
    )
    return _get_result_table(job_dir).read()


def order_revenue_strict_feeds(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Maintain ``result`` with set semantics from the feeds, whose redelivered lines have no ID.

    Lines are applied by delivery and ``line_id`` even if they land out of order. Malformed lines
    are written to ``quarantine``.
    """
    job_dir = JobDirectory(spark, output_dir, "strict-feed-revenue", **asdict(view))
    feeds = Book.of(partial(stream_feed, spark, tables_dir))

    def read_all_records() -> Book:
        return book_records(
            parse_book(Book.of(partial(read_feed, spark, tables_dir)), view)
        )

    def upsert_batch(lines_df: DataFrame, batch: Batch) -> None:
        parsed_df = materialize(lines_df, spark)
        malformed_df = get_malformed_lines(parsed_df, FEED_ORIGIN_COLUMNS)
        job_dir.append_table("quarantine", malformed_df.schema).append(
            malformed_df, batch.number
        )
        _upsert_totals(book_records(parsed_df), batch, FEED_ORDER, read_all_records)

    run_flows(job_dir, Flow(parse_book(feeds, view), upsert_batch))
    return _get_result_table(job_dir).read()
