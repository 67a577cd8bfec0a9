"""End-to-end liveness job: emit a total after every change and a warning for each duplicate order.

Each batch is replayed on top of the state from earlier batches. If it contains late lines, the
already applied lines that sort after them are retracted using a journal and replayed with it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.result_text import format_result
from livetally.model import (
    DEFAULT_VIEW,
    GROUP_KEYS,
    LINEITEM,
    ORDER,
    RELATIONS,
    TOTAL_TYPE,
    Book,
    Relation,
    RevenueView,
)
from livetally.operators.changelog import WEIGHT, negate_changes, net, union_all
from livetally.operators.incremental import (
    StoredSet,
    read_journal_after,
    from_first_filter,
)
from livetally.plans.liveness import (
    POSITION_COLUMNS,
    get_state_deltas,
    liveness_updates,
    member_changes,
    empty_members,
    with_held_since,
)
from livetally.plans.maintained import RESULT_SCHEMA, update_book
from livetally.plans.replay import BY_DELIVERY, positioned
from livetally.plans.revenue import ORDER_DETAILS, Grain, with_line_revenue
from livetally.session import run_concurrently
from livetally.sources.change_files import (
    FILE_ORIGIN_COLUMNS,
    ChangeFiles,
    with_line_numbers,
)
from livetally.sources.change_lines import (
    book_records,
    get_malformed_lines,
    parse_book,
    raise_on_malformed,
)
from livetally.sources.feeds import FEED_ORIGIN_COLUMNS, stream_feed
from livetally.storage.folders import NumberedFolders
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import materialize
from livetally.storage.text import write_ordered_text
from livetally.streaming.runner import Flow, RunReport, run_flows

logger = logging.getLogger(__name__)

_STATE_GRAIN = Grain(order=(*ORDER_DETAILS, "since"))
_MAX_LOGGED_WARNINGS = 10


class LivenessJob:
    """Writes an order's new total after every change, without double counting resent records.

    ``lines`` is a stream from ``parse_book``, with ``delivery`` and ``line_id``. Lines are applied
    by delivery, then relation (customers, orders, line items), then ID. ``output_dir`` contains the
    ``updates`` table, changed totals in ``text``, one line per duplicate order in ``warnings``, and
    malformed lines in ``quarantine``. With ``strict``, a malformed line fails the run instead.

    After a late line, the table is corrected as if the line had arrived in order. The text output
    is append-only, so it re-emits the totals from that line onward.
    """

    origin: Sequence[str] = FEED_ORIGIN_COLUMNS

    def __init__(
        self,
        lines: DataFrame,
        output_dir: str | None,
        view: RevenueView = DEFAULT_VIEW,
        strict: bool = False,
    ):
        self.lines = lines
        self.strict = strict
        self.spark = lines.sparkSession
        self.folder = JobDirectory(
            self.spark,
            output_dir,
            "liveness-revenue",
            origin=self.origin,
            **asdict(view),
        )
        dtypes = dict(lines.dtypes)
        position_ddl = f"delivery {dtypes['delivery']}, line_id {dtypes['line_id']}"
        self.updates = self.folder.upsert_table(
            "updates",
            f"{position_ddl}, relation_rank int, {RESULT_SCHEMA}, duplicate boolean, "
            f"old_revenue {TOTAL_TYPE}, old_n_live bigint",
            [*POSITION_COLUMNS, "l_orderkey"],
        )
        # The journal records each applied line and the state it replaced. Retractions cancel them.
        core_columns = [name for relation in RELATIONS for name in relation.core]
        self._journal = self.folder.state(
            "journal",
            f"{position_ddl}, relation_rank int, relation string, deletes boolean, {WEIGHT} bigint, "
            f"held_since struct<{position_ddl}>, {', '.join(r.schema(r.core) for r in RELATIONS)}",
            [*POSITION_COLUMNS, "relation", "deletes", "held_since", *core_columns],
        )

    def run(self) -> RunReport:
        """Process the input that previous runs have not consumed."""
        return run_flows(self.folder, Flow(self.lines, self._apply))

    def result(self) -> DataFrame:
        """Return a row per input line and order that it duplicated or changed ``n_live`` for."""
        return self.updates.read().selectExpr(
            BY_DELIVERY.source, "line_id", *GROUP_KEYS, "revenue", "n_live", "duplicate"
        )

    def _apply(self, lines: DataFrame, batch: Batch) -> None:
        parsed = materialize(lines, self.spark)
        rejects = get_malformed_lines(parsed, self.origin)
        if self.strict:
            raise_on_malformed(rejects)
        quarantine = self.folder.append_table("quarantine", rejects.schema)
        records = book_records(parsed).map(positioned).tagged()
        write_rejects = partial(quarantine.append, rejects, batch.number)
        run_concurrently(
            self.spark, [partial(self._update, records, batch), write_rejects]
        )

    def _update(self, records: DataFrame, batch: Batch) -> None:
        live_sets = {
            relation: StoredSet(
                batch, relation.name, empty_members(records, relation), relation.core
            )
            for relation in (ORDER, LINEITEM)
        }
        # Derive everything else from the committed journal so that retries are consistent with it.
        entries = self._journal.add(
            self._entries(records, live_sets, batch), batch.number
        )
        applied, retracted = (
            Book.untag(entries.filter(f"{WEIGHT} = {sign}")) for sign in (1, -1)
        )

        def update_set(relation: Relation) -> None:
            applied_changes = member_changes(applied[relation.rank], relation)
            retracted_changes = member_changes(retracted[relation.rank], relation)
            live_sets[relation].add(
                applied_changes.unionByName(negate_changes(retracted_changes))
            )

        def write_outputs() -> None:
            updates = materialize(
                liveness_updates(_update_state_and_get_steps(applied, retracted, batch))
            )
            replay_filter = from_first_filter(entries, POSITION_COLUMNS)
            writes = [
                partial(self.updates.replace, updates, batch.number, replay_filter),
                partial(
                    _write_changed_totals,
                    updates,
                    self.updates.read(batch.previous, replay_filter),
                    batch,
                ),
                partial(_write_duplicate_warnings, updates, batch),
            ]
            run_concurrently(self.spark, writes)

        run_concurrently(
            self.spark,
            [write_outputs, *(partial(update_set, relation) for relation in live_sets)],
        )

    def _entries(
        self, records: DataFrame, live_sets: dict[Relation, StoredSet], batch: Batch
    ) -> DataFrame:
        """Return new journal entries and retractions (weight -1) of those late lines invalidate."""
        newer_entries = read_journal_after(
            records, self._journal, POSITION_COLUMNS, batch
        )
        replayed = Book.untag(union_all([records, newer_entries.drop("held_since")]))

        def with_prior_state(rows: DataFrame, relation: Relation) -> DataFrame:
            if relation not in live_sets:
                return rows
            retractions = negate_changes(
                member_changes(relation.pick(newer_entries), relation)
            )
            members = union_all([live_sets[relation].members_like(rows), retractions])
            return with_held_since(
                rows, net(members, [*relation.core, "since"]), relation
            )

        entries = (
            replayed.map(with_prior_state)
            .tagged()
            .withColumn(WEIGHT, F.lit(1).cast("long"))
        )
        return union_all([entries, negate_changes(newer_entries)])


class ChangeFileLivenessJob(LivenessJob):
    """A liveness job over three change files or directories, applied in file and line order."""

    origin = FILE_ORIGIN_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        files: ChangeFiles,
        output_dir: str | None,
        view: RevenueView = DEFAULT_VIEW,
        strict: bool = False,
    ):
        super().__init__(files.stream_deliveries(spark, view), output_dir, view, strict)

    def _apply(self, lines: DataFrame, batch: Batch) -> None:
        super()._apply(with_line_numbers(lines), batch)


def _update_state_and_get_steps(applied: Book, retracted: Book, batch: Batch) -> Book:
    """Update the state and return the batch's deltas with the affected orders' opening balances."""
    deltas = get_state_deltas(applied)
    retractions = get_state_deltas(retracted).map(lambda rows, _: negate_changes(rows))
    changes = Book(*map(DataFrame.unionByName, deltas, retractions))
    state = update_book(changes, _STATE_GRAIN, batch, touched=changes).stored
    if state is None:
        return with_line_revenue(deltas)

    def add_opening_balances(rows: DataFrame, relation: Relation) -> DataFrame:
        prior_state = union_all(
            [state[relation.rank], with_line_revenue(retractions)[relation.rank]]
        )
        sum_columns = ["revenue"] if relation is LINEITEM else []
        return union_all(
            [rows, net(prior_state, _STATE_GRAIN.identity(relation), sum_columns)]
        )

    return with_line_revenue(deltas).map(add_opening_balances)


def _write_changed_totals(
    updates: DataFrame, replaced: DataFrame, batch: Batch
) -> None:
    """Write the changed totals, re-emitting the prior total for orders with only retractions."""
    totals, emitted = (
        rows.filter("n_live != old_n_live") for rows in (updates, replaced)
    )
    retracted = emitted.join(
        totals.select("l_orderkey").distinct(), "l_orderkey", "left_anti"
    )
    prior_total = f"struct({', '.join(ORDER_DETAILS)}, old_revenue AS revenue)"
    first_total = F.expr(
        f"min_by({prior_total}, struct({', '.join(POSITION_COLUMNS)})) AS first"
    )
    restored = (
        retracted.groupBy("l_orderkey").agg(first_total).select("l_orderkey", "first.*")
    )
    lines = union_all([totals, restored])
    NumberedFolders(batch.folder.spark, f"{batch.folder.path}/text").commit(
        batch.number,
        partial(
            write_ordered_text,
            lines,
            format_result(),
            order=["l_orderkey", *POSITION_COLUMNS],
        ),
    )


def _write_duplicate_warnings(updates: DataFrame, batch: Batch) -> None:
    """Write a warning for each duplicate, and log the first few."""
    duplicates = updates.filter("duplicate").selectExpr("*", BY_DELIVERY.source)
    warnings = duplicates.selectExpr(
        "format_string('duplicate order %d at %s line %s', l_orderkey, source, string(line_id))"
    )
    spark = batch.folder.spark
    warning_dirs = NumberedFolders(spark, f"{batch.folder.path}/warnings")
    path = warning_dirs.commit(batch.number, warnings.write.text)
    for (warning,) in warnings.take(_MAX_LOGGED_WARNINGS):
        logger.warning("%s; all warnings are in %s", warning, path)


def order_revenue_liveness_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Run the liveness job on the feeds, emitting per-change totals and duplicate warnings."""
    feeds = Book.of(partial(stream_feed, spark, tables_dir, in_order=True))
    job = LivenessJob(parse_book(feeds, view), output_dir, view)
    job.run()
    return job.result()
