"""Incremental daily merges into a stored revenue table.

New log files are read once into a journal of net records per day, and each day is merged from the
journal. Late records for an already merged day trigger reprocessing: one step rolls back that day
and all later days, which are then merged again. The plan is persisted before any step runs, so
after a crash the next run resumes exactly the same steps.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from livetally.model import DEFAULT_VIEW, GROUP_KEYS, RELATIONS, Book, RevenueView
from livetally.operators.changelog import WEIGHT, negate_changes, net
from livetally.operators.lookup import IN_FILTER_PUSHDOWN_CONF
from livetally.plans.maintained import changed_totals, result_table
from livetally.session import unless_chosen
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import scratch_scope
from livetally.streaming.log_streams import apply_changes, stream_records

_RECORD_COLUMNS = [
    "day",
    "relation",
    *(name for relation in RELATIONS for name in relation.core),
]
_JOURNAL_SCHEMA = ", ".join(
    [
        "day date, relation string",
        *(r.schema(r.core) for r in RELATIONS),
        f"{WEIGHT} bigint",
    ]
)
_PLAN_SCHEMA = "number int, day date, takes_back boolean, through int"


class _MergeStep(NamedTuple):
    """A merge of ``day`` as of journal batch ``through``, or a rollback from that day onward."""

    number: int
    day: date
    takes_back: bool
    through: int


class _DailyMerge:
    def __init__(self, job_dir: JobDirectory, last_day: date):
        self.folder = job_dir
        self.last_day = last_day
        self.journal = job_dir.state("journal", _JOURNAL_SCHEMA, _RECORD_COLUMNS)
        self.plans = job_dir.append_table("plans", _PLAN_SCHEMA)
        self.result = result_table(job_dir)
        # Safe to collect: there are only a few steps per calendar day.
        self.steps = sorted(_MergeStep(*row) for row in self.plans.read().collect())

    def take_in(self, changes: Book, batch: Batch) -> None:
        added = self.journal.add(net(changes.tagged(), _RECORD_COLUMNS), batch.number)
        is_planned = bool(self.steps) and self.steps[-1].through == batch.number
        if not is_planned:
            self.plan(batch.number, added.selectExpr("min(day)").first()[0])
        self.carry_out()

    def plan(self, batch_id: int, first_new_day: date | None = None) -> None:
        """Persist the steps that bring the result up to date with journal batch ``batch_id``."""
        last_merged_day = self.steps[-1].day if self.steps else None
        pending_filter = (
            f"day > DATE '{last_merged_day}'" if last_merged_day else "true"
        )
        steps, days = [], set()
        if last_merged_day and first_new_day and first_new_day <= last_merged_day:
            pending_filter = f"day >= DATE '{first_new_day}'"
            steps.append((first_new_day, True, batch_id - 1))
            days.update(step.day for step in self.steps if step.day >= first_new_day)
        pending_filter += (
            f" AND day <= DATE '{max(self.last_day, last_merged_day or date.min)}'"
        )
        pending_days = (
            self.journal.signed_rows(batch_id)
            .filter(pending_filter)
            .select("day")
            .distinct()
        )
        days.update(day for (day,) in pending_days.collect())
        steps += [(day, False, batch_id) for day in sorted(days)]
        if planned := [
            _MergeStep(n, *step) for n, step in enumerate(steps, start=len(self.steps))
        ]:
            values_sql = ", ".join(
                "({}, DATE '{}', {}, {})".format(*step) for step in planned
            )
            plan_df = (
                self.folder.spark.sql(f"VALUES {values_sql}")
                .toDF(*_MergeStep._fields)
                .coalesce(1)
            )
            self.plans.append(plan_df, planned[0].number)
            self.steps += planned

    def carry_out(self) -> None:
        for step in self.steps[self.result.last_batch() + 1 :]:
            end_day = self.steps[step.number - 1].day if step.takes_back else step.day
            records = self.journal.signed_rows(step.through)
            records = records.filter(
                f"day BETWEEN DATE '{step.day}' AND DATE '{end_day}'"
            )
            changes = Book.untag(
                negate_changes(records) if step.takes_back else records
            )
            with scratch_scope(), unless_chosen(
                self.folder.spark, IN_FILTER_PUSHDOWN_CONF
            ):
                totals = changed_totals(changes, Batch(self.folder, step.number))
                self.result.merge(totals, step.number)

    def merges(self) -> DataFrame:
        """Return the changes made by the latest merge of each day."""
        latest_steps = {
            step.day: step.number for step in self.steps if not step.takes_back
        }
        map_entries = (
            ", ".join(f"{number}, '{day}'" for day, number in latest_steps.items())
            or "0, NULL"
        )
        return self.result.changes.read_batches(
            list(latest_steps.values()), numbered=True
        ).selectExpr(
            f"date(map({map_entries})[batch]) AS merge_day",
            *GROUP_KEYS,
            "action",
            "revenue",
            "n_live",
        )


def order_revenue_daily_merge(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
    last_day: date = date.max,
) -> DataFrame:
    """Merge each day's changes into the stored result, and return every merged day's actions.

    Late records are never dropped. Records after ``last_day`` are deferred to a later run, which
    avoids merging an incomplete day twice.
    """
    job_dir = JobDirectory(spark, output_dir, "daily-merge", **asdict(view))
    job = _DailyMerge(job_dir, last_day)
    job.carry_out()
    records = stream_records(
        job_dir, tables_dir, view, extra=["date(arrived_at) AS day"]
    )
    apply_changes(job_dir, records, job.take_in)
    # Days deferred by an earlier run may be due even if there are no new files.
    job.plan(job.journal.last_batch())
    job.carry_out()
    return job.merges()
