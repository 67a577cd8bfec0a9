"""End-to-end streaming job that turns change files into a result table and text output."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from livetally.functions.result_text import format_result
from livetally.model import DEFAULT_VIEW, RELATIONS, Book, Relation, RevenueView
from livetally.operators.changelog import union_all
from livetally.plans.maintained import changed_totals, result_table
from livetally.session import run_concurrently
from livetally.sources.change_files import (
    FILE_ORIGIN_COLUMNS,
    ChangeFiles,
    write_change_files,
)
from livetally.sources.change_lines import (
    book_records,
    get_malformed_lines,
    raise_on_malformed,
)
from livetally.sources.feeds import read_feed, stream_feed
from livetally.storage.folders import HadoopPath, NumberedFolders
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import materialize, scratch_dir
from livetally.streaming.runner import Flow, RunReport, run_flows

_QUARANTINE_SCHEMA = (
    "source string, file string, raw_line string, bad_column string, reason string"
)


def write_totals(
    merged_df: DataFrame, batch: Batch, valid_condition: str = "true"
) -> None:
    """Write a batch's changed totals under ``text``; ``valid_condition`` is a SQL predicate."""
    text_dirs = NumberedFolders(batch.folder.spark, f"{batch.folder.path}/text")
    text_dirs.commit(
        batch.number, merged_df.select(format_result(valid=valid_condition)).write.text
    )


class RevenueStream:
    """Incrementally maintains each order's unshipped revenue as change files arrive.

    Writes to ``output_dir``: the ``result`` table, each batch's changed totals as ``text`` (0.00
    for a group that became empty), and malformed lines as ``quarantine``. With ``strict``, a
    malformed line fails the run before its batch writes anything.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: ChangeFiles,
        output_dir: str | None,
        view: RevenueView = DEFAULT_VIEW,
        strict: bool = False,
    ):
        self.files = files
        self.view = view
        self.strict = strict
        self.folder = JobDirectory(spark, output_dir, "revenue-stream", **asdict(view))
        self.result = result_table(self.folder)
        self.quarantine = self.folder.append_table("quarantine", _QUARANTINE_SCHEMA)

    def run(self) -> RunReport:
        """Process the files that no previous run has read."""
        lines_df = self.files.stream(self.folder.spark, self.view)
        return run_flows(self.folder, Flow(lines_df, self._apply))

    def _apply(self, lines_df: DataFrame, batch: Batch) -> None:
        parsed_df = materialize(lines_df, self.folder.spark)
        if self.strict:
            raise_on_malformed(get_malformed_lines(parsed_df, FILE_ORIGIN_COLUMNS))

        def quarantine_malformed_lines() -> None:
            self.quarantine.append(
                get_malformed_lines(parsed_df, FILE_ORIGIN_COLUMNS), batch.number
            )

        def update_totals() -> None:
            merged_df = self.result.merge(
                changed_totals(book_records(parsed_df), batch), batch.number
            )
            write_totals(merged_df, batch)

        run_concurrently(self.folder.spark, [update_totals, quarantine_malformed_lines])


def _create_feed_job(
    spark: SparkSession, output_dir: str | None, view: RevenueView
) -> RevenueStream:
    output_dir = output_dir or scratch_dir(spark, "revenue-stream")
    return RevenueStream(
        spark, ChangeFiles.under(f"{output_dir}/input"), output_dir, view
    )


def _convert_new_feed_files(
    job: RevenueStream, tables_dir: str, consumer_name: str, only: str = "true"
) -> None:
    """Convert feed files that ``consumer_name`` has not yet read into change files for the job.

    Progress is checkpointed per file, so each line is converted once, even if its delivery is late.
    """
    spark = job.folder.spark

    def build_flow(relation: Relation, path: str) -> Flow:
        HadoopPath(spark, path).make_folder()
        landing_dirs = NumberedFolders(spark, path, label=consumer_name)

        def write_batch(lines_df: DataFrame, batch: Batch) -> None:
            landing_dirs.commit(batch.number, partial(write_change_files, lines_df))

        lines_df = (
            stream_feed(spark, tables_dir, relation).filter(only).select("raw_line")
        )
        return Flow(lines_df, write_batch, f"{consumer_name}-{relation.name}")

    run_flows(job.folder, *map(build_flow, RELATIONS, job.files), may_poll=False)


def order_revenue_stream_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Convert the archived feeds to change files, stream them, and return the final result."""
    job = _create_feed_job(spark, output_dir, view)
    _convert_new_feed_files(job, tables_dir, "drop")
    job.run()
    return job.result.read()


def order_revenue_resume_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
    stop_after: int = 6,
) -> DataFrame:
    """Stream deliveries up to ``stop_after``, resume with the rest, and return both results.

    The first run is finalized once a later delivery exists. Its result is then frozen, and any data
    that lands afterwards is processed by the second run.
    """
    job_dir = JobDirectory(spark, output_dir, "revenue-resume", stop_after=stop_after)
    first_run_marker = HadoopPath(spark, f"{job_dir.path}/first_run_end")
    first_job, resumed_job = (
        _create_feed_job(spark, f"{job_dir.path}/stream", view) for _ in range(2)
    )
    resume_filter = f"delivery > {stop_after}"

    _convert_new_feed_files(first_job, tables_dir, "early", only=f"NOT {resume_filter}")
    if first_run_marker.exists():
        last_batch_id = int(first_run_marker.read_text())
    else:
        first_job.run()
        last_batch_id = first_job.result.last_batch()
        if (
            not Book.of(partial(read_feed, spark, tables_dir))
            .tagged()
            .filter(resume_filter)
            .isEmpty()
        ):
            first_run_marker.write_text(str(last_batch_id))
    if first_run_marker.exists():
        _convert_new_feed_files(resumed_job, tables_dir, "later", only=resume_filter)
        resumed_job.run()

    results = enumerate(
        [first_job.result.read(last_batch_id), resumed_job.result.read()], start=1
    )
    return union_all(
        df.selectExpr(f"{run_no} AS run_no", "*") for run_no, df in results
    )
