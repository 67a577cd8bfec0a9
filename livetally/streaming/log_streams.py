"""Deduplicated change log streams that deliver each change exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from livetally.model import LINEITEM, RELATIONS, Book, Relation, RevenueView
from livetally.operators.changelog import WEIGHT, union_all
from livetally.operators.lookup import KeySet
from livetally.session import run_concurrently
from livetally.sources.logs import to_signed_records, stream_log
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import materialize
from livetally.streaming.runner import Flow, RunReport, run_flows

# Composite key that uniquely identifies a change across all logs.
CHANGE_ID_COLUMNS = ["change_id", "relation"]


class ChangeDeduplicator:
    """Tracks the IDs of all applied changes to detect duplicates, however late they arrive.

    Unlike streaming ``dropDuplicates``, this combines a batch's duplicates before the shuffle, so
    a heavily duplicated record does not cause task skew.
    """

    def __init__(self, batch: Batch):
        self._batch = batch
        schema = f"change_id bigint, relation string, {WEIGHT} bigint"
        self._ids = batch.folder.state("seen", schema, CHANGE_ID_COLUMNS)

    def first_copies(
        self, records: DataFrame, applied_ids: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate ``records``, dropping any seen in earlier batches or in ``applied_ids``."""
        key_filter = KeySet(records.select("change_id")).at_least("change_id")
        seen_ids = self._ids.signed_rows(self._batch.previous, key_filter)
        if applied_ids is not None:
            seen_ids = union_all([seen_ids, key_filter(applied_ids)])
        return records.distinct().join(seen_ids, CHANGE_ID_COLUMNS, "left_anti")

    def remember(self, changes: DataFrame) -> None:
        self._ids.add(
            changes.selectExpr(*CHANGE_ID_COLUMNS, f"1L AS {WEIGHT}"),
            self._batch.number,
        )


def stream_records(
    job_dir: JobDirectory,
    tables_dir: str,
    view: RevenueView | None = None,
    relations: Sequence[Relation] = RELATIONS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Union the logs into one stream of signed records, tagged by relation and not deduplicated.

    Records outside ``view`` are filtered out at the scan.
    """

    def stream_relation(relation: Relation) -> DataFrame:
        predicate = view.condition(relation) if view else "true"
        log = stream_log(job_dir.spark, tables_dir, relation).filter(predicate)
        return relation.tag(to_signed_records(log, relation, extra))

    return union_all(map(stream_relation, relations))


def apply_changes(
    job_dir: JobDirectory,
    records: DataFrame,
    handler: Callable[[Book, Batch], object],
    applied_ids: DataFrame | None = None,
) -> RunReport:
    """Run a ``stream_records`` stream, calling ``handler`` with each batch's deduplicated changes.

    ``applied_ids`` holds the ``CHANGE_ID_COLUMNS`` of changes applied before the stream started.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicator = ChangeDeduplicator(batch)
        changes = materialize(
            deduplicator.first_copies(batch_df, applied_ids), job_dir.spark
        )
        tasks = [
            partial(handler, Book.untag(changes), batch),
            partial(deduplicator.remember, changes),
        ]
        run_concurrently(job_dir.spark, tasks)

    return run_flows(job_dir, Flow(records, process_batch))


def changelog_dedupe_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate line item changes and append them to the ``changes`` table as signed rows."""
    job_dir = JobDirectory(spark, output_dir, "changelog-dedupe")
    records = stream_records(
        job_dir, tables_dir, relations=[LINEITEM], extra=["arrived_at"]
    )
    table = job_dir.append_table("changes", records.drop("relation").schema)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicator = ChangeDeduplicator(batch)
        deduplicator.remember(
            LINEITEM.tag(
                table.append(deduplicator.first_copies(batch_df), batch.number)
            )
        )

    run_flows(job_dir, Flow(records, append_batch))
    return table.read()
