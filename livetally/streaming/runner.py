"""Run a job's streaming queries, checkpointing their progress in the job directory."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from livetally.operators.lookup import IN_FILTER_PUSHDOWN_CONF
from livetally.session import is_local, unless_chosen
from livetally.settings import POLL_SECONDS
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class Flow(NamedTuple):
    """A streaming DataFrame and its micro-batch handler; ``name`` identifies its checkpoint."""

    rows: DataFrame
    apply: Callable[[DataFrame, Batch], object]
    name: str = "main"
    output_mode: str = "append"


class RunReport(NamedTuple):
    """The number of batches a run processed and its elapsed time."""

    batches: int
    seconds: float


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default config for a stream's cloned session, with RocksDB as the state store."""
    defaults = {**_ROCKSDB_STATE_CONF, **IN_FILTER_PUSHDOWN_CONF}
    if is_local(spark):
        # Each partition opens its own state store, and Spark would not coalesce small partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def run_flows(job_dir: JobDirectory, *flows: Flow, may_poll: bool = True) -> RunReport:
    """Run streams from their checkpoints until their input is exhausted or they are stopped.

    The queries appear in ``spark.streams`` and report to its listeners. If one fails, the others are
    stopped and its error is raised. If ``may_poll`` is false, they always terminate once caught up.
    """
    start_time = time.monotonic()
    poll_seconds = may_poll and POLL_SECONDS.of(job_dir.spark)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    processed_batch_ids: list[int] = []
    errors: list[Exception] = []

    def start_query(flow: Flow) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with scratch_scope(), unless_chosen(
                    job_dir.spark, IN_FILTER_PUSHDOWN_CONF
                ):
                    flow.apply(batch_df, Batch(job_dir, batch_id))
            except Exception as error:
                errors.append(error)
                raise
            processed_batch_ids.append(batch_id)

        writer = flow.rows.writeStream.outputMode(flow.output_mode).trigger(**trigger)
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=job_dir.checkpoint(flow.name)
        )

    queries: list[StreamingQuery] = []
    try:
        with _start_lock, unless_chosen(
            job_dir.spark, _get_state_store_defaults(job_dir.spark)
        ):
            queries.extend(map(start_query, flows))
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    except StreamingQueryException as query_error:
        # Spark propagates Python errors only as text, so re-raise the original exception.
        if errors:
            raise errors[0] from query_error
        raise
    finally:
        for query in queries:
            query.stop()

    report = RunReport(len(processed_batch_ids), time.monotonic() - start_time)
    logger.info("%s applied %d batches in %.3f s", job_dir.job, *report)
    return report
