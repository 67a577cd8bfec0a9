"""Streaming ingestion of raw feed lines into typed change tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.model import RELATIONS, Relation
from livetally.operators.changelog import WEIGHT, union_all
from livetally.plans.feed_loads import feed_rejects
from livetally.session import run_concurrently
from livetally.sources.change_lines import decode_lines
from livetally.sources.feeds import FEED_SCHEMA, get_record_schema, stream_feed
from livetally.storage.job_folder import Batch, JobDirectory
from livetally.streaming.runner import Flow, run_flows


class _FeedTables:
    """One feed's typed table, and its partition of the quarantine table."""

    def __init__(self, job_dir: JobDirectory, relation: Relation):
        self.relation = relation
        self.records = job_dir.append_table(relation.name, get_record_schema(relation))
        self.rejects = job_dir.append_table(
            f"quarantine/source={relation.feed}",
            f"{FEED_SCHEMA}, bad_column string, reason string",
        )

    def append(self, lines: DataFrame, batch: Batch) -> None:
        writes = [
            partial(
                self.records.append, decode_lines(lines, self.relation), batch.number
            ),
            partial(
                self.rejects.append, feed_rejects(lines, self.relation), batch.number
            ),
        ]
        run_concurrently(batch.folder.spark, writes)

    def written_lines(self) -> DataFrame:
        """Return a row per line in either table; rejects have null ``row_key`` and ``weight``."""
        origin = [f"'{self.relation.feed}' AS source", "delivery"]
        records = self.records.read().selectExpr(
            *origin, f"{self.relation.key} AS row_key", WEIGHT
        )
        return union_all([records, self.rejects.read().selectExpr(*origin)])


def feed_ingest_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each feed into a typed table and ``quarantine``, and return counts per delivery."""
    job_dir = JobDirectory(spark, output_dir, "feed-ingest")
    feeds = [_FeedTables(job_dir, relation) for relation in RELATIONS]
    flows = [
        Flow(
            stream_feed(spark, tables_dir, feed.relation),
            feed.append,
            feed.relation.name,
        )
        for feed in feeds
    ]
    run_flows(job_dir, *flows)
    deliveries = union_all(feed.written_lines() for feed in feeds).groupBy(
        "source", "delivery"
    )
    return deliveries.agg(
        F.expr(f"count_if({WEIGHT} > 0) AS n_inserts"),
        F.expr(f"count_if({WEIGHT} < 0) AS n_deletes"),
        F.expr(f"count_if({WEIGHT} IS NULL) AS n_rejected"),
        F.expr("count(DISTINCT row_key) AS n_keys"),
    )
