"""Load raw feed lines into typed change tables, and quarantine malformed lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.money import LINE_REVENUE
from livetally.model import CUSTOMER, LINEITEM, ORDER, RELATIONS, Relation
from livetally.operators.changelog import union_all
from livetally.operators.lookup import KeySet
from livetally.session import run_concurrently
from livetally.sources.change_lines import (
    decode_lines,
    get_malformed_lines,
    parse_lines,
)
from livetally.sources.feeds import (
    FEED_ORDER,
    FEED_ORIGIN_COLUMNS,
    read_feed,
    get_record_schema,
)
from livetally.storage.job_folder import JobDirectory
from livetally.storage.published import publish_table
from livetally.storage.scratch import materialize


def decode_customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the well-formed customer lines into typed, signed records."""
    return decode_lines(read_feed(spark, tables_dir, CUSTOMER), CUSTOMER)


def decode_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the well-formed order lines into typed, signed records."""
    return decode_lines(read_feed(spark, tables_dir, ORDER), ORDER)


def decode_lineitem_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the well-formed line item lines into typed, signed records with their revenue."""
    records = decode_lines(read_feed(spark, tables_dir, LINEITEM), LINEITEM)
    return records.selectExpr("*", f"{LINE_REVENUE} AS line_revenue")


def feed_rejects(feed: DataFrame, relation: Relation) -> DataFrame:
    """Return the malformed lines of a batch or streaming feed."""
    return get_malformed_lines(
        relation.tag(parse_lines(feed, relation, relation.core)), FEED_ORIGIN_COLUMNS
    )


def feed_quarantine(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every malformed line with its first parse error, so it can be fixed and resent."""
    rejects = (feed_rejects(read_feed(spark, tables_dir, r), r) for r in RELATIONS)
    return publish_table(union_all(rejects), output_dir)


def _check_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    def validate_lines(relation: Relation) -> DataFrame:
        parsed = parse_lines(
            read_feed(spark, tables_dir, relation), relation, relation.core
        )
        return parsed.selectExpr(
            f"'{relation.feed}' AS source",
            "delivery",
            "nvl2(bad_column, line_id, NULL) AS bad_id",
        )

    deliveries = union_all(map(validate_lines, RELATIONS)).groupBy("source", "delivery")
    return deliveries.agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count(bad_id) AS n_malformed"),
        F.expr("min(bad_id) AS first_bad_line_id"),
        F.expr("if(count(bad_id) = 0, 'loaded', 'refused') AS status"),
    )


def feed_strict_load(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only fully valid deliveries into typed change tables, and report on every delivery.

    One malformed line rejects that feed's whole delivery. Each feed has an upsert table under
    ``output_dir``. In a single commit, a run replaces deliveries whose line count differs from the
    stored count, and deletes those invalidated by a later file. The load is therefore idempotent,
    and a delivery that was repaired or completed is picked up by the next run.
    """
    job_dir = JobDirectory(spark, output_dir, "strict-load")
    validation_df = materialize(_check_deliveries(spark, tables_dir))

    def load_feed(relation: Relation) -> DataFrame:
        table = job_dir.upsert_table(
            relation.name, get_record_schema(relation), FEED_ORDER
        )
        stored_counts = table.read().groupBy("delivery").count()
        comparison_df = validation_df.filter(f"source = '{relation.feed}'").join(
            stored_counts, "delivery", "left"
        )
        changed = materialize(
            comparison_df.filter("if(status = 'loaded', n_lines, 0) != nvl(count, 0)")
        )
        if not changed.isEmpty():
            accepted_keys = KeySet(
                changed.filter("status = 'loaded'").select("delivery")
            )
            lines = accepted_keys.exactly("delivery")(
                read_feed(spark, tables_dir, relation)
            )
            stale_filter = KeySet(
                changed.filter("count > 0").select("delivery")
            ).exactly("delivery")
            table.replace(
                decode_lines(lines, relation), table.last_batch() + 1, stale_filter
            )
        return table.read().selectExpr(f"'{relation.feed}' AS source", "delivery")

    tables = run_concurrently(
        spark, (partial(load_feed, relation) for relation in RELATIONS)
    )
    loaded_counts = union_all(tables).groupBy("source", "delivery").count()
    report = validation_df.join(loaded_counts, ["source", "delivery"], "left")
    return report.selectExpr(*validation_df.columns, "nvl(count, 0) AS n_loaded")
