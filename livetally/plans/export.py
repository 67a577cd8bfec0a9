"""Export change logs as the change files that the revenue jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.model import CUSTOMER, LINEITEM, ORDER, Relation
from livetally.sources.change_lines import encode_line
from livetally.sources.logs import ARRIVAL_DAY, read_log, deduplicate_signed_records
from livetally.storage.published import publish
from livetally.storage.scratch import materialize
from livetally.storage.text import write_ordered_text


def export_log(
    log_df: DataFrame, relation: Relation, output_dir: str | None
) -> DataFrame:
    """Publish a log's changes as text, partitioned by ``arrival_day``, and return the lines.

    When a day's files are read in part-number order, each key's lines are sorted by ``change_id``.
    """
    detail_columns = [name for name in relation.fields if name not in relation.core]
    lines = deduplicate_signed_records(
        log_df, relation, [ARRIVAL_DAY, *detail_columns]
    ).selectExpr(
        relation.key, "change_id", "arrival_day", f"{encode_line(relation)} AS raw_line"
    )
    lines = materialize(lines)

    def write_lines(directory: str) -> None:
        write_ordered_text(
            lines, "raw_line", directory, [relation.key, "change_id"], ["arrival_day"]
        )

    publish(log_df.sparkSession, output_dir, write_lines)
    return lines.drop(relation.key)


def customer_log_to_text(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customer log as change files."""
    return export_log(read_log(spark, tables_dir, CUSTOMER), CUSTOMER, output_dir)


def order_log_to_text(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the order log as change files."""
    return export_log(read_log(spark, tables_dir, ORDER), ORDER, output_dir)


def lineitem_log_to_text(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the line item log as change files."""
    return export_log(read_log(spark, tables_dir, LINEITEM), LINEITEM, output_dir)
