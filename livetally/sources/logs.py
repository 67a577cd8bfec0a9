"""Change logs: one typed row per delivered record.

``change_id`` is a change's sequence number in its log; rows that share it are duplicate deliveries.
``changed_at`` is the event time at the source and ``arrived_at`` is the time of first arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from livetally.model import Book, Relation
from livetally.operators.changelog import WEIGHT
from livetally.sources.files import read_table, stream_table

# Only an op of exactly DELETE is a delete. Any other value, including null, is an insert.
IS_DELETE = "op <=> 'DELETE'"

# The order in which a log's records are applied.
ARRIVAL_ORDER = ("arrived_at", "change_id")

ARRIVAL_DAY = "date(arrived_at) AS arrival_day"


def get_log_schema(relation: Relation) -> str:
    envelope = "change_id bigint, changed_at timestamp_ntz, arrived_at timestamp_ntz, op string"
    return f"{envelope}, {relation.schema()}"


def read_log(spark: SparkSession, tables_dir: str, relation: Relation) -> DataFrame:
    return read_table(spark, tables_dir, relation.log, get_log_schema(relation))


def stream_log(spark: SparkSession, tables_dir: str, relation: Relation) -> DataFrame:
    return stream_table(spark, tables_dir, relation.log, get_log_schema(relation))


def source_column_expr(relation: Relation) -> str:
    """Return the SQL expression for ``source``, which identifies the log in multi-log reports."""
    return f"'{relation.log}' AS source"


def valid_record_condition(relation: Relation) -> str:
    """Return a SQL predicate that requires all core columns to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in relation.core)


def to_signed_records(
    log: DataFrame, relation: Relation, extra: Sequence[str] = ()
) -> DataFrame:
    """Return valid records with ``change_id``, the ``extra`` and core columns, and ``weight``."""
    weight_expr = f"if({IS_DELETE}, -1, 1) AS {WEIGHT}"
    return log.filter(valid_record_condition(relation)).selectExpr(
        "change_id", *extra, *relation.core, weight_expr
    )


def deduplicate_signed_records(
    log: DataFrame, relation: Relation, extra: Sequence[str] = ()
) -> DataFrame:
    """Apply ``to_signed_records`` to a batch log and drop duplicate deliveries.

    Duplicates are identified by ``change_id``, never by content alone, because inserting, deleting
    and reinserting the same row are three distinct changes.
    """
    # Unlike dropDuplicates() on the id, distinct() lets later filters be pushed down to the scan.
    return to_signed_records(log, relation, extra).distinct()


def read_changes(
    spark: SparkSession, tables_dir: str, relation: Relation, extra: Sequence[str] = ()
) -> DataFrame:
    return deduplicate_signed_records(
        read_log(spark, tables_dir, relation), relation, extra
    )


def read_book(
    spark: SparkSession, tables_dir: str, extra: Sequence[str] = (), only: str = "true"
) -> Book:
    """Read deduplicated, signed changes from all three logs, filtered by SQL predicate ``only``."""
    logs = Book.of(lambda relation: read_log(spark, tables_dir, relation).filter(only))
    return logs.map(
        lambda log, relation: deduplicate_signed_records(log, relation, extra)
    )
