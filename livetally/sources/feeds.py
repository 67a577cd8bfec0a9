"""Feed tables: archived change files, one row per line.

``delivery`` is the sequence number of a file drop, shared across the three feeds. ``line_id``
orders the lines within a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.model import Relation
from livetally.operators.changelog import WEIGHT
from livetally.sources.files import read_table, stream_table

# Lineage columns that locate a line within its feed.
FEED_ORIGIN_COLUMNS = ("line_id", "delivery")

# The order in which a feed's lines are applied.
FEED_ORDER = ("delivery", "line_id")

_ORIGIN_SCHEMA = "line_id bigint, delivery int"
FEED_SCHEMA = f"{_ORIGIN_SCHEMA}, raw_line string"


def get_record_schema(relation: Relation) -> str:
    """Return the DDL schema of a feed's decoded records."""
    return f"{_ORIGIN_SCHEMA}, {relation.schema()}, op string, {WEIGHT} int"


def read_feed(spark: SparkSession, tables_dir: str, relation: Relation) -> DataFrame:
    return read_table(spark, tables_dir, relation.feed, FEED_SCHEMA)


def stream_feed(
    spark: SparkSession, tables_dir: str, relation: Relation, in_order: bool = False
) -> DataFrame:
    return stream_table(spark, tables_dir, relation.feed, FEED_SCHEMA, in_order)
