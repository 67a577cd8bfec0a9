"""Change files: UTF-8 text files of change lines, one file or directory per relation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.model import RELATIONS, Book, RevenueView
from livetally.session import run_concurrently
from livetally.sources.change_lines import parse_book
from livetally.sources.feeds import read_feed
from livetally.sources.files import stream_files
from livetally.storage.folders import HadoopPath

# Lineage column that identifies a line's source file.
FILE_ORIGIN_COLUMNS = ("file",)

_TEXT_SCHEMA = "raw_line string"
_MAX_DEPTH = 4096

# Keep the source file path only for malformed lines.
_REJECT_FILE_EXPR = "nvl2(bad_column, file, NULL)"

# Readers strip a byte order mark (BOM) at the start of a file. If the first line itself starts
# with a BOM, prepend another so that the line round-trips unchanged.
_RESTORED_LINE_EXPR = """if(
    monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)
        AND startswith(raw_line, '\\uFEFF'),
    concat('\\uFEFF', raw_line),
    raw_line
)"""


class ChangeFiles(NamedTuple):
    """Paths to the customer, order and line item change files."""

    customers: str
    orders: str
    lines: str

    @classmethod
    def under(cls, base_dir: str) -> ChangeFiles:
        return cls(*(f"{base_dir}/{relation.name}" for relation in RELATIONS))

    def read(self, spark: SparkSession, view: RevenueView) -> DataFrame:
        """Read all three inputs and parse them with ``parse_book``."""
        reader = spark.read.schema(_TEXT_SCHEMA).option("recursiveFileLookup", True)
        return _parse_change_files(map(reader.text, self), view)

    def stream(self, spark: SparkSession, view: RevenueView) -> DataFrame:
        """Like ``read``, but stream both existing and newly arriving files."""
        return _parse_change_files((_stream_text(spark, path) for path in self), view)

    def stream_deliveries(self, spark: SparkSession, view: RevenueView) -> DataFrame:
        """Like ``stream``, adding ``delivery`` and a ``line_id`` completed by ``with_line_numbers``.

        The delivery comes from the numbers in a file's path relative to its input directory, so
        "orders-9.tbl" shares a delivery with "customer-009.tbl" and sorts before "orders-10.tbl".
        Files within a delivery are ordered by name.
        """

        def stream_with_metadata(path: str) -> DataFrame:
            depth = len(HadoopPath(spark, path).segments())
            segments_expr = "array_remove(split(_metadata.file_path, '/'), '')"
            return _stream_text(spark, path, in_order=True).selectExpr(
                "raw_line",
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS split",
                f"array_join(slice({segments_expr}, {depth + 1}, {_MAX_DEPTH}), '/') AS name",
            )

        # Prefix each number with its length so that lexicographic order matches numeric order.
        numbers_expr = "regexp_extract_all(name, '0*([0-9]+)')"
        delivery_expr = (
            f"array_join(transform({numbers_expr}, n -> chr(64 + length(n)) || n), '')"
        )
        parsed = parse_book(Book(*map(stream_with_metadata, self)), view).withColumns(
            {
                "delivery": F.expr(delivery_expr),
                "line_id": F.expr("struct(name, split, 0L AS row)"),
                "file": F.expr(_REJECT_FILE_EXPR),
            }
        )
        return parsed.drop("name", "split")

    def restore(self, spark: SparkSession, tables_dir: str) -> None:
        """Write the archived feeds as change files to these paths, which must not exist yet."""
        feeds = (read_feed(spark, tables_dir, relation) for relation in RELATIONS)
        run_concurrently(
            spark, (partial(write_change_files, *pair) for pair in zip(feeds, self))
        )


def write_change_files(feed: DataFrame, path: str) -> None:
    """Write a feed's raw lines unchanged as text files in a new directory."""
    feed.selectExpr(_RESTORED_LINE_EXPR).write.text(path)


def with_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Number the lines in a ``stream_deliveries`` micro-batch, which the stream itself cannot do."""
    row_id = F.monotonically_increasing_id()
    return batch_df.withColumn("line_id", F.col("line_id").withField("row", row_id))


def _stream_text(spark: SparkSession, path: str, in_order: bool = False) -> DataFrame:
    return stream_files(
        spark, path, "text", _TEXT_SCHEMA, in_order, recursiveFileLookup=True
    )


def _parse_change_files(text_dfs: Iterable[DataFrame], view: RevenueView) -> DataFrame:
    raw_lines = Book(
        *(df.selectExpr("raw_line", "_metadata.file_path AS file") for df in text_dfs)
    )
    return parse_book(raw_lines, view).withColumn("file", F.expr(_REJECT_FILE_EXPR))
