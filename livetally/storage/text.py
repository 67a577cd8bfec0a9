"""Read and write ordered text files without coalescing to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_ordered_text(
    rows: DataFrame,
    line: Column | str,
    path: str,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write one UTF-8 line per row, sorted by ``order`` across the numbered part files.

    Range partitioning on all sort columns lets a skewed key span multiple files.
    """
    order = [*partition_by, *order]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.select(line, *partition_by).write.partitionBy(*partition_by).text(path)


def read_ordered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``line``, with a ``place`` sort key for their write order.

    The key consists of the directory (batches sort by name), part number, file name, split and row.
    """
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "value AS line",
        """struct(
            left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name))
                AS folder,
            try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)') AS bigint) AS part,
            _metadata.file_name AS file,
            _metadata.file_block_start AS split,
            monotonically_increasing_id() AS row
        ) AS place""",
    )
