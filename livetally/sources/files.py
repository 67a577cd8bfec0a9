"""Batch and streaming readers for tables and directories, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.settings import BATCH_BYTES
from livetally.storage.folders import HadoopPath

# By default a file stream skips files that are a week older than the newest it has seen.
_NO_AGE_LIMIT = "36500d"


def get_table_path(tables_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(tables_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    in_order: bool = False,
    **options: object,
) -> DataFrame:
    """Read the file or directory at ``path`` as a stream.

    Records may be out of order across files, so jobs that write ordered output set ``in_order`` to
    get all new files in one micro-batch, regardless of the configured batch size.
    """
    reader = spark.readStream.options(maxFileAge=_NO_AGE_LIMIT, **options)
    batch_bytes = BATCH_BYTES.of(spark)
    if batch_bytes and not in_order:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if HadoopPath(spark, path).is_file():
        # A file stream rejects a single-file path, but accepts a glob that matches it.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.load(path, file_format, schema)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: str, in_order: bool = False
) -> DataFrame:
    return stream_files(
        spark, get_table_path(tables_dir, name), "parquet", schema, in_order
    )
