"""Versioned outputs that each run replaces in full.

Each run adds ``<path>/version=<n>``, and the highest version is the current output. Readers
therefore switch to the new output atomically, and a failed run changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from livetally.storage.folders import LATEST_NUMBER, NumberedFolders
from livetally.storage.scratch import scratch_dir


def get_version_dirs(spark: SparkSession, path: str) -> NumberedFolders:
    return NumberedFolders(spark, path, label="version")


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version published under ``path``."""
    version_dirs = get_version_dirs(spark, path)
    latest_version = version_dirs.last()
    if latest_version < 0:
        raise FileNotFoundError(f"nothing has been published under {path}")
    return version_dirs.folder(latest_version)


def read_published(
    spark: SparkSession, path: str, schema: str, max_version: int = LATEST_NUMBER
) -> DataFrame:
    """Read the latest version up to ``max_version``, or an empty DataFrame if there is none."""
    version_dirs = get_version_dirs(spark, path)
    paths = [
        version_dirs.folder(version)
        for version in version_dirs.numbers(max_version)[-1:]
    ]
    df = spark.read.schema(schema).parquet(*paths)
    return df if paths else df.limit(0)


def publish(
    spark: SparkSession, path: str | None, write_fn: Callable[[str], object]
) -> str:
    """Write the next version under ``path`` (or scratch space) and return its directory."""
    return get_version_dirs(spark, path or scratch_dir(spark, "output")).commit_next(
        write_fn
    )


def publish_table(
    df: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a Parquet table and read it back."""
    spark = df.sparkSession
    version_dir = publish(spark, path, df.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(df.schema).parquet(version_dir).selectExpr(*df.columns)
