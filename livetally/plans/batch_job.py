"""End-to-end batch revenue job, run in a single pass over complete change files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from livetally.functions.result_text import format_result
from livetally.model import DEFAULT_VIEW, RevenueView
from livetally.plans.revenue import order_revenue
from livetally.session import run_concurrently
from livetally.sources.change_files import FILE_ORIGIN_COLUMNS, ChangeFiles
from livetally.sources.change_lines import (
    book_records,
    get_malformed_lines,
    raise_on_malformed,
)
from livetally.storage.published import publish
from livetally.storage.scratch import materialize, scratch_dir


def publish_order_revenue(
    spark: SparkSession,
    files: ChangeFiles,
    output_dir: str | None,
    view: RevenueView = DEFAULT_VIEW,
    strict: bool = False,
) -> DataFrame:
    """Compute the revenue result, publish it, and return the published table.

    The new version of ``output_dir`` contains the result in ``table`` and ``text``, and the
    malformed lines in ``quarantine``. With ``strict``, any malformed line fails the job instead,
    and the previous version stays current.
    """
    parsed = materialize(files.read(spark, view))
    rejects = get_malformed_lines(parsed, FILE_ORIGIN_COLUMNS)
    if strict:
        raise_on_malformed(rejects)
    result = order_revenue(book_records(parsed), view).withColumn(
        "result_line", format_result()
    )

    def read_result(directory: str) -> DataFrame:
        return spark.read.schema(result.schema).parquet(f"{directory}/table")

    def write_result(directory: str) -> None:
        result.write.parquet(f"{directory}/table")
        read_result(directory).select("result_line").write.text(f"{directory}/text")

    def write_outputs(directory: str) -> None:
        write_rejects = partial(rejects.write.parquet, f"{directory}/quarantine")
        run_concurrently(spark, [partial(write_result, directory), write_rejects])

    return read_result(publish(spark, output_dir, write_outputs))


def order_revenue_batch_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view: RevenueView = DEFAULT_VIEW,
) -> DataFrame:
    """Restore the archived feeds as change files and publish the revenue result from them."""
    files = ChangeFiles.under(scratch_dir(spark, "change-files"))
    files.restore(spark, tables_dir)
    return publish_order_revenue(spark, files, output_dir, view)
