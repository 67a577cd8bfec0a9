"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.llm.words import text_or_empty
from livetally.session import unless_chosen
from livetally.storage.scratch import scratch_dir, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark's default batch sizes suit short rows. With full documents, a batch takes tens of megabytes
# in each of the reader, the JVM buffers and every Python worker.
_TEXT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33

# Maximum size of the prefilter bitmap in 64-bit words, regardless of the number of marked documents.
_SIEVE_WORDS = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Set batch sizes suited to long texts, unless they are already configured on the session.

    The settings are not restored, because an operator's result is evaluated lazily after it returns.
    """
    for key, size in _TEXT_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def stored(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, in shared scratch space by default, and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = f"{output_dir or scratch_dir(spark, 'step')}/rows"
    use_small_batches(spark)
    with unless_chosen(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = scratch_dir(df.sparkSession, "result")
        with scratch_scope():
            return stored(operator(df, *args, **kwargs), result_dir)

    return wrapper


def parts(total: int, part_size: int) -> int:
    """Return the number of parts needed: ``ceil(total / part_size)``, with a minimum of 1."""
    return max(1, -(-total // part_size))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_global_rank(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a gapless, zero-based ``rank`` by ``order``. Only per-partition counts are collected."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = stored(sorted_df.withColumn("rank", F.monotonically_increasing_id()))
    partition_id = F.shiftright("rank", _ROW_INDEX_BITS).cast("int")
    counts = dict(indexed_df.groupBy(partition_id).count().collect())
    sizes = (counts.get(index, 0) for index in range(max(counts, default=0)))
    offsets = F.expr(
        f"array({', '.join(f'{n}L' for n in accumulate(sizes, initial=0))})"
    )
    return indexed_df.withColumn(
        "rank", F.get(offsets, partition_id) + F.col("rank") % (1 << _ROW_INDEX_BITS)
    )


def nest_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the input row in the struct ``row`` to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def unnest_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in names), *extra_cols
    )


def document_key() -> Column:
    """Build the null-safe join key ``doc``, a struct of the document id and a hash of the text."""
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    # Match the key's type in materialized tables so that later steps reuse the join's partitioning.
    return key.cast("struct<id long, digest long>").alias("doc")


class PrefilteredDocuments(NamedTuple):
    """Nested documents, split by the prefilter.

    ``joined`` holds possible matches, with mark columns or nulls. ``passed`` bypassed the join.
    """

    joined: DataFrame
    passed: DataFrame


def join_with_prefilter(docs: DataFrame, marks: DataFrame) -> PrefilteredDocuments:
    """Join materialized ``marks`` to the documents on ``doc`` without shuffling every text.

    The join keys are hashed into a fixed-size broadcast bitmap (a Bloom-style filter). Only
    documents whose bit is set enter the join. A denser bitmap gives more false positives, but
    never changes the result.
    """
    key_hash = F.xxhash64("doc")
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(doc), 58)))")
    bitmap_df = marks.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    nested_df = nest_rows(docs, document_key()).join(
        F.broadcast(bitmap_df), word_index == F.col("word"), "left"
    )
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return PrefilteredDocuments(
        joined=nested_df.filter(is_candidate)
        .select("row", "doc")
        .join(marks, "doc", "left"),
        passed=nested_df.filter(~is_candidate).select("row", "doc"),
    )
