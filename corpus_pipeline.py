"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the tables directory. All stages
except the last return only ``COLUMNS``. Null text is treated as empty, and empty input produces
empty output.

    python corpus_pipeline.py <tables folder> <output folder>
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.llm.frames import stored
from livetally.llm.queries import (
    fit_language_mixture,
    get_piece_placements,
    read_documents,
    with_quality_scores,
)
from livetally.llm.simhash_dedup import drop_near_duplicates
from livetally.llm.substring_dedup import remove_repeated_passages
from livetally.session import build_session
from livetally.storage.scratch import scratch_dir, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Without usable labels, all rows are kept."""
    return (
        with_quality_scores(docs.select(*COLUMNS), sf_dir)
        .filter("predicted = 1")
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty."""
    deduped_df = remove_repeated_passages(docs.select(*COLUMNS))
    n_chars = F.when(F.col("n_removed_words") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    remaining_df = deduped_df.filter("n_removed_words = 0 OR text != ''")
    return remaining_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the language weights. Rows without ``lang`` are classified too."""
    docs = docs.select(*COLUMNS)
    return fit_language_mixture(docs).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences and return the placement of each piece."""
    return get_piece_placements(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("soft_domain_mixing", mix_languages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = scratch_dir(spark, name)
        with scratch_scope():
            docs = stored(stage(spark, docs, sf_dir), stage_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables_dir).write.parquet(
        arguments.output_dir
    )
