"""Run the corpus operators with production settings on a directory of tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` assigns a
``quality`` of 0 or 1 to a subset of the documents. The URL filter reads ``captures``, which has
``url`` and ``fetched_at``, and the dated entries in ``url_list``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.llm.domain_classifier import fit_domain_classifier
from livetally.llm.fingerprints import as_hex, fingerprint, with_neighbours
from livetally.llm.host_rules import apply_host_rules
from livetally.llm.license_scan import scan_licenses
from livetally.llm.license_signatures import BASE_SIGNATURES
from livetally.llm.mixing import Mixture, fit_mixture
from livetally.llm.packing import Packer, tokenize_pieces
from livetally.llm.quality_classifier import fit_quality_weights, score_quality
from livetally.llm.sharding import RECORD_OVERHEAD, shard_documents
from livetally.llm.simhash_dedup import near_duplicate_groups
from livetally.llm.substring_dedup import remove_repeated_passages
from livetally.llm.url_filters import filter_captures
from livetally.llm.words import text_or_empty
from livetally.sources.files import get_table_path

N_SHARDS = 40
TOKENIZER_FILE = "byte_bpe_50k.json"

# Languages serve as the mixture domains because they can be inferred from the text.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(tables_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate matching the third of document ids held out for classifier evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def with_quality_scores(docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fit a quality classifier, excluding held-out labels, and score all documents."""
    labels = docs.sparkSession.read.parquet(get_table_path(tables_dir, "labels"))
    return score_quality(docs, fit_quality_weights(docs, labels.filter(~is_held_out())))


def fit_language_mixture(docs: DataFrame) -> Mixture:
    """Fit the largest mixture that matches ``LANGUAGE_WEIGHTS`` without repeating a document."""
    labelled = docs.selectExpr("doc_id", "lang AS domain")
    classifier = fit_domain_classifier(docs, labelled, list(LANGUAGE_WEIGHTS))
    return fit_mixture(docs, classifier, LANGUAGE_WEIGHTS)


def get_piece_placements(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids"))
    return Packer().pack(pieces.drop("ids"))


def best_fit_packing(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return get_piece_placements(read_documents(spark, tables_dir), tokenizer_dir)


def soft_domain_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's posteriors, most likely ``domain``, sampling rate and copy count."""
    rates = fit_language_mixture(read_documents(spark, tables_dir)).rates()
    domains = F.array(*map(F.lit, [*LANGUAGE_WEIGHTS, "other"]))
    max_posterior = F.array_max("posteriors")
    top_domain = F.get(
        domains, F.array_position("posteriors", max_posterior).cast("int") - 1
    )
    return rates.withColumn("domain", F.when(max_posterior > 0, top_domain))


def host_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    return apply_host_rules(read_documents(spark, tables_dir), F.col("source"))


def minimax_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's position in 40 byte-balanced shards, with its size and checksum."""
    text = text_or_empty()
    return shard_documents(read_documents(spark, tables_dir), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, tables_dir))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = with_quality_scores(read_documents(spark, tables_dir), tables_dir)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of explicit base family mentions.

    The base families are the four most common license families. They are listed even when a more
    specific detection overrides them.
    """
    scanned = scan_licenses(read_documents(spark, tables_dir).select("doc_id", "text"))
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_SIGNATURES)
    )
    labels = F.array_union(base_matches["label"], F.col("licenses"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each capture with its URL list verdict as of the fetch time."""
    paths = (get_table_path(tables_dir, name) for name in ("captures", "url_list"))
    return filter_captures(*map(spark.read.parquet, paths))


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's 128-bit fingerprint, neighbour count and class."""
    fingerprints = read_documents(spark, tables_dir).select(
        "doc_id", fingerprint().alias("fingerprint")
    )
    return with_neighbours(fingerprints).withColumn(
        "fingerprint", as_hex(F.col("fingerprint"))
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that occur in a document with a smaller id, and report the removed spans."""
    return remove_repeated_passages(
        read_documents(spark, tables_dir).select("doc_id", "text")
    )
