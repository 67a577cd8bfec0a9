"""Document fingerprints: 128-bit SimHash of weighted terms.

For each bit, a term's weight is added if its hash has that bit set and subtracted otherwise.
The fraction of bits on which two fingerprints differ estimates the angle between the texts' term
vectors (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.block_tables import BITS, aggregate_close_fingerprints
from livetally.llm.components import with_group_ids
from livetally.llm.frames import nest_rows, stored, stores_result, unnest_rows
from livetally.llm.words import hash_shingles, hash_words, apply_text_udf, remix_hashes

# Cosine similarity of about 0.9. Lightly edited copies differ by ~12 bits, unrelated texts by ~64.
RADIUS = 18

# Use bigrams, since unigrams would make all texts in the same language look similar.
_TERM_WORDS = 2

_TERMS_PER_BATCH = 4096


def _compute_simhash(text: bytes) -> tuple[int, int]:
    shingles = hash_shingles(hash_words(text.lower().split()), _TERM_WORDS)
    terms, counts = np.unique(shingles, return_counts=True)
    # Integer weights, 1 + floor(log2(count)), keep the sums exact on every machine.
    weights = np.frexp(counts)[1].astype(np.float32)
    hashes = np.column_stack([terms, remix_hashes(terms)]).view(np.uint8)
    set_weights = np.zeros(BITS)
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        batch = slice(start, start + _TERMS_PER_BATCH)
        set_weights += weights[batch] @ np.unpackbits(hashes[batch], axis=1).astype(
            np.float32
        )
    unset_weights = weights.sum(dtype=np.float64) - set_weights
    return tuple(np.packbits(set_weights > unset_weights).view(np.int64).tolist())


def fingerprint(text: str = "text") -> Column:
    """Compute the SimHash of a text column as a struct of two longs, ``high`` and ``low``.

    Terms are word bigrams with ASCII letters lowercased; a single-word text has one term. A text
    without words has a fingerprint of zero.
    """
    return apply_text_udf(_compute_simhash, "high long, low long", text)


def as_hex(bits: Column) -> Column:
    return F.format_string("%016x%016x", bits["high"], bits["low"])


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    distances = (
        F.bit_count(left[half].bitwiseXOR(right[half])) for half in ("high", "low")
    )
    return 1 - sum(distances) / BITS


@stores_result
def _compute_neighbour_stats(rows: DataFrame, radius: int) -> DataFrame:
    distinct_df = rows.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    points_df = stored(distinct_df.withColumn("node", F.monotonically_increasing_id()))
    matches_df = stored(aggregate_close_fingerprints(points_df, radius))
    neighbour_counts_df = matches_df.groupBy("node").agg(
        F.sum("nearby").alias("nearby")
    )
    grouped_df = with_group_ids(points_df, matches_df.filter("node != root")).join(
        neighbour_counts_df, "node", "left"
    )
    return grouped_df.selectExpr(
        "high", "low", "copies - 1 + nvl(nearby, 0) AS n_links", "group_id AS class_id"
    )


def with_neighbours(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add or replace ``n_links`` and ``class_id`` on rows with ``doc_id`` and ``fingerprint``.

    ``n_links`` counts the other rows within ``radius`` bits, including duplicates. ``class_id`` is
    the smallest id in the row's connected component, or null if all its ids are null.
    """
    rows = stored(nest_rows(docs, "doc_id", "fingerprint.high", "fingerprint.low"))
    return unnest_rows(
        rows.join(_compute_neighbour_stats(rows, radius), ["high", "low"]),
        "n_links",
        "class_id",
    )
