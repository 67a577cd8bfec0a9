"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.components import with_group_ids
from livetally.llm.frames import (
    document_key,
    join_with_prefilter,
    stored,
    stores_result,
    unnest_rows,
)
from livetally.llm.vantage_trees import find_neighbour_edges
from livetally.llm.words import apply_text_udf

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's built-in ``xxhash64``.
_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Every occurrence of a shingle is counted. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@stores_result
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = apply_text_udf(partial(simhash, shingle_words=shingle_words), "long")
    rows = stored(docs.select(document_key(), fingerprint.alias("node")))
    nodes = stored(rows.groupBy("node").agg(F.min("doc.id").alias("first_id")))
    groups = with_group_ids(nodes, find_neighbour_edges(nodes, max_distance))
    return rows.join(stored(groups.select("node", "root", "group_id")), "node")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    that differ by at most ``max_distance`` bits. Texts with no words are linked like any other.
    Rows with a null id join a component but never supply its id, so a component containing only
    such rows has a null ``component_id``.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "doc.id AS doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "group_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, or every id in the group is null, ties are broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    has_min_id = F.expr("doc.id <=> group_id")
    digest_bounds = F.min("doc.digest").alias("winner"), F.max("doc.digest").alias(
        "rival"
    )
    ties = stored(
        grouped.filter(has_min_id)
        .groupBy("root")
        .agg(*digest_bounds)
        .filter("winner != rival")
    )
    should_keep = has_min_id & F.expr("(doc.digest = winner) IS NOT FALSE")
    keep_flags = (
        grouped.join(ties, "root", "left")
        .groupBy("doc", should_keep.alias("stays"))
        .count()
    )
    join_result = join_with_prefilter(
        docs, stored(keep_flags.filter("NOT stays OR count > 1").drop("count"))
    )
    deduplicated = join_result.joined.filter("stays IS NOT FALSE").dropDuplicates(
        ["doc"]
    )
    return unnest_rows(join_result.passed.unionByName(deduplicated.drop("stays")))
