"""Find runs of words duplicated verbatim across documents, at any offset.

Paragraph-level deduplication misses passages embedded in other text or split over short lines.
This module finds every window of ``min_words`` words that also occurs in an earlier document.

Shuffling one hash per window would move more data than the corpus itself. Each window is therefore
first reduced to a seed, the minimum hash of its word n-grams (Schleimer et al., "Winnowing", 2003).
Identical windows have the same seed, and adjacent windows usually share one. Only windows whose
seed occurs in multiple texts are then compared, using 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import (
    document_key,
    parts,
    join_with_prefilter,
    stored,
    stores_result,
)
from livetally.llm.words import hash_windows, hash_words, apply_text_udf

_SEEDS_PER_WINDOW_LENGTH = 3


def _window_seeds(word_hashes: np.ndarray, min_words: int) -> np.ndarray:
    """Return the seed (minimum n-gram hash) of each window of ``min_words`` word hashes."""
    n_covered = parts(min_words, _SEEDS_PER_WINDOW_LENGTH)
    min_hashes = hash_windows(word_hashes, n_covered)
    span = 1
    while n_covered < min_words:
        step = min(span, min_words - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered, span = n_covered + step, span + step
    return min_hashes.view(np.int64)


def _hash_candidate_windows(
    docs: DataFrame, candidates: DataFrame, min_words: int
) -> DataFrame:
    """Return ``doc``, ``start`` and ``hash`` for windows matching their document's candidate seeds."""

    def hash_matches(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        starts, hashes = [], []
        for text, doc_seeds in zip(texts, seeds):
            word_hashes = hash_words(text.as_py().lower().split())
            offsets = np.flatnonzero(
                np.isin(
                    _window_seeds(word_hashes, min_words), doc_seeds.values.to_numpy()
                )
            )
            starts.append(offsets.astype(np.int32))
            hashes.append(hash_windows(word_hashes, min_words)[offsets].view(np.int64))
        columns = pa.array(starts, pa.list_(pa.int32())), pa.array(
            hashes, pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(columns, ["start", "hash"])

    texts = join_with_prefilter(docs, candidates).joined.filter("seeds IS NOT NULL")
    hash_udf = F.arrow_udf(hash_matches, "start array<int>, hash array<long>")
    windows = texts.select(
        "doc", hash_udf(F.expr("binary(row.text)"), "seeds").alias("picked")
    )
    windows = stored(windows.select("doc", "picked.*"))
    return windows.select("doc", F.inline(F.arrays_zip("start", "hash")))


@stores_result
def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the runs to remove: ``doc``, word offsets ``start`` and ``end``, and ``kept_in``.

    Each window is retained in the lowest-ID document that contains it; ``kept_in`` is that ID.
    """

    def extract_seeds(text: bytes) -> tuple[int, np.ndarray]:
        word_hashes = hash_words(text.lower().split())
        return len(word_hashes), np.unique(_window_seeds(word_hashes, min_words))

    docs = docs.select("doc_id", "text")
    seeds_col = apply_text_udf(extract_seeds, "n_words int, seeds array<long>").alias(
        "scanned"
    )
    doc_seeds = stored(
        docs.select(document_key(), seeds_col).select("doc", "scanned.*")
    )
    doc_seeds = doc_seeds.filter(F.col("n_words") >= min_words)
    doc_seeds = doc_seeds.withColumn(
        "content", F.struct("doc.digest", F.xxhash64("seeds").alias("seeds"))
    )

    # Exact duplicates are removed in full, so only the lowest-ID copy is searched for runs.
    canonical_docs = stored(
        doc_seeds.groupBy("content").agg(F.min("doc.id").alias("kept_in"))
    )
    doc_seeds = stored(doc_seeds.join(canonical_docs, "content").drop("content"))
    duplicate_docs = doc_seeds.filter("NOT doc.id <=> kept_in")
    seeds = doc_seeds.filter("doc.id <=> kept_in").select(
        "doc", F.explode("seeds").alias("seed")
    )
    shared_seeds = stored(
        seeds.groupBy("seed").count().filter("count > 1").drop("count")
    )
    candidates = seeds.join(shared_seeds, "seed", "left_semi").groupBy("doc")
    candidates = stored(candidates.agg(F.collect_set("seed").alias("seeds")))

    windows = _hash_candidate_windows(docs, candidates, min_words)
    hash_stats = windows.groupBy("hash").agg(
        F.min("doc.id").alias("kept_in"), F.count("*").alias("n")
    )
    duplicate_windows = windows.join(
        stored(hash_stats.filter("n > 1").drop("n")), "hash"
    )
    duplicate_windows = duplicate_windows.filter("NOT doc.id <=> kept_in").groupBy(
        "doc", "kept_in"
    )
    starts = duplicate_windows.agg(F.sort_array(F.collect_set("start")).alias("starts"))
    runs = starts.selectExpr(
        "doc",
        "kept_in",
        """inline(arrays_zip(
            filter(starts, (at, n) -> NOT get(starts, n - 1) <=> at - 1),
            filter(starts, (at, n) -> NOT get(starts, n + 1) <=> at + 1)
        )) AS (start, last)""",
    )
    runs = runs.selectExpr("doc", "start", f"last + {min_words} AS end", "kept_in")
    return runs.unionByName(
        duplicate_docs.selectExpr("doc", "0 AS start", "n_words AS end", "kept_in")
    )
