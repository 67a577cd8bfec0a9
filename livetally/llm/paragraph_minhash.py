"""Find exact and near-duplicate paragraphs across documents with MinHash LSH.

Identical paragraphs are first deduplicated into one node. Nodes that share a band key form a
bucket, within which candidate pairs are verified by exact Jaccard similarity. The verified edges
are then grouped into connected components. Paragraphs and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, groupby, pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.components import with_group_ids
from livetally.llm.frames import (
    document_key,
    join_with_prefilter,
    stored,
    stores_result,
)
from livetally.llm.jaccard_join import verified_links
from livetally.llm.words import hash_shingles, hash_words, apply_text_udf, remix_hashes

_SHINGLES_PER_BATCH = 4096


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and the largest band width that reach ``recall`` within ``max_hashes``.

    A pair with similarity equal to ``threshold`` collides with probability at least ``recall``.
    More similar pairs collide with higher probability.
    """
    if threshold >= 1:
        return 1, max_hashes
    for width in range(max_hashes, 0, -1):
        if (miss_probability := 1 - threshold**width) < 1:
            n_bands = ceil(log(1 - recall) / log(miss_probability))
            if n_bands * width <= max_hashes:
                return n_bands, width
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def _find_paragraph_spans(
    line_lengths: list[int], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield word spans for long lines, runs of short lines, and those runs split on blank lines."""
    line_spans = pairwise(accumulate(line_lengths, initial=0))
    for is_long, run in groupby(
        line_spans, lambda span: span[1] - span[0] >= min_words
    ):
        if is_long:
            yield from run
        else:
            run = list(run)
            boundaries = [
                run[0][0],
                *(start for start, end in run if start == end),
                run[-1][1],
            ]
            yield from dict.fromkeys(
                [(boundaries[0], boundaries[-1]), *pairwise(boundaries)]
            )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two passages are duplicates.

    A paragraph has at least ``min_words`` words. It is a single line, a full run of shorter lines,
    or a section of such a run delimited by blank lines, as in hard-wrapped text.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 96

    def paragraphs(self, text: bytes) -> Iterator[tuple[int, int, int, list[bytes]]]:
        """Yield each paragraph's node id, start and end word offsets, and words."""
        lines = [line.split() for line in text.lower().split(b"\n")]
        all_words = list(chain.from_iterable(lines))
        for start, end in _find_paragraph_spans(list(map(len, lines)), self.min_words):
            if end - start >= self.min_words:
                words = all_words[start:end]
                node = xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)
                yield node, start, end, words

    def shingles(self, words: list[bytes]) -> np.ndarray:
        return hash_shingles(hash_words(words), self.shingle_words)

    def band_keys(self, words: list[bytes]) -> np.ndarray:
        shingles = self.shingles(words)
        multipliers = self._multipliers.reshape(-1, 1)
        min_hashes = np.minimum.reduce(
            [
                (multipliers * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                )
                for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
            ]
        )
        return (
            remix_hashes(min_hashes)
            .reshape(self._multipliers.shape)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per hash in each band, used to permute the shingle hashes."""
        n_bands, width = tune_bands(self.threshold, self.recall, self.max_hashes)
        hashes = hash_words([b"%d" % index for index in range(n_bands * width)])
        return hashes.reshape(n_bands, width) | np.uint64(1)


def _compute_paragraph_signatures(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def compute_signatures(text: bytes) -> list[tuple]:
        return [
            (*node_and_span, likeness.band_keys(words))
            for *node_and_span, words in likeness.paragraphs(text)
        ]

    signatures = apply_text_udf(
        compute_signatures,
        "array<struct<node long, start int, end int, buckets array<long>>>",
    )
    return docs.select(document_key(), F.inline(signatures))


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for buckets that contain more than one node."""
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared_buckets = stored(
        entries.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    return entries.join(shared_buckets, "bucket", "left_semi")


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``shingles`` of each ``node``, read from its representative document."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = {}
            for text, target_nodes in zip(
                batch["text"], map(set, batch["wanted"].to_pylist())
            ):
                for node, _, _, words in likeness.paragraphs(text.as_py()):
                    if node in target_nodes and node not in shingle_sets:
                        shingle_sets[node] = np.unique(likeness.shingles(words)).view(
                            np.int64
                        )
            if shingle_sets:
                yield pa.record_batch(
                    {
                        "node": list(shingle_sets),
                        "shingles": list(shingle_sets.values()),
                    }
                )

    nodes_by_doc = stored(
        nodes.groupBy("doc").agg(F.collect_list("node").alias("wanted"))
    )
    texts = join_with_prefilter(docs, nodes_by_doc).joined.filter("wanted IS NOT NULL")
    texts = texts.selectExpr("binary(row.text) AS text", "wanted")
    return texts.mapInArrow(extract_shingles, "node long, shingles array<long>")


@stores_result
def repeated_paragraphs(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the paragraphs to remove: ``doc``, ``start`` and ``end`` word offsets, and ``kept_in``.

    Each connected component keeps the paragraphs in the document with the smallest id, which is
    reported as ``kept_in``.
    """
    docs = docs.select("doc_id", "text")
    paragraphs = stored(_compute_paragraph_signatures(docs, likeness))
    nodes = paragraphs.groupBy("node").agg(
        F.min("doc").alias("doc"),
        F.min("doc.id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = stored(nodes)
    entries = stored(_find_bucket_collisions(nodes))
    candidates = stored(nodes.drop("buckets").join(entries, "node", "left_semi"))
    shingle_sets = stored(_build_shingle_sets(docs, candidates, likeness))
    entries = entries.join(candidates.select("node", "copies"), "node")
    edges = verified_links(entries, shingle_sets, likeness.threshold)

    graph_nodes = (
        nodes.filter("copies > 1")
        .drop("buckets")
        .unionByName(candidates.filter("copies = 1"))
    )
    components = with_group_ids(graph_nodes.select("node", "first_id"), edges)
    grouped = paragraphs.join(
        stored(components.selectExpr("node", "group_id AS kept_in")), "node"
    )
    return grouped.filter("NOT doc.id <=> kept_in").select(
        "doc", "start", "end", "kept_in"
    )
