from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from livetally.llm.queries import simhash_near_dedup
from livetally.llm.simhash_dedup import drop_near_duplicates, near_duplicate_groups
from livetally.llm.vantage_trees import find_neighbour_edges
from tests.llm.corpora import (
    find_connected_components,
    find_components_brute_force,
    create_documents_df,
    create_df,
    lowercase_ascii,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
    sliding_windows,
    split_words,
)


def plain_simhash(text) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 3, 4])
def test_vp_tree_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = {rng.getrandbits(64) for _ in range(1500)}
    # Add a near-duplicate per fingerprint and two dense clusters, one varying only in the low half.
    centres = [*((bits, 64) for bits in fingerprints), *[(5, 64), (1 << 63, 20)] * 800]
    for centre, width in centres:
        fingerprints.add(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(width), rng.randint(1, 6)))
        )
    bits = np.array(sorted(fingerprints), np.uint64)
    nodes = bits.view(np.int64)
    pairs = nodes[
        np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    ].tolist()

    nodes_df = create_df(spark, zip(nodes.tolist()), "node long")
    edges = find_neighbour_edges(nodes_df, radius, shard_size=600).collect()
    assert find_connected_components(
        nodes.tolist(), edges
    ) == find_connected_components(nodes.tolist(), pairs)
    assert len(edges) < 4 * len(nodes)


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: plain_simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = find_components_brute_force(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert sorted(simhash_near_dedup(spark, sample_dir).collect()) == sorted(expected)


def test_groups_edge_case_rows(spark):
    groups = [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 9, 50, 50, 51, 51, None, 9]
    expected = (
        (doc_id, f"{plain_simhash(text):016x}", group)
        for (doc_id, text), group in zip(make_edge_case_rows(), groups, strict=True)
    )
    rows = near_duplicate_groups(create_edge_case_documents_df(spark)).collect()
    assert Counter(map(tuple, rows)) == Counter(expected)
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_edge_case_documents_df(spark)
    deduped_df = drop_near_duplicates(docs_df)
    expected = [
        make_edge_case_rows()[i] for i in (0, 3, 4, 5, 6, 7, 8, 9, 11, 13, 14, 15)
    ]
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    def make_variants(seed: int) -> list[str]:
        text = generate_text(seed, 4000)
        texts = [
            text,
            text.upper(),
            *(replace_words(text, pos) for pos in range(100, 4000, 500)),
        ]
        first, *others = map(plain_simhash, texts)
        assert 0 < max((first ^ other).bit_count() for other in others) <= 3
        return texts

    null_id_texts = make_variants(7)
    same_id_texts = make_variants(10)
    rows = [
        *((None, text) for text in null_id_texts),
        *((4, text) for text in same_id_texts),
    ]
    rows += [(9, same_id_texts[0]), (None, generate_text(9, 60))]
    deduped_rows = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduped_rows) == {None: 2, 4: 1}
    assert sum(row.text in null_id_texts for row in deduped_rows) == 1
