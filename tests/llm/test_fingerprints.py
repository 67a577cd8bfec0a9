from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from livetally.llm.__main__ import main
from livetally.llm.block_tables import aggregate_close_fingerprints, build_table_masks
from livetally.llm.fingerprints import (
    as_hex,
    fingerprint,
    hamming_similarity,
    with_neighbours,
)
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    generate_text,
    replace_words,
)


def to_int64_pairs(values) -> np.ndarray:
    return np.array([divmod(value, 1 << 64) for value in values], np.uint64).view(
        np.int64
    )


def random_bitmask(rng: random.Random, n_set_bits: int) -> int:
    return sum(1 << bit for bit in rng.sample(range(128), n_set_bits))


@pytest.mark.parametrize(
    ("n_points", "n_tables"), [(10**5, 7), (10**9, 28), (10**12, 84)]
)
def test_pairs_within_radius_collide_in_at_least_one_table(n_points, n_tables):
    masks = build_table_masks(6, n_points)
    rng = random.Random(0)
    differing_bits = to_int64_pairs(random_bitmask(rng, 6) for _ in range(5000))
    assert len(masks) == n_tables
    assert not (differing_bits[:, None] & masks).any(axis=2).all(axis=1).any()


@pytest.mark.parametrize(("n_points", "n_tables"), [(10**6, 19), (10**8, 190)])
def test_large_radius_adds_tables_only_when_buckets_exceed_task_capacity(
    n_points, n_tables
):
    masks = build_table_masks(18, n_points)
    rng = random.Random(0)
    differing_bits = to_int64_pairs(random_bitmask(rng, 18) for _ in range(5000))
    assert len(masks) == n_tables
    assert not (differing_bits[:, None] & masks).any(axis=2).all(axis=1).any()


@pytest.mark.parametrize(
    ("radius", "part_size"), [(6, 1024), (6, 20), (3, 50), (18, 1024), (18, 20)]
)
def test_neighbour_counts_and_components_match_brute_force(spark, radius, part_size):
    rng = random.Random(radius)
    fingerprints = {rng.getrandbits(128) for _ in range(300)}
    fingerprints |= {
        centre ^ random_bitmask(rng, rng.randint(1, 8))
        for centre in [*fingerprints, *[77] * 500]
    }
    bits = to_int64_pairs(fingerprints)
    nodes = range(len(fingerprints))
    copy_counts = np.array([1 + node % 3 for node in nodes])
    within_radius = (
        np.bitwise_count((bits[:, None] ^ bits).view(np.uint64)).sum(axis=2) <= radius
    )

    rows = zip(nodes, *bits.T.tolist(), copy_counts.tolist())
    points_df = create_df(spark, rows, "node long, high long, low long, copies long")
    results = aggregate_close_fingerprints(points_df, radius, part_size).collect()
    neighbour_counts = np.bincount(
        [r.node for r in results], [r.nearby for r in results], minlength=len(nodes)
    )
    assert (
        neighbour_counts.tolist()
        == (within_radius @ copy_counts - copy_counts).tolist()
    )
    edges = (row[:2] for row in results)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, np.argwhere(within_radius).tolist()
    )


def test_similarity_decreases_as_text_overlap_decreases(spark):
    def generate_variants(seed):
        shared_half = generate_text(seed, 200)
        text = f"{shared_half} {generate_text(seed + 100, 200)}"
        variants = (
            replace_words(text, 7),
            f"{shared_half} {generate_text(seed + 200, 200)}",
            generate_text(seed + 300, 400),
        )
        return text, text.upper().replace(" ", "\n"), *variants

    variant_columns = ["same", "near", "half", "other"]
    schema = ", ".join(f"{name} string" for name in ["text", *variant_columns])
    docs_df = create_df(spark, map(generate_variants, range(40)), schema)
    similarity_df = docs_df.select(
        *(
            hamming_similarity(fingerprint(), fingerprint(name))
            for name in variant_columns
        )
    )
    assert np.mean(similarity_df.collect(), axis=0) == pytest.approx(
        [1, 0.97, 0.67, 0.5], abs=0.03
    )


def test_only_near_duplicates_share_a_class(spark):
    # Synthetic data: 40 texts, plus a near-duplicate of each with 3 of its 300 words replaced.
    texts = [generate_text(seed, 300) for seed in range(40)]
    texts += [replace_words(text, 50, 150, 250) for text in texts]
    docs_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "fingerprint", fingerprint()
    )
    rows = sorted(
        with_neighbours(docs_df).select("doc_id", "n_links", "class_id").collect()
    )
    assert rows == [(doc_id, 1, doc_id % 40) for doc_id in range(80)]


def test_with_neighbours_handles_edge_cases_and_empty_input(spark):
    result_df = with_neighbours(
        create_edge_case_documents_df(spark).withColumn("fingerprint", fingerprint())
    )
    rows = result_df.select(
        "doc_id", "n_links", "class_id", as_hex(F.col("fingerprint"))
    ).collect()
    expected_linked = [
        (0, 2, 0),
        (1, 2, 0),
        (2, 2, 0),
        (9, 2, 9),
        (10, 2, 9),
        (None, 2, 9),
    ]
    expected_singletons = [
        (doc_id, 0, doc_id) for doc_id in (3, 4, 5, 6, 7, 8, 51, 51, None)
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        [*expected_linked, *[(50, 1, 50)] * 2, *expected_singletons]
    )
    assert {row[3] for row in rows if row.class_id == 0} == {"0" * 32}
    assert with_neighbours(
        create_documents_df(spark, []).withColumn("fingerprint", fingerprint())
    ).isEmpty()


def test_cli_assigns_duplicates_to_same_class(spark, tmp_path):
    texts = [
        generate_text(1, 200),
        generate_text(2, 200),
        generate_text(1, 200).upper(),
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["fingerprint_classes", str(tmp_path), f"{tmp_path}/classes"])
    rows = sorted(spark.read.parquet(f"{tmp_path}/classes").collect())
    assert [(row.class_id, row.n_links) for row in rows] == [
        (0, 1),
        (1, 0),
        (0, 1),
        (3, 0),
    ]
    assert (
        rows[0].fingerprint == rows[2].fingerprint and rows[3].fingerprint == "0" * 32
    )
