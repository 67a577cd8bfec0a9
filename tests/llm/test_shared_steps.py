from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from livetally.llm import frames
from livetally.llm.components import EDGE_SCHEMA, connected_components
from livetally.llm.examples import sample_labelled_texts
from livetally.llm.frames import document_key, with_global_rank, join_with_prefilter
from livetally.llm.words import hash_windows, hash_words
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    create_df,
    sliding_windows,
)


@pytest.mark.parametrize("width", [1, 2, 3, 5, 11])
def test_window_hashes_match_iff_windows_are_equal(width):
    words = random.Random(width).choices([b"a", b"b"], k=3000)
    hashes = hash_windows(hash_words(words), width).tolist()
    windows = sliding_windows(words, width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert not len(hash_windows(np.zeros(width - 1, np.uint64), width))


def test_finds_connected_components_across_tasks(spark):
    nodes = random.Random(1).sample(range(-(10**6), 10**6), 600)
    chain = nodes[:40]
    star = nodes[40:400]
    pairs = nodes[400:]
    star_edges = [(max(star), node) for node in star]
    edges = [*zip(chain, chain[1:]), *star_edges, *zip(pairs, pairs[100:])]
    actual = connected_components(
        create_df(spark, edges * 2, EDGE_SCHEMA), links_per_task=250
    ).collect()
    expected = find_connected_components(nodes, edges).items()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected if node != root
    )


def test_ranks_are_consecutive_across_partitions_and_ties(spark):
    rows = with_global_rank(
        spark.range(2000).selectExpr("id * 7 % 500 AS key"), ["key"]
    ).collect()
    assert sorted((row.rank, row.key) for row in rows) == [
        (n, n // 4) for n in range(2000)
    ]


@pytest.mark.parametrize("sieve_words", [1, 1 << 20])
def test_prefilter_of_any_size_preserves_matches_and_rows(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", sieve_words)
    docs_df = create_documents_df(spark, [(None, "x"), *((n, "x") for n in range(300))])
    flags_df = docs_df.filter("doc_id IS NULL OR doc_id < 20").select(
        document_key(), F.lit(1).alias("m")
    )
    joined_rows, bypassed_rows = (
        df.collect() for df in join_with_prefilter(docs_df, flags_df)
    )
    assert {row.doc.id for row in joined_rows if row.m} == {None, *range(20)}
    assert len(joined_rows) + len(bypassed_rows) == 301
    assert (len(joined_rows) == 21) == (sieve_words > 1)


def test_sampling_respects_limit_and_supports_class_balancing(spark):
    docs_df = create_documents_df(spark, ((n, "x") for n in range(2000)))
    labels_df = spark.range(4000).selectExpr("id AS doc_id", "int(id < 30) AS label")
    balanced_df = sample_labelled_texts(docs_df, labels_df, 100, balanced=True)
    counts = dict(balanced_df.groupBy("label").count().collect())
    assert counts[1] == 30 and 30 <= counts[0] <= 70
    assert 70 <= sample_labelled_texts(docs_df, labels_df, 100).count() <= 100
