from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from textwrap import fill

import pytest
from pyspark.sql import functions as F

from livetally.llm import jaccard_join
from livetally.llm.jaccard_join import verified_links
from livetally.llm.paragraph_minhash import SimilarityConfig, tune_bands
from livetally.llm.substring_dedup import remove_repeated_passages, remove_spans
from tests.llm.corpora import (
    find_connected_components,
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


def are_near_duplicates(left: set, right: set) -> bool:
    overlap = len(left & right)
    return 5 * overlap >= 4 * (len(left) + len(right) - overlap)


def find_paragraph_spans(text: str) -> list[range]:
    """Return word spans of long lines and short-line runs, with and without blank-line splits."""
    lengths = [len(split_words(line)) for line in text.split("\n")]
    line_types = "".join(
        "L" if length >= 50 else "s" if length else " " for length in lengths
    )
    line_spans = (
        match.span()
        for pattern in ("L", "[s ]+", "s+")
        for match in re.finditer(pattern, line_types)
    )
    word_spans = {
        range(sum(lengths[:start]), sum(lengths[:end])) for start, end in line_spans
    }
    return [span for span in word_spans if len(span) >= 50]


def words_to_remove(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return the word positions to remove from each document, computed by brute force.

    Indexes every 50-word window and compares all paragraph pairs that share a shingle.
    """
    removed = defaultdict(set)
    first_doc_by_window = {}
    paragraphs, inverted_index = [], defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for pos, window in enumerate(
            sliding_windows(split_words(lowercase_ascii(text)), 50)
        ):
            if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                removed[doc_id].update(range(pos, pos + 50))
        words = split_words(lowercase_ascii(text))
        for span in find_paragraph_spans(text):
            for shingle in (
                shingles := set(sliding_windows(words[span.start : span.stop], 5))
            ):
                inverted_index[shingle].append(len(paragraphs))
            paragraphs.append((doc_id, span, shingles))
    pairs = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    edges = (
        pair for pair in pairs if are_near_duplicates(*(paragraphs[n][2] for n in pair))
    )
    for node, root in find_connected_components(range(len(paragraphs)), edges).items():
        if paragraphs[node][0] != paragraphs[root][0]:
            removed[paragraphs[node][0]].update(paragraphs[node][1])
    return removed


def test_lsh_bands_meet_target_recall_at_threshold():
    bands, width = tune_bands(0.8, 0.999, 96)
    assert (bands, width) == (18, 5) and 1 - (1 - 0.8**width) ** bands >= 0.999
    config, band_match_counts = SimilarityConfig(), []
    for seed in range(1500):
        words = generate_text(seed, 104).encode().split()
        band_match_counts.append(
            sum(config.band_keys(words) == config.band_keys(words[:84]))
        )
    assert band_match_counts.count(0) <= 5
    assert sum(band_match_counts) / 1500 / bands == pytest.approx(0.8**width, abs=0.01)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.999, 8)


@pytest.mark.parametrize("part_elements", [1 << 16, 1000])
def test_preserves_connectivity_for_any_bucket_size(spark, part_elements):
    rng = random.Random(0)
    sets = {}
    for node in range(400):
        # Overlapping ranges form chains of similar sets, with gaps and isolated nodes.
        start = rng.randrange(60 if node % 2 else 1500)
        sets[node] = set(range(start, start + rng.randint(60, 90)))
    sets[400], sets[401] = set(range(5000)), set(range(4000))
    buckets = [range(300), range(250, 402), range(250, 402), range(2)]
    pairs = (pair for members in buckets for pair in combinations(members, 2))
    similar_pairs = [
        pair for pair in pairs if are_near_duplicates(*map(sets.get, pair))
    ]

    entries = (
        (bucket, node, 1) for bucket, members in enumerate(buckets) for node in members
    )
    edges_df = verified_links(
        create_df(spark, entries, "bucket long, node long, copies long"),
        create_df(
            spark,
            ((n, sorted(s)) for n, s in sets.items()),
            "node long, shingles array<long>",
        ),
        0.8,
        part_elements,
    )
    assert find_connected_components(
        sets, edges_df.collect()
    ) == find_connected_components(sets, similar_pairs)


def test_clusters_template_variants_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = generate_text(0, 87).split()

    def make_variant_shingles(node: int) -> set:
        words = list(template)
        for _ in range(rng.choice([1, 2, 2, 3]) if node else 0):
            words[rng.randrange(4, 83)] = rng.choice(["often", f"only{node}"])
        return set(
            SimilarityConfig()
            .shingles(list(map(str.encode, words)))
            .view("int64")
            .tolist()
        )

    sets = {node: make_variant_shingles(node) for node in range(1500)}
    similar_pairs = [
        pair
        for pair in combinations(sets, 2)
        if are_near_duplicates(*map(sets.get, pair))
    ]
    original_verify = jaccard_join._verify
    comparison_counts = []

    def counting_verify(tiles_df, *args):
        pair_counts_df = tiles_df.groupBy("tile").agg(
            F.expr("count_if(is_probe) * count(*) AS pairs")
        )
        comparison_counts.append(pair_counts_df.selectExpr("sum(pairs)").first()[0])
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", counting_verify)
    edges_df = verified_links(
        create_df(
            spark,
            ((0, n, int(n == 0)) for n in sets),
            "bucket long, node long, copies long",
        ),
        create_df(
            spark,
            ((n, sorted(s)) for n, s in sets.items()),
            "node long, shingles array<long>",
        ),
        0.8,
        part_elements=2000,
    )
    assert find_connected_components(
        sets, edges_df.collect()
    ) == find_connected_components(sets, similar_pairs)
    assert len(comparison_counts) == 2 and sum(comparison_counts) < len(sets) ** 2 / 10


@pytest.mark.parametrize(
    ("spans", "rest"),
    [
        ([(0, 4)], ""),
        ([(0, 1)], "b\nç d\n"),
        ([(1, 3)], " a\nd\n"),
        ([(1, 2), (3, 4)], " a\nç"),
    ],
)
def test_replaces_interior_spans_with_newlines(spans, rest):
    assert remove_spans(" a  b\nç d\n".encode(), spans).decode() == rest


def test_sample_with_injected_passages_matches_brute_force(spark, sample_texts):
    passage = generate_text(1, 50)
    paragraph = generate_text(2, 70)
    injected = [
        f"{generate_text(3, 100)} {passage} {generate_text(4, 100)}",
        f"before\n{passage.upper().replace(' ', chr(10), 30)} after",
        f"only {passage.rpartition(' ')[0]} words",
        f"{paragraph}\n{paragraph}",
        f"title\n{replace_words(paragraph, 35)}\nfooter",
        replace_words(paragraph, 35, 50),
        replace_words(paragraph, 10, 25, 40, 55),
        f"{generate_text(5, 30)} just {passage.rpartition(' ')[0]} here {generate_text(6, 30)}",
    ]
    texts = sample_texts | dict(enumerate(injected, start=5000))
    rows = sorted(
        remove_repeated_passages(create_documents_df(spark, texts.items())).collect()
    )
    # The third text is a near-duplicate of the entire second text. The last shares the same
    # 49 words, which is below the minimum length for an exact substring match.
    assert [row.text for row in rows[-8:]] == [
        *(
            injected[0],
            "before\nafter",
            "",
            injected[3],
            "title\nfooter",
            "",
            *injected[6:],
        )
    ]
    expected = words_to_remove(texts)
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        removed, words = expected[row.doc_id], split_words(texts[row.doc_id])
        assert [pos for span in row.removed for pos in range(*span)] == sorted(removed)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert row.n_removed_words == len(removed) and (
            removed or row.text == texts[row.doc_id]
        )


def test_removes_line_wrapped_near_duplicates_and_keeps_short_footers(spark):
    # Synthetic data. The edits leave no unchanged run of 50 consecutive words.
    text_a, text_b, text_c, text_d = (generate_text(seed, 96) for seed in range(4))
    footer = generate_text(4, 20)
    before = fill(generate_text(5, 80))
    after = fill(generate_text(6, 80))
    unchanged_texts = [
        fill(text_a),
        text_b,
        fill(text_c).replace("\n", "\n\n"),
        f"{fill(generate_text(7, 80))}\n\n{fill(text_d)}\n\n{footer}",
        f"{generate_text(8, 80)}\n{footer}",
        fill(replace_words(text_a, 20, 40, 60, 80)),
    ]
    expected_by_input = {
        fill(replace_words(text_a, 48), 40): "",
        fill(replace_words(text_b, 48)): "",
        fill(replace_words(text_c, 48)).replace("\n", "\n\n"): "",
        f"{before}\n\n{fill(replace_words(text_d, 48))}\n\n{after}\n\n{footer}": (
            f"{before}\n{after}\n\n{footer}"
        ),
    }
    rows = sorted(
        remove_repeated_passages(
            create_documents_df(
                spark, enumerate([*unchanged_texts, *expected_by_input])
            )
        ).collect()
    )
    assert [row.text for row in rows] == [*unchanged_texts, *expected_by_input.values()]


def test_deduplicates_edge_case_rows_only_across_different_ids(spark):
    rows = remove_repeated_passages(create_edge_case_documents_df(spark)).collect()
    expected = make_edge_case_rows()
    expected[10], expected[-1] = (10, ""), (None, "")
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert {row.spans for row in rows} == {"mine"}
