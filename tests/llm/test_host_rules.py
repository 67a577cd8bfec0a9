from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from livetally.llm.__main__ import main
from livetally.llm.host_rules import apply_host_rules, fit_prior
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
    sliding_windows,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_metrics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = sliding_windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_cli_computes_metrics_for_sample_corpus(
    spark, sample_dir, sample_texts, tmp_path
):
    main(["host_quality_rules", sample_dir, f"{tmp_path}/judged"])
    rows = (
        spark.read.parquet(f"{tmp_path}/judged")
        .select(*METRIC_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in rows) == Counter(
        compute_expected_metrics(*doc) for doc in sample_texts.items()
    )
    assert all(row.kept != row.base_failed for row in rows)


def test_metrics_handle_edge_cases_and_empty_input(spark):
    rows = (
        apply_host_rules(create_edge_case_documents_df(spark), F.col("source"))
        .select(*METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        compute_expected_metrics(*row) for row in make_edge_case_rows()
    )
    assert apply_host_rules(create_documents_df(spark, []), F.col("source")).isEmpty()


def test_drops_valid_documents_from_low_quality_host_but_not_small_sample_host(spark):
    host_counts = {f"site{n}": (n % 4, 20) for n in range(30)}
    host_counts |= {"farm": (90, 10), "unlucky": (2, 1), None: (50, 1)}
    host_texts = [
        (host, text)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["short"] * n_failed + [generate_text(0, 60)] * n_passed
    ]
    docs_df = create_df(
        spark,
        ((0, *row) for row in host_texts),
        "doc_id long, site string, text string",
    )
    results = apply_host_rules(docs_df, F.col("site")).collect()
    retained_counts = Counter(row.host for row in results if row.kept)
    assert retained_counts == {
        host: n_passed for host, (_, n_passed) in host_counts.items() if host != "farm"
    }


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    host_counts = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 5000)).tolist()
    )
    hosts_df = create_df(
        spark, [*host_counts, (10**9, 10**9)], "host_docs long, host_failures long"
    )
    assert fit_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)
