from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from livetally.llm.domain_classifier import fit_domain_classifier
from livetally.llm.mixing import fit_mixture
from livetally.llm.queries import (
    LANGUAGE_WEIGHTS,
    fit_language_mixture,
    read_documents,
    soft_domain_mixing,
)
from livetally.llm.tokens import build_token_encoder
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)


def passthrough_features():
    return F.struct("n_tokens", "posteriors")


@pytest.fixture(scope="module")
def soft_members(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.2, 0.5, 0.3], 3000).tolist()
    rows = ((n, int(rng.integers(1, 500)), [*posteriors[n], 0.0]) for n in range(3000))
    return create_df(
        spark, rows, "doc_id long, n_tokens long, posteriors array<double>"
    ).coalesce(2)


def count_domain_tokens(rows, weight_col: str) -> np.ndarray:
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_unlabelled_documents_are_classified(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    labels_df = docs_df.filter("doc_id % 2 = 0").selectExpr("doc_id", "lang AS domain")
    membership = fit_domain_classifier(docs_df, labels_df, ["en", "de"])
    rows = (
        docs_df.filter("doc_id % 2 = 1")
        .select("lang", membership["posteriors"])
        .collect()
    )
    correct = [
        np.argmax(posteriors) == {"en": 0, "de": 1}.get(lang, 2)
        for lang, posteriors in rows
    ]
    assert np.mean(correct) > 0.97


def test_sample_mixture_matches_language_weights(spark, sample_dir):
    rows = soft_domain_mixing(spark, sample_dir).collect()
    tokens = count_domain_tokens(rows, "rate")
    assert tokens / tokens.sum() == pytest.approx(
        [*LANGUAGE_WEIGHTS.values(), 0], abs=0.003
    )
    assert len(rows) == 1000 and {row.copies for row in rows} == {0, 1}


def test_soft_membership_mixture_meets_token_targets(soft_members):
    weights = {"a": 2, "b": 1.5, "c": 1.5}
    rows = (
        fit_mixture(soft_members, passthrough_features(), weights, 500_000, max_rate=4)
        .rates()
        .collect()
    )
    target_tokens = [200_000, 150_000, 150_000, 0]
    assert count_domain_tokens(rows, "rate") == pytest.approx(target_tokens, abs=500)
    assert count_domain_tokens(rows, "copies") == pytest.approx(target_tokens, rel=0.05)
    assert 0 <= min(row.rate for row in rows) < 1 < max(row.rate for row in rows) <= 4


def test_infeasible_targets_yield_closest_feasible_mixture(spark):
    rows = [
        (1, 900, [1.0, 0.0, 0.0]),
        (2, 100, [0.0, 1.0, 0.0]),
        (3, 100, [0.0, 0.0, 1.0]),
    ]
    docs_df = create_df(
        spark, rows, "doc_id long, n_tokens long, posteriors array<double>"
    )
    mixture = fit_mixture(
        docs_df, passthrough_features(), {"a": 1, "b": 1}, total_tokens=1000, max_rate=2
    )
    assert mixture.wanted == {"a": 500, "b": 500}
    assert mixture.expected == pytest.approx({"a": 500, "b": 200})
    copies = Counter(row.doc_id for row in mixture.resample(docs_df).collect())
    assert copies == Counter(
        {row.doc_id: row.copies for row in mixture.rates().collect()}
    )
    assert (copies[2], copies[3]) == (2, 0)


def test_tokens_can_be_counted_by_a_tokenizer(spark, tokenizer_path):
    docs_df = create_documents_df(spark, [(1, "antidisestablishment")])
    encode = build_token_encoder(spark, tokenizer_path)
    labels_df = docs_df.selectExpr("doc_id", "lang AS domain")
    membership = fit_domain_classifier(docs_df, labels_df, ["en"], encode=encode)
    assert (
        docs_df.select(membership["n_tokens"]).first()[0]
        == len(encode("antidisestablishment"))
        > 1
    )


@pytest.mark.parametrize("lang", ["en", "unheard of", None])
def test_preserves_edge_case_rows_with_at_most_one_domain(spark, lang):
    docs_df = create_edge_case_documents_df(spark).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    resampled_df = fit_language_mixture(docs_df).resample(docs_df)
    assert resampled_df.columns == docs_df.columns
    assert get_physical_plan(resampled_df).count("ArrowEvalPython") == 1
    assert Counter(row[:2] for row in resampled_df.collect()) == Counter(
        make_edge_case_rows()
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert fit_language_mixture(create_documents_df(spark, [])).rates().isEmpty()
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(create_documents_df(spark, []), passthrough_features(), {"a": 0})
