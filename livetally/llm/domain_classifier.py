"""Soft domain classification of texts using naive Bayes on hashed word features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.examples import sample_labelled_texts
from livetally.llm.words import hash_words, apply_text_udf
from livetally.storage.scratch import scratch_scope

_N_FEATURES = 1 << 18

# Weight of the pooled word distribution when smoothing each domain's distribution.
_SMOOTHING = 0.05

# Words are far from independent, so cap a text's effective word count at this value. This keeps
# the posteriors of mixed and ambiguous texts away from 0 and 1.
_EVIDENCE_WORDS = 8


def _extract_features(text: bytes) -> np.ndarray:
    return (hash_words(text.lower().split()) % np.uint64(_N_FEATURES)).astype(np.int32)


def _log_likelihoods(examples: DataFrame, n_classes: int) -> np.ndarray:
    """Compute log-likelihood ratios per feature and class, relative to the pooled distribution."""
    features_df = examples.select(
        "label", F.explode(apply_text_udf(_extract_features, "array<int>")).alias("at")
    )
    count_table = features_df.groupBy("at", "label").count().toArrow()
    counts = np.zeros((_N_FEATURES, n_classes), np.float32)
    counts[count_table["at"].to_numpy(), count_table["label"].to_numpy()] = count_table[
        "count"
    ].to_numpy()
    totals = counts.sum(axis=0, dtype=np.float64)
    rates = counts / np.maximum(totals, 1).astype(np.float32)
    pooled = rates.mean(axis=1, keepdims=True)
    ratios = np.divide(rates, pooled, out=np.ones_like(rates), where=pooled > 0)
    log_ratios = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
    is_active_class = (
        totals > 0 if totals.any() else np.arange(n_classes) == n_classes - 1
    )
    log_ratios[:, ~is_active_class] = -np.inf
    return log_ratios


def fit_domain_classifier(
    docs: DataFrame,
    labelled: DataFrame,
    domains: Sequence[str],
    max_examples: int = 4000,
    encode: Callable[[str], Sequence[int]] | None = None,
) -> Column:
    """Fit the classifier and return an expression for a text's ``n_tokens`` and ``posteriors``.

    ``labelled`` has ``doc_id`` and ``domain``. Training uses a class-balanced sample of at most
    ``max_examples`` of its rows. There is one posterior per entry in ``domains``, plus a final
    "other" class for all remaining labels. A domain without examples gets 0, and if there are no
    examples at all, every text is classified as "other". Tokens are counted with ``encode`` if
    given, otherwise as words. A text without words has all-zero posteriors.
    """
    position = F.array_position(
        F.array(*map(F.lit, domains)), F.col("domain").cast("string")
    )
    labels = labelled.select(
        "doc_id", F.pmod(position - 1, F.lit(len(domains) + 1)).alias("label")
    )
    with scratch_scope():
        examples = sample_labelled_texts(docs, labels, max_examples, balanced=True)
        log_ratios = _log_likelihoods(examples, len(domains) + 1)
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def classify(text: bytes) -> tuple[int, np.ndarray]:
        features = _extract_features(text)
        n_tokens = (
            len(encode(text.decode(errors="replace"))) if encode else len(features)
        )
        if not len(features):
            return n_tokens, np.zeros(model.value.shape[1])
        scores = model.value.take(features, axis=0).mean(axis=0, dtype=np.float64)
        odds = np.exp((scores - scores.max()) * min(len(features), _EVIDENCE_WORDS))
        return n_tokens, odds / odds.sum()

    return apply_text_udf(classify, "n_tokens long, posteriors array<double>")
