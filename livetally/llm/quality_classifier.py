"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
One model is trained per shard of examples in parallel, and Spark averages their sparse weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.examples import sample_labelled_texts
from livetally.llm.frames import parts, stored, use_small_batches
from livetally.llm.words import hash_windows, hash_words, apply_text_udf, remix_hashes
from livetally.storage.scratch import scratch_scope

# Feature 0 is the intercept.
N_FEATURES = 1 << 20

_SHARD_EXAMPLES = 2048
_SHARD_BYTES = 16 << 20

# A word's shape drops lowercase letters, leaving uppercase letters, digits and punctuation.
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", b"A" * 26 + b"0" * 10
)
_LOWERCASE_BYTES = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_REPEATED_WORD_FEATURE = 1


def extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse vector of feature indices and the square roots of their per-word frequencies.

    Features are unigrams and bigrams of words and word shapes. Shapes let signals such as all caps,
    symbol noise and repeated words generalise to words not seen in training.
    """
    words = text.split()
    if not words:
        return np.zeros(1, np.int32), np.ones(1, np.float32)
    hashes = hash_words(words)
    shapes = remix_hashes(
        hash_words(
            b" ".join(words).translate(_WORD_SHAPE_TABLE, _LOWERCASE_BYTES).split(b" ")
        )
    )
    shapes[1:][hashes[1:] == hashes[:-1]] = _REPEATED_WORD_FEATURE
    ngrams = np.concatenate(
        [hashes, hash_windows(hashes, 2), shapes, hash_windows(shapes, 2)]
    )
    feature_ids = (ngrams % np.uint64(N_FEATURES - 1)).astype(np.int32) + 1
    indices, counts = np.unique(feature_ids, return_counts=True)
    frequencies = np.append(1.0, counts / len(words)).astype(np.float32)
    return np.append(np.int32(0), indices), np.sqrt(frequencies)


def _sigmoid(margin: float) -> float:
    return float(0.5 + 0.5 * np.tanh(0.5 * margin))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-feature learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4

    def learn(self, examples: pa.Table) -> pa.Table:
        """Train on one shard of examples for ``epochs`` passes and return the non-zero weights."""
        examples = examples.sort_by([("turn", "ascending"), ("label", "ascending")])
        vectors = [extract_features(text.as_py()) for text in examples["text"]]
        linear = np.zeros(N_FEATURES)
        grad_sq_sum = np.zeros(N_FEATURES)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, examples["label"].to_pylist()):
                old_sum = grad_sq_sum[indices]
                weights = self._weights(linear[indices], old_sum)
                gradient = np.float64(_sigmoid(weights @ values) - label) * values
                grad_sq_sum[indices] = new_sum = old_sum + gradient**2
                linear[indices] += (
                    gradient
                    - (np.sqrt(new_sum) - np.sqrt(old_sum)) / self.alpha * weights
                )
        active = np.flatnonzero(np.abs(linear) > self.l1)
        return pa.table(
            {
                "feature": active,
                "weight": self._weights(linear[active], grad_sq_sum[active]),
            }
        )

    def _weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - np.clip(linear, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_quality_weights(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    learner: Ftrl = Ftrl(),
) -> np.ndarray:
    """Fit one weight per feature on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; values other than 0 and 1 are ignored. If there are
    no training examples, all weights are zero.
    """
    labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    with scratch_scope():
        examples = stored(sample_labelled_texts(docs, labels, max_examples))
        n_examples, n_bytes = examples.selectExpr(
            "count(*)", "nvl(sum(octet_length(text)), 0)"
        ).first()
        n_shards = max(parts(n_examples, _SHARD_EXAMPLES), parts(n_bytes, _SHARD_BYTES))
        # Deduplicate examples so that repeated texts neither bias the model nor skew a shard.
        examples = examples.selectExpr("label", "binary(text) AS text").distinct()
        sharded = examples.withColumn("turn", F.xxhash64("text"))
        sharded = sharded.withColumn("shard", F.pmod("turn", F.lit(n_shards))).groupBy(
            "shard"
        )
        shard_weights = sharded.applyInArrow(
            lambda rows: learner.learn(rows), "feature long, weight double"
        )
        mean_weights = (
            shard_weights.groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
    weights = np.zeros(N_FEATURES, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if score >= 0.5).

    Each row is scored independently from its text alone, with no shuffle. A text with no words is
    scored on the intercept only, and untrained weights score every text as 0.5.
    """
    use_small_batches(docs.sparkSession)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_text(text: bytes) -> float:
        indices, values = extract_features(text)
        return _sigmoid(broadcast_weights.value[indices].astype(np.float64) @ values)

    scored = docs.withColumn("score", apply_text_udf(score_text, "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
