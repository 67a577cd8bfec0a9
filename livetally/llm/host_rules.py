"""Document quality rules, and host-level filtering based on each host's failure rate."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import stored
from livetally.llm.words import hash_windows, hash_words, apply_text_udf

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Minimum and maximum weight of the prior, as an equivalent number of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting short or repetitive documents and hosts with high failure rates."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5

    def fails(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


class BetaPrior(NamedTuple):
    failures: float
    passes: float


def _compute_text_metrics(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    window_hashes = hash_windows(hash_words(words), _REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = np.flatnonzero(counts[inverse] > 1)
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _NON_WORD_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": np.minimum(
            np.diff(repeat_starts, append=len(words)), _REPEAT_WINDOW
        ).sum(),
    }


def compute_document_metrics(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, the text metrics and a ``base_failed`` flag for each row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated 3-word windows.
    """
    metrics_col = apply_text_udf(_compute_text_metrics, _METRICS_SCHEMA).alias(
        "measures"
    )
    doc_metrics = docs.select("doc_id", host.cast("string").alias("host"), metrics_col)
    return doc_metrics.select("doc_id", "host", "measures.*").withColumn(
        "base_failed", rules.fails()
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior on host failure rates using the beta-binomial method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior. Sampling
    noise from small hosts is subtracted from the observed variance.
    """
    rate_expr = "host_failures / host_docs"
    mean, variance, sampling_noise = host_counts.selectExpr(
        f"nvl(avg({rate_expr}), 0)", f"var_samp({rate_expr})", "avg(1 / host_docs)"
    ).first()
    min_weight, weight = _PRIOR_WEIGHT_BOUNDS
    if variance and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            weight = min(weight, max(min_weight, 1 / correlation - 1))
    return BetaPrior(mean * weight, (1 - mean) * weight)


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's counts, failure rate (shrunk towards the prior) and rejection flag."""
    count_aggs = F.count("*").alias("host_docs"), F.count_if("base_failed").alias(
        "host_failures"
    )
    host_counts = stored(
        doc_metrics.filter("host IS NOT NULL").groupBy("host").agg(*count_aggs)
    )
    prior = fit_prior(host_counts)
    smoothed_rate = (F.col("host_failures") + prior.failures) / (
        F.col("host_docs") + sum(prior)
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def apply_host_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return document and host metrics per row, with ``kept`` true if both pass the rules.

    ``host`` is any expression over ``docs``, such as the host part of a URL. Rows with a null host
    are checked against the document rules only, texts without words fail, and duplicate rows are
    counted separately.
    """
    doc_metrics = stored(compute_document_metrics(docs, host, rules))
    host_metrics = stored(evaluate_hosts(doc_metrics, rules))
    # Both sides are materialized, so adaptive query execution can split partitions skewed by host.
    joined = doc_metrics.join(host_metrics, "host", "left")
    kept_expr = "NOT base_failed AND host_rejected IS NOT TRUE AS kept"
    return joined.selectExpr(
        *doc_metrics.drop("host").columns, kept_expr, *host_metrics.columns
    )
