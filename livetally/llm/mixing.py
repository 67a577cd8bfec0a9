"""Resample a corpus to target domain weights, using soft domain membership for each document.

Document i has t_i tokens and posteriors p_i. At sampling rate r_i, it adds r_i t_i p_i to the
expected token counts per domain. The rates minimize the squared distance between those counts and
their targets, subject to 0 <= r_i <= max_rate. They are fitted by projected gradient descent with
momentum, starting from a uniform rate.

A document's gradient is the dot product of p_i and the relative residuals per domain, so its rate
can be recomputed from p_i and the short residual history. Each step is one Spark aggregation, and
the rates are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import nest_rows, stored, unnest_rows, uniform

# Convergence tolerance, as a fraction of the total target tokens. Fitting stops when all domain
# totals are within this tolerance of their targets, or change by less than 1% of it in one step.
_TOLERANCE = 1e-3
_MAX_STEPS = 100

SamplingRateFn = Callable[[Column], Column]


def _build_rate_fn(
    initial_rate: float, max_rate: float, residuals: Sequence[np.ndarray]
) -> SamplingRateFn:
    """Build a UDF that maps a domain membership to its rate by replaying the gradient steps."""

    def compute_rates(memberships: pa.Array) -> pa.Array:
        posteriors = memberships.field("posteriors").flatten().to_numpy()
        rates = lookahead = np.full(len(memberships), initial_rate)
        for step, residual in enumerate(residuals):
            gradient = posteriors.reshape(-1, len(residual)) @ residual
            prev_rates = rates
            rates = np.clip(lookahead - gradient, 0, max_rate)
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return pa.array(rates)

    return F.arrow_udf(compute_rates, "double")


def _expected_tokens_by_domain(
    memberships: DataFrame, rate_fn: SamplingRateFn, n_classes: int
) -> np.ndarray:
    expected_tokens = rate_fn(F.struct("posteriors")) * F.col("n_tokens")
    doc_tokens = memberships.select(expected_tokens.alias("tokens"), "posteriors")
    sum_exprs = (
        f"nvl(sum(tokens * posteriors[{index}]), 0)" for index in range(n_classes)
    )
    return np.array(doc_tokens.selectExpr(*sum_exprs).first())


@dataclass(frozen=True, eq=False)
class Mixture:
    """Fitted sampling rates, with target (``wanted``) and ``expected`` token counts per domain."""

    wanted: dict[str, float]
    expected: dict[str, float]
    members: DataFrame
    membership: Column
    rate: SamplingRateFn

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` for each row.

        ``copies`` is the rate, stochastically rounded using a value derived from the ID and
        ``seed``. Rows with the same ID share that value, as do all rows with a null ID.
        """
        with_rates = self.members.withColumn("rate", self.rate(F.struct("posteriors")))
        return with_rates.withColumn("copies", _sample_copy_count(seed))

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row ``copies`` times. Texts are reclassified to avoid a shuffle."""
        # Apply the rate UDF directly to the membership so that both run in the same Python worker.
        rows = nest_rows(docs, "doc_id", self.rate(self.membership).alias("rate"))
        return unnest_rows(
            rows.select(
                "row", F.explode(F.array_repeat(F.lit(True), _sample_copy_count(seed)))
            )
        )


def _sample_copy_count(seed: int) -> Column:
    return F.floor(F.col("rate") + uniform("doc_id", F.lit(seed))).cast("int")


def fit_mixture(
    docs: DataFrame,
    membership: Column,
    target_weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
) -> Mixture:
    """Fit sampling rates to match ``target_weights``, giving all other domains zero weight.

    ``membership`` must come from ``fit_domain_classifier`` with the same domains in the same order.
    ``total_tokens`` defaults to the corpus size, capped at what ``max_rate`` passes over the
    scarcest domain allow. The weight of a domain missing from the corpus is redistributed to the
    others; if all are missing, every rate is 1, capped at ``max_rate``. Infeasible targets are
    approximated as closely as possible. Texts without words keep the uniform initial rate, and
    duplicate rows are counted separately.
    """
    weights = np.array([*target_weights.values(), 0.0])
    if weights.min() < 0 or not weights.any() or max_rate <= 0:
        raise ValueError(
            "weights must not be negative or all zero, and max_rate must be positive"
        )
    memberships = stored(
        docs.select("doc_id", membership.alias("of")).select("doc_id", "of.*")
    )
    available_tokens = _expected_tokens_by_domain(
        memberships, lambda _: F.lit(1.0), len(weights)
    )
    weights[available_tokens < 1] = 0
    if not weights.any():
        weights = available_tokens.copy()
    weights /= weights.sum() or 1
    if total_tokens is None:
        total_tokens = min(
            [
                available_tokens.sum(),
                *(max_rate * available_tokens[weights > 0] / weights[weights > 0]),
            ]
        )
    target_tokens = total_tokens * weights

    initial_rate = float(
        min(
            max_rate,
            total_tokens / available_tokens.sum() if available_tokens.any() else 1,
        )
    )
    residuals, expected_tokens = (), initial_rate * available_tokens
    for _ in range(_MAX_STEPS):
        if np.abs(expected_tokens - target_tokens).max() <= _TOLERANCE * total_tokens:
            break
        # Scaling by the available tokens bounds the curvature at 1, so a step size of 1 is safe.
        residuals += (
            (expected_tokens - target_tokens) / np.maximum(available_tokens, 1),
        )
        prev_tokens = expected_tokens
        expected_tokens = _expected_tokens_by_domain(
            memberships, _build_rate_fn(initial_rate, max_rate, residuals), len(weights)
        )
        if (
            np.abs(expected_tokens - prev_tokens).max()
            < _TOLERANCE / 100 * total_tokens
        ):
            break
    tokens_by_domain = (
        dict(zip(target_weights, tokens.tolist()))
        for tokens in (target_tokens, expected_tokens)
    )
    return Mixture(
        *tokens_by_domain,
        memberships,
        membership,
        _build_rate_fn(initial_rate, max_rate, residuals),
    )
