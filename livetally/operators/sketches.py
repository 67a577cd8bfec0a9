"""Approximate aggregates from mergeable sketches, built in one pass without shuffling input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches are merged in two stages, so that no task receives one from every other task.
_MERGE_TASKS = 128

# Sketch sizes, for an error of about 0.04% of the rank, 0.8% of a distinct count, and at most
# 0.1% of all rows in a key's count.
_QUANTILE_SKETCH_SIZE = 8192
_DISTINCT_SKETCH_LOG_SIZE = 14
_FREQUENT_SKETCH_SIZE = 3000


def _build_sketches(
    df: DataFrame, keys: Sequence[str], build_expr: str, merge_expr: str
) -> DataFrame:
    """Return the exact ``n_rows`` and a ``sketch`` per key, using the given SQL aggregates."""
    salt = F.expr(f"spark_partition_id() % {_MERGE_TASKS}")
    partials = df.withColumn("_lane", salt).groupBy(*keys, "_lane")
    partials = partials.agg(
        F.expr(f"{build_expr} AS sketch"), F.expr("count(*) AS n_rows")
    )
    return partials.groupBy(*keys).agg(
        F.expr(f"{merge_expr} AS sketch"), F.expr("sum(n_rows) AS n_rows")
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    kind: str = "bigint",
) -> DataFrame:
    """Estimate the ``quantile`` of a bigint or double ``value`` per key and ``pct``.

    The result is always a value that occurs in the input.
    """
    sketches = _build_sketches(
        df,
        keys,
        f"kll_sketch_agg_{kind}({value}, {_QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_{kind}(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    quantile_structs = ", ".join(
        f"struct({pct} AS pct, kll_sketch_get_quantile_{kind}(sketch, {pct / 100}D) AS quantile)"
        for pct in percentiles
    )
    return sketches.selectExpr(*keys, "n_rows", f"inline(array({quantile_structs}))")


def approx_distinct_over_time(
    df: DataFrame, key: str, period: str, value: str
) -> DataFrame:
    """Estimate each key's distinct count per period (``in_period``) and cumulatively (``so_far``)."""
    sketches = _build_sketches(
        df,
        [key, period],
        f"hll_sketch_agg({value}, {_DISTINCT_SKETCH_LOG_SIZE})",
        "hll_union_agg(sketch)",
    )
    running_window = f"PARTITION BY {key} ORDER BY {period} ROWS UNBOUNDED PRECEDING"
    return sketches.selectExpr(
        key,
        period,
        "n_rows",
        "hll_sketch_estimate(sketch) AS in_period",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({running_window})) AS so_far",
    )


def approx_frequent_values(
    df: DataFrame, key: str, value: str, min_share: float
) -> DataFrame:
    """Return each key's values whose ``n_estimate`` is at least ``min_share`` of its rows."""
    sketches = _build_sketches(
        df,
        [key],
        f"approx_top_k_accumulate({value}, {_FREQUENT_SKETCH_SIZE})",
        f"approx_top_k_combine(sketch, {_FREQUENT_SKETCH_SIZE})",
    )
    # At most 1 / min_share values can reach the threshold; twice that allows for estimation error.
    top_k = min(math.ceil(2 / min_share), _FREQUENT_SKETCH_SIZE)
    counts = sketches.selectExpr(
        key, "n_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return counts.filter(f"count >= {min_share} * n_rows").selectExpr(
        key, f"item AS {value}", "count AS n_estimate"
    )
