"""DataFrame size estimates from the query plan, without running a job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from livetally.settings import SMALL_BYTES


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, capped at the total size of the sources.

    The cap is needed because the optimizer multiplies the sizes of the two sides of a join.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    source_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return min(plan.stats().sizeInBytes(), source_bytes)


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is read from its sources without a shuffle."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return not re.search(
        r"^[ :+-]*(Aggregate|Join|Window|Sort|Repartition)", plan, re.MULTILINE
    )


def is_small(df: DataFrame) -> bool:
    """Return whether processing ``df`` in one task is faster than running a job to optimize it."""
    return estimated_bytes(df) < SMALL_BYTES.of(df.sparkSession)
