"""Top-N ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with their 1-based rank in ``place``.

    Each task keeps only its local top rows, so the window ranks at most ``n`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order)).alias("place")
    return df.orderBy(*order).limit(n).select(rank, "*")
