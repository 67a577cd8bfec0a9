"""Key lookups on large tables, using predicate pushdown and semi joins."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.operators.changelog import union_all
from livetally.operators.sizes import is_small
from livetally.settings import MAX_BROADCAST_KEYS, MAX_LISTED_KEYS
from livetally.storage.scratch import materialize

# With this setting, Parquet skips the pages between the values of an IN list only up to this
# length. Much longer lists would cause a stack overflow.
_IN_FILTER_THRESHOLD = 128
IN_FILTER_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_IN_FILTER_THRESHOLD)
}

# Changes mostly touch recent keys and a few old ones. A single range would scan everything between.
_MAX_RANGES = 16

RowFilter = Callable[[DataFrame], DataFrame]


class _KeyStats(NamedTuple):
    n_keys: int
    lowest: int
    highest: int


class KeySet:
    """The distinct integer keys of single-column DataFrames, computed and counted lazily.

    Lookups take the table's key as a SQL expression. Up to ``MAX_LISTED_KEYS`` keys are pushed down
    to the Parquet scan as IN lists, reading about one page per key from a sorted table. A larger
    set is pushed down as a few ranges and then semi-joined, using a broadcast if it is small enough.
    """

    def __init__(self, *frames: DataFrame):
        self._frames = frames

    def exactly(self, key: str) -> RowFilter:
        """Return a filter that keeps only the rows of a stored table whose ``key`` is in the set."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            pruned_df = df.filter(self._near(key))
            return (
                self._semi_join(pruned_df, key) if self._listed is None else pruned_df
            )

        return filter_by_keys

    def at_least(self, key: str) -> RowFilter:
        """Like ``exactly``, but keep unmatched rows when removing them is not worth the cost."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if is_small(df):
                return df
            pruned_df = df.filter(self._near(key))
            return self.thin_out(pruned_df, key) if self._listed is None else pruned_df

        return filter_by_keys

    def thin_out(self, df: DataFrame, key: str) -> DataFrame:
        """Drop unmatched rows ahead of a join on ``key``, when that avoids shuffling them."""
        return (
            df
            if is_small(df) or not self._fits_a_broadcast
            else self._semi_join(df, key)
        )

    def _semi_join(self, df: DataFrame, key: str) -> DataFrame:
        keys = self._keys.hint("broadcast" if self._fits_a_broadcast else "merge")
        return df.join(keys, F.expr(f"{key} = _key"), "left_semi")

    def _near(self, key: str) -> str:
        """Build a pushdown predicate matching all keys: exact for IN lists, a superset for ranges."""
        if self._listed is None:
            predicates = [
                f"({key} >= {low} AND {key} <= {high})" for low, high in self._ranges
            ]
        else:
            offsets = range(0, len(self._listed), _IN_FILTER_THRESHOLD)
            in_lists = (
                ", ".join(map(str, self._listed[i : i + _IN_FILTER_THRESHOLD]))
                for i in offsets
            )
            predicates = [f"{key} IN ({values})" for values in in_lists]
        return " OR ".join(predicates) or "false"

    @property
    def _fits_a_broadcast(self) -> bool:
        return self._extent.n_keys <= MAX_BROADCAST_KEYS.of(self._keys.sparkSession)

    @property
    def _distinct(self) -> DataFrame:
        return union_all(df.toDF("_key") for df in self._frames).dropna().distinct()

    @cached_property
    def _listed(self) -> list[int] | None:
        max_keys = MAX_LISTED_KEYS.of(self._frames[0].sparkSession)
        keys = self._distinct.coalesce(1).take(max_keys + 1)
        return sorted(key for (key,) in keys) if len(keys) <= max_keys else None

    @cached_property
    def _keys(self) -> DataFrame:
        return materialize(self._distinct)

    @cached_property
    def _extent(self) -> _KeyStats:
        return _KeyStats(
            *self._keys.selectExpr("count(_key)", "min(_key)", "max(_key)").first()
        )

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        """The minimum and maximum key in each equal-width bucket of the key range."""
        n_keys, min_key, max_key = self._extent
        if not n_keys:
            return []
        bucket = F.expr(
            f"width_bucket(_key, {min_key}D, {max_key}D, {_MAX_RANGES - 1})"
        )
        bucket_bounds = self._keys.groupBy(bucket).agg(F.min("_key"), F.max("_key"))
        return sorted(row[1:] for row in bucket_bounds.collect())
