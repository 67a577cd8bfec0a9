"""Skew-tolerant running sums, totals, lead and lag per key.

A window processes all rows of a key in one task. Here a hot key is split into slices at sampled
cut points. Each slice gets its own window, and a small table of slice totals carries the sums over
from one slice to the next. Sampling only affects load balancing: the result is the same for any
choice of cut points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.operators.sizes import is_plain_scan, is_small
from livetally.settings import SLICE_ROWS
from livetally.storage.scratch import materialize

_SAMPLES_PER_SLICE = 16

# A key that would get fewer cut points than this is not worth slicing.
_MIN_CUTS = 4

# Beyond this many cut points the slices grow instead. This bounds every broadcast in this module.
_MAX_CUTS = 16_384

Expressions = Mapping[str, str]


class _ScanSpec(NamedTuple):
    running: Expressions
    totals: Expressions
    following: Expressions
    preceding: Expressions


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must have no ties within a key.

    ``cuts`` has one row per hot key, holding the sorted cut points at which its slices begin.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Choose cut points for the hot keys of ``df``. This samples ``df`` unless it is small."""
        unsliced = cls(tuple(keys), tuple(order))
        if is_small(df):
            return unsliced
        hot_keys = materialize(unsliced._hot_keys(df))
        n_hot_rows = hot_keys.selectExpr("sum(n_rows)").first()[0]
        if not n_hot_rows:
            return unsliced
        cuts = materialize(unsliced._draw_cuts(df, hot_keys, n_hot_rows))
        max_cuts = cuts.selectExpr("max(size(_cuts))").first()[0]
        return (
            replace(unsliced, cuts=cuts, most_cuts=max_cuts) if max_cuts else unsliced
        )

    def refine(self, df: DataFrame, extra_keys: Sequence[str]) -> Sequences:
        """Add partition keys, keeping the order. A finer key can be hot only if a current one is."""
        keys = (*self.keys, *extra_keys)
        if self.cuts is None:
            return Sequences(keys, self.order)
        return Sequences.of(df, keys, self.order)

    def scan(
        self,
        df: DataFrame,
        running: Expressions | None = None,
        totals: Expressions | None = None,
        following: Expressions | None = None,
        preceding: Expressions | None = None,
    ) -> DataFrame:
        """Add window columns, given as mappings from column name to SQL expression.

        ``running`` expressions are summed up to and including the current row, and ``totals`` over
        the whole key; neither may be null. ``following`` (lead) and ``preceding`` (lag) come from
        the key's next and previous row, and are null if there is no such row.
        """
        spec = _ScanSpec(running or {}, totals or {}, following or {}, preceding or {})
        if self.cuts is None:
            return df.selectExpr("*", *self._windows(self.keys, spec))

        df = _materialize_if_expensive(df)
        spec_with_flags = spec._replace(
            following={**spec.following, "_goes_on": "true"},
            preceding={**spec.preceding, "_went_before": "true"},
        )
        window_exprs = self._windows([*self.keys, "_slice"], spec_with_flags)
        windowed_df = self._sliced(df, "left").selectExpr("*", *window_exprs)
        carryover_df = self._edges(self._sliced(df, "inner"), spec)
        same_slice = self._has_key("_edge_key") & F.expr("_slice = _edge_slice")
        return windowed_df.join(
            F.broadcast(carryover_df), same_slice, "left"
        ).selectExpr(
            *df.columns,
            *(f"{name} + coalesce(_edge_{name}, 0) AS {name}" for name in spec.running),
            *(f"coalesce(_edge_{name}, {name}) AS {name}" for name in spec.totals),
            *(
                f"if(_goes_on, {name}, _edge_{name}) AS {name}"
                for name in spec.following
            ),
            *(
                f"if(_went_before, {name}, _edge_{name}) AS {name}"
                for name in spec.preceding
            ),
        )

    @property
    def _key(self) -> str:
        return f"struct({', '.join(self.keys)})"

    @property
    def _position(self) -> str:
        return f"struct({', '.join(self.order)})"

    def _has_key(self, struct: str) -> Column:
        return F.expr(" AND ".join(f"{name} <=> {struct}.{name}" for name in self.keys))

    def _sample(self, df: DataFrame, stride: int) -> DataFrame:
        """Sample about one row in ``stride``, as its ``_hot_key`` and sort position, ``cut``."""
        # Sampling with a plain filter lets Spark push it down to the scan.
        sample = df.filter(
            f"pmod(xxhash64({', '.join(self.keys + self.order)}), {stride}) = 0"
        )
        return sample.selectExpr(f"{self._key} AS _hot_key", f"{self._position} AS cut")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the largest keys worth slicing, with their estimated ``n_rows``."""
        slice_rows = SLICE_ROWS.of(df.sparkSession)
        stride = max(1, slice_rows // _SAMPLES_PER_SLICE)
        grouped = self._sample(df, stride).groupBy("_hot_key")
        key_counts = grouped.agg(F.expr(f"count(*) * {stride} AS n_rows"))
        hot_keys = key_counts.filter(f"n_rows > {_MIN_CUTS * slice_rows}")
        return hot_keys.orderBy(F.desc("n_rows")).limit(_MAX_CUTS // _MIN_CUTS)

    def _draw_cuts(
        self, df: DataFrame, hot_keys: DataFrame, n_hot_rows: int
    ) -> DataFrame:
        """Sample cut points. Slice size scales with the hot keys' row count, not the table's."""
        slice_rows = max(SLICE_ROWS.of(df.sparkSession), n_hot_rows // _MAX_CUTS)
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = self._sample(df, slice_rows // samples_per_slice)
        sample = sample.join(F.broadcast(hot_keys), "_hot_key", "left_semi")
        numbered = sample.selectExpr(
            "*", "row_number() OVER (PARTITION BY _hot_key ORDER BY cut) - 1 AS n"
        )
        cuts = numbered.filter(f"n > 0 AND n % {samples_per_slice} = 0")
        cuts = cuts.orderBy(F.xxhash64("_hot_key", "n")).limit(_MAX_CUTS)
        cuts_by_key = cuts.groupBy("_hot_key").agg(
            F.expr("sort_array(collect_list(cut)) AS _cuts")
        )
        return cuts_by_key.filter(f"size(_cuts) >= {_MIN_CUTS}")

    def _sliced(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``_slice``, the number of the key's cut points at or before each row.

        The binary search is unrolled because Spark generates code for plain expressions but
        interprets lambda functions. An ``inner`` join keeps only the hot keys.
        """
        sliced = df.join(F.broadcast(self.cuts), self._has_key("_hot_key"), how)
        sliced = sliced.selectExpr("*", f"{self._position} AS _position", "0 AS _slice")
        for step in (
            1 << power for power in reversed(range(self.most_cuts.bit_length()))
        ):
            reached_cut = f"get(_cuts, _slice + {step - 1}) <= _position"
            sliced = sliced.withColumn(
                "_slice", F.expr(f"_slice + if({reached_cut}, {step}, 0)")
            )
        return sliced.drop("_hot_key", "_cuts", "_position")

    def _windows(self, keys: Sequence[str], spec: _ScanSpec) -> list[str]:
        running, totals, following, preceding = spec
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(self.order)}"
        running_window = f"{window} ROWS UNBOUNDED PRECEDING"
        full_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return [
            *(
                f"sum({expr}) OVER ({running_window}) AS {name}"
                for name, expr in running.items()
            ),
            *(
                f"sum({expr}) OVER ({full_window}) AS {name}"
                for name, expr in totals.items()
            ),
            *(
                f"lead({expr}) OVER ({window}) AS {name}"
                for name, expr in following.items()
            ),
            *(
                f"lag({expr}) OVER ({window}) AS {name}"
                for name, expr in preceding.items()
            ),
        ]

    def _edges(self, hot_df: DataFrame, spec: _ScanSpec) -> DataFrame:
        """Compute each slice's carryover from its key's other slices: at most two rows per cut."""
        running, totals, following, preceding = spec
        agg_exprs = [
            *(f"sum({expr}) AS {name}" for name, expr in {**running, **totals}.items()),
            *(
                f"min_by({expr}, {self._position}) AS {name}"
                for name, expr in following.items()
            ),
            *(
                f"max_by({expr}, {self._position}) AS {name}"
                for name, expr in preceding.items()
            ),
        ]
        slices = hot_df.groupBy(*self.keys, "_slice").agg(*map(F.expr, agg_exprs))
        key_window = f"PARTITION BY {', '.join(self.keys)}"
        ordered_window = f"{key_window} ORDER BY _slice"
        preceding_window = (
            f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return slices.selectExpr(
            f"{self._key} AS _edge_key",
            "_slice AS _edge_slice",
            *(
                f"sum({name}) OVER ({preceding_window}) AS _edge_{name}"
                for name in running
            ),
            *(f"sum({name}) OVER ({key_window}) AS _edge_{name}" for name in totals),
            *(
                f"lead({name}) OVER ({ordered_window}) AS _edge_{name}"
                for name in following
            ),
            *(
                f"lag({name}) OVER ({ordered_window}) AS _edge_{name}"
                for name in preceding
            ),
        )


def _materialize_if_expensive(df: DataFrame) -> DataFrame:
    return df if is_small(df) or is_plain_scan(df) else materialize(df)


def scan_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: Expressions
) -> DataFrame:
    """Run one ``Sequences.scan``, computing ``df`` once for both the sample and the scan."""
    df = _materialize_if_expensive(df)
    return Sequences.of(df, keys, order).scan(df, **columns)
