"""Operators on changelogs of signed rows, where ``weight`` is 1 for an insert and -1 for a delete.

Joins multiply weights and aggregations sum them, so results do not depend on the order of changes,
and any part of a changelog can be replaced by its net rows. An *amount* is a column already
multiplied by the weight, such as the revenue that a row adds or retracts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "weight"

_COPIES_PER_RUN = 100_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def sum_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum ``columns`` per key, preserving the column names."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in columns)
    )


def with_amount(changes: DataFrame, name: str, value_expr: str) -> DataFrame:
    """Add the amount column ``name``: the SQL expression ``value_expr`` times the row's weight."""
    return changes.selectExpr("*", f"{WEIGHT} * ({value_expr}) AS {name}")


def negate_changes(changes: DataFrame, amount_cols: Sequence[str] = ()) -> DataFrame:
    """Return retractions for ``changes`` by negating their weights and amounts."""
    return changes.withColumns({name: -F.col(name) for name in (WEIGHT, *amount_cols)})


def retractable_sum(
    changes: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Sum amounts per key over inserts and deletes, with the net row count as ``n_live``.

    Keys with no live rows are retained so that a stream in update mode can emit them as deletes.
    """
    return sum_by(changes, keys, [*amount_cols, WEIGHT]).withColumnRenamed(
        WEIGHT, "n_live"
    )


def net(
    changes: DataFrame, keys: Sequence[str], amount_cols: Sequence[str] = ()
) -> DataFrame:
    """Compact a changelog to one net row per key, dropping keys whose changes cancel out."""
    columns = [WEIGHT, *amount_cols]
    return sum_by(changes, keys, columns).filter(
        " OR ".join(f"{c} != 0" for c in columns)
    )


def get_live_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more inserts than deletes, with their multiplicity as ``weight``."""
    return sum_by(changes, keys, [WEIGHT]).filter(f"{WEIGHT} > 0")


def get_distinct_live_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each live key with weight 1, ignoring duplicate inserts and unmatched deletes."""
    return get_live_rows(changes, keys).selectExpr(*keys, f"1 AS {WEIGHT}")


def find_violations(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose ``net`` weight is neither 0 nor 1, with ``n_inserts`` and ``n_deletes``."""
    counts = changes.groupBy(*keys).agg(
        F.expr(f"count_if({WEIGHT} > 0) AS n_inserts"),
        F.expr(f"count_if({WEIGHT} < 0) AS n_deletes"),
        F.expr(f"sum({WEIGHT}) AS net"),
    )
    return counts.filter("net NOT IN (0, 1)")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by ``order``. Aggregating reduces hot keys before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    latest = F.expr(f"max_by(struct({value_cols}), struct({', '.join(order)})) AS last")
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "last.*")


def explode_weights(changes: DataFrame) -> DataFrame:
    """Explode a row of weight n into abs(n) rows of weight 1 or -1, numbered by ``copy`` from 1.

    Weights can be very large, so copies are split into chunks and repartitioned before expansion.
    """
    n_copies = f"abs(bigint({WEIGHT}))"
    chunks = changes.filter(f"{WEIGHT} != 0").selectExpr(
        "*", f"explode(sequence(1L, {n_copies}, {_COPIES_PER_RUN}L)) AS _first"
    )
    return chunks.repartition(*chunks.columns).selectExpr(
        *(name for name in changes.columns if name != WEIGHT),
        f"int(sign({WEIGHT})) AS {WEIGHT}",
        f"explode(sequence(_first, least(_first + {_COPIES_PER_RUN - 1}, {n_copies}))) AS copy",
    )
