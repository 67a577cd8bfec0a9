"""Foreign-key joins of signed rows, for batch and streaming DataFrames.

``on`` always maps the parent's join keys to the child's. The result uses the child's key names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.operators.changelog import WEIGHT, get_live_rows


def skew_join(
    parents: DataFrame, children: DataFrame, on: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Join children (the left side) to their parents on a potentially skewed key.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Parents have usually just been aggregated
    by key, which would prevent this. Adding a key hash to the join keys forces a separate shuffle.
    """
    keys = list(on.values())
    parents = parents.withColumnsRenamed(dict(on))
    # Equal keys of different types would hash differently.
    same_type_keys = [
        key
        for key in keys
        if parents.schema[key].dataType == children.schema[key].dataType
    ]
    key_hash = f"hash({', '.join(same_type_keys) or 0}) AS _key_hash"
    parents = parents.selectExpr("*", key_hash)
    joined = children.selectExpr("*", key_hash).join(parents, [*keys, "_key_hash"], how)
    return joined.drop("_key_hash")


def live_join(
    parents: DataFrame,
    children: DataFrame,
    on: Mapping[str, str],
    amount_cols: Sequence[str] = (),
    split_hot_keys: bool = True,
) -> DataFrame:
    """Join signed rows, multiplying each child's weight and ``amount_cols`` by its parent's weight.

    A parent insert adds all its children and a parent delete retracts them, regardless of arrival
    order. Compact both sides with ``net`` first to limit fan-out. Children already aggregated by key
    have no skew, and keep their partitioning if ``split_hot_keys`` is disabled. Stream-stream joins
    also work, but retain every row in Spark's state store; ``join_changes`` stores only net rows.
    """
    parents = parents.withColumnRenamed(WEIGHT, "_parent_weight")
    if split_hot_keys and not children.isStreaming:
        joined = skew_join(parents, children, on)
    else:
        joined = children.join(parents.withColumnsRenamed(dict(on)), list(on.values()))
    scaled_cols = (WEIGHT, *amount_cols)
    other_cols = [
        name for name in joined.columns if name not in (*scaled_cols, "_parent_weight")
    ]
    return joined.selectExpr(
        *other_cols, *(f"{name} * _parent_weight AS {name}" for name in scaled_cols)
    )


def live_semi_join(
    parents: DataFrame, children: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return children with a live parent key, unchanged regardless of the parent's multiplicity."""
    live_keys = get_live_rows(parents, list(on)).drop(WEIGHT)
    return skew_join(live_keys, children, on, "left_semi")


def span_join(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    position: str,
    block: int = 64,
) -> DataFrame:
    """Range-join points by key to the integer spans [``start``, ``end``] that contain them.

    Spans are binned into blocks and joined on the block, so the only non-matching points compared
    are those near a span's endpoints.
    """
    block_expr = f"explode(sequence({start} DIV {block}, {end} DIV {block})) AS _block"
    spans = spans.filter(f"{start} <= {end}").selectExpr("*", block_expr)
    points = points.selectExpr("*", f"{position} DIV {block} AS _block")
    joined = points.join(spans, [*keys, "_block"]).filter(
        f"{position} >= {start} AND {position} <= {end}"
    )
    return joined.drop("_block", start, end)


def span_max(
    spans: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    position: str,
    value: str,
) -> DataFrame:
    """Return each point's maximum ``value`` over the spans with the same key that contain it.

    Spans are ranges of positive integers. Spans and points are joined on aligned power-of-two
    blocks, and each maps to only a logarithmic number of blocks. Span-point pairs are never
    materialized, however many spans overlap.
    """

    def explode_levels(length: str) -> str:
        return f"explode(sequence(0, length(bin({length})) - 1)) AS _level"

    bounds = spans.selectExpr("*", explode_levels(f"{end} - {start} + 1")).selectExpr(
        *keys,
        value,
        "_level",
        f"shiftright({start} - 1, _level) + 1 AS _low",
        f"shiftright({end} + 1, _level) - 1 AS _high",
    )
    blocks = bounds.filter("_low <= _high").selectExpr(
        "*", "explode(array(_low, _high)) AS _block"
    )
    join_keys = [*keys, "_level", "_block"]
    max_value = F.max(value).alias(value)
    # Block 0 contains 0, so no span covers it. This bounds the number of levels per point.
    point_blocks = points.selectExpr(*keys, position, explode_levels(position))
    point_blocks = point_blocks.selectExpr(
        "*", f"shiftright({position}, _level) AS _block"
    )
    joined = skew_join(
        blocks.groupBy(*join_keys).agg(max_value),
        point_blocks,
        dict(zip(join_keys, join_keys)),
    )
    return joined.groupBy(*keys, position).agg(max_value)
