"""Jaccard similarity join for sets that share a bucket, with support for buckets of any size.

A small bucket is verified in a single tile. A large bucket is split into partitions, each verified
together with the bucket's pivot (the set with the most copies). This connects a cluster of
near-duplicates in linear time. Members left outside the pivot's connected component are
*unmatched* and go through a second pass.

A set similar to an unmatched set either contains one of its rare elements or shares only frequent
elements with it, which bounds its size. Comparing each unmatched set with the sets containing its
rare elements and with members of a compatible size therefore misses no edge between components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.components import (
    EDGE_SCHEMA,
    Edges,
    connected_components,
    build_star_table,
    to_star_edges,
)
from livetally.llm.frames import parts, stored, stores_result
from livetally.operators.changelog import union_all

# Target total number of set elements per bucket partition and per task.
_ELEMENTS_PER_PART = 1 << 16
_ELEMENTS_PER_TASK = 1 << 19

_COLUMNS_PER_BATCH = 1024

# A minimum load per set bounds the number of small sets in one partition.
_LOAD_EXPR = "greatest(size, 64)"
_ENTRY_COLUMNS = ("bucket", "node", "load")

# An element of an unmatched set is rare if another of its elements is this many times as frequent.
_RARITY = 16


def _find_similar_pairs(
    elements: np.ndarray, sizes: np.ndarray, is_probe: np.ndarray, threshold: float
) -> Edges:
    """Return the indices of (probe, set) pairs that meet the threshold, given concatenated sets."""
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    elements = elements[order]
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    probes = np.flatnonzero(is_probe)
    overlaps = np.zeros((len(probes), len(sizes)), np.int32)
    for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sizes), columns[batch][-1] + 1 - batch_start), np.float32
        )
        incidence[set_indices[batch], columns[batch] - batch_start] = 1
        overlaps += (incidence[probes] @ incidence.T).astype(np.int32)
    left, right = np.nonzero(
        overlaps / (sizes[probes, None] + sizes - overlaps) >= threshold
    )
    return probes[left], right


def _find_tile_edges(table: pa.Table, threshold: float) -> Iterator[Edges]:
    table = table.sort_by("tile")
    tiles, nodes, is_probe = (
        table[name].to_numpy() for name in ("tile", "node", "is_probe")
    )
    sets = table["shingles"].combine_chunks()
    offsets = sets.offsets.to_numpy()
    elements = sets.values.to_numpy()
    boundaries = [0, *np.flatnonzero(np.diff(tiles)) + 1, len(tiles)]
    for start, end in zip(boundaries, boundaries[1:]):
        sizes = np.diff(offsets[start : end + 1])
        tile_elements = elements[offsets[start] : offsets[end]]
        left, right = _find_similar_pairs(
            tile_elements, sizes, is_probe[start:end], threshold
        )
        edges = nodes[start + left], nodes[start + right]
        yield to_star_edges([edges]) if len(left) > 8 * len(sizes) else edges


def _verify(tiles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare each tile's probes with all of its sets, batching small tiles into shared tasks."""
    tiles = stored(tiles)
    n_tasks = parts(
        tiles.selectExpr("nvl(sum(load), 0)").first()[0], _ELEMENTS_PER_TASK
    )
    task_rows = tiles.join(sets, "node").withColumn(
        "task", F.pmod("tile", F.lit(n_tasks))
    )
    verified_edges = task_rows.groupBy("task").applyInArrow(
        lambda table: build_star_table(_find_tile_edges(table, threshold)), EDGE_SCHEMA
    )
    return stored(verified_edges)


def _get_bucket_members(
    entries: DataFrame, sets: DataFrame, part_elements: int
) -> DataFrame:
    """Add each entry's ``size`` and ``load``, and its bucket's ``pivot`` and ``n_parts``.

    Similar sets collide in many buckets, so buckets with identical members are deduplicated.
    """
    sizes = sets.groupBy("node").agg(F.max(F.size("shingles")).alias("size"))
    entries = stored(entries.join(sizes.withColumn("load", F.expr(_LOAD_EXPR)), "node"))
    buckets = entries.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("node")).alias("membership"),
        F.max_by("node", "copies").alias("pivot"),
        F.least(F.count("*"), F.ceil(F.sum("load") / part_elements)).alias("n_parts"),
    )
    return entries.join(
        stored(buckets.dropDuplicates(["membership"]).drop("membership")), "bucket"
    )


def _get_unmatched_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members outside the connected component of their bucket's pivot."""
    with_roots = members.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    pivot_roots = stored(
        with_roots.filter("node = pivot").selectExpr("bucket", "root AS home")
    )
    return (
        with_roots.join(pivot_roots, "bucket")
        .filter("root != home")
        .select(*_ENTRY_COLUMNS, "size")
    )


def _bucket_by_shared_elements(sets: DataFrame) -> DataFrame:
    """Return bucket entries that group the ``n_holders`` sets containing each shared element.

    ``n_elements`` counts the elements that occur in exactly those sets.
    """
    elements = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS element"
    )
    element_stats = elements.groupBy("element").agg(
        F.count("*").alias("n_holders"), F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    shared_elements = elements.join(
        stored(element_stats.filter("n_holders > 1")), "element"
    )
    by_bucket = shared_elements.withColumn("load", F.expr(_LOAD_EXPR)).groupBy(
        *_ENTRY_COLUMNS, "n_holders"
    )
    return by_bucket.agg(F.count("*").alias("n_elements"))


def _rebucket_unmatched(
    unmatched: DataFrame, members: DataFrame, sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return entries for the unmatched sets and for their candidates, in new, smaller buckets."""
    element_entries = stored(
        _bucket_by_shared_elements(sets.join(members, "node", "left_semi").distinct())
    )
    is_rare_expr = (
        f"n_holders * {_RARITY} <= max(n_holders) OVER (PARTITION BY node) AS is_rare"
    )
    probe_entries = element_entries.join(unmatched, "node", "left_semi").selectExpr(
        "*", is_rare_expr
    )
    frequent_counts = (
        probe_entries.filter("NOT is_rare")
        .groupBy("node")
        .agg(F.expr("sum(n_elements) AS common"))
    )

    # Bucket by set size, using logarithmic bins about one percent wide.
    binned_members = members.withColumn(
        "of_size", F.expr("xxhash64(bucket, floor(100 * ln(size)))")
    )
    size_bins = binned_members.groupBy("bucket", "of_size").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    max_overlap = F.least("common", "largest")
    max_jaccard = max_overlap / (
        F.col("size") + F.greatest("smallest", max_overlap) - max_overlap
    )
    size_probes = (
        unmatched.join(frequent_counts, "node")
        .join(stored(size_bins), "bucket")
        .filter(max_jaccard >= threshold)
    )
    size_entry_exprs = ["of_size AS bucket", "node", "load"]
    return (
        probe_entries.filter("is_rare")
        .select(*_ENTRY_COLUMNS)
        .unionByName(size_probes.selectExpr(*size_entry_exprs)),
        element_entries.select(*_ENTRY_COLUMNS).unionByName(
            binned_members.selectExpr(*size_entry_exprs)
        ),
    )


def _build_cross_tiles(
    probes: DataFrame, candidates: DataFrame, part_elements: int
) -> DataFrame:
    """Build a tile for every pair of probe and candidate partitions within a bucket."""
    sides = (
        df.withColumn("is_probe", F.lit(df is probes)) for df in (probes, candidates)
    )
    entries = stored(union_all(sides))
    grid_shapes = entries.groupBy("bucket").agg(
        F.expr(f"ceil(sum(load) FILTER (WHERE is_probe) / {part_elements}) AS n_rows"),
        F.expr(
            f"ceil(sum(load) FILTER (WHERE NOT is_probe) / {part_elements}) AS n_columns"
        ),
    )
    replicated = entries.join(stored(grid_shapes.dropna()), "bucket").selectExpr(
        "*",
        "explode(if(is_probe, array(pmod(node, n_rows)), sequence(0, n_rows - 1))) AS y",
        "explode(if(is_probe, sequence(0, n_columns - 1), array(pmod(node, n_columns)))) AS x",
    )
    return replicated.selectExpr(
        "node", "load", "is_probe", "xxhash64(bucket, y, x) AS tile"
    )


@stores_result
def verified_links(
    entries: DataFrame,
    sets: DataFrame,
    threshold: float,
    part_elements: int = _ELEMENTS_PER_PART,
) -> DataFrame:
    """Return edges that connect all similar sets within each bucket.

    Two sets are connected only if a chain of similar pairs links them.

    ``entries`` has ``bucket``, ``node`` and the node's ``copies``. ``sets`` is a materialized table
    of ``node`` and ``shingles``, a non-empty array of distinct values.
    """
    members = stored(_get_bucket_members(entries, sets, part_elements))
    partitions_expr = (
        "if(node = pivot, sequence(0, n_parts - 1), array(pmod(node, n_parts)))"
    )
    partition_tiles = members.selectExpr(
        "*", f"explode({partitions_expr}) AS part"
    ).selectExpr("node", "load", "true AS is_probe", "xxhash64(bucket, part) AS tile")
    edges = _verify(partition_tiles, sets, threshold)
    large_buckets = members.filter("n_parts > 1")
    if large_buckets.isEmpty():
        return edges
    components = connected_components(edges)
    unmatched = stored(_get_unmatched_members(large_buckets, components))
    if unmatched.isEmpty():
        return components
    tiles = _build_cross_tiles(
        *_rebucket_unmatched(unmatched, large_buckets, sets, threshold), part_elements
    )
    return components.unionByName(_verify(tiles, sets, threshold))
