"""Exact radius search over 64-bit fingerprints using vantage-point trees.

Each node partitions its fingerprints by Hamming distance to a vantage point. By the triangle
inequality, these distances differ for two fingerprints by at most the distance between them.
Extending the inner partition that far past the boundary keeps every neighbouring pair together in
one partition, so no comparisons across partitions are needed.

Distances between fingerprints concentrate around their mean, so a wide overlap would replicate most
points. Two trees are used instead, one for each half of the bits: a pair within 3 bits is within
1 bit on one of the halves, and that tree keeps it together with an overlap of 1. The cost then
scales as about n^1.25, compared with n^1.6 for a single tree.

The top levels of the trees are built from a sample and route all fingerprints to overlapping
shards. Each shard builds its subtree in its own task. The sample only balances the shards and does
not affect connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from livetally.llm.components import EDGE_SCHEMA, Edges, build_star_table, to_star_edges
from livetally.llm.frames import uniform

# The masks are signed because Spark has no unsigned integers.
_ALL_BITS = -1
_HALF_MASKS = (0xFFFFFFFF, ~0xFFFFFFFF)

# Past this shard count, the shard size increases instead. Together these bound the sample size.
_MAX_SHARDS = 4096
_SAMPLES_PER_SHARD = 64

_LEAF_SIZE = 256
_N_VANTAGE_CANDIDATES = 8
_N_PROBES = 512

# Split a node only if that reduces its comparisons to less than this fraction.
_MAX_SPLIT_COST_RATIO = 0.9

_COMPARISONS_PER_BATCH = 1 << 20


class _Split(NamedTuple):
    """A split by Hamming distance on the ``mask`` bits, where neighbours are within ``overlap``."""

    vantage: int
    mask: int
    boundary: int
    overlap: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _popcount((points ^ self.vantage) & self.mask)
        return (
            points[distances <= self.boundary + self.overlap],
            points[distances > self.boundary],
        )


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _find_best_split(points: np.ndarray, half: int, radius: int) -> _Split | None:
    """Find the cheapest candidate split, falling back to all bits if the tree's half yields none."""
    sample = points[:: -(-len(points) // _N_PROBES)]
    best_split = None
    min_cost = _MAX_SPLIT_COST_RATIO * len(sample) ** 2
    for mask, overlap in ((_HALF_MASKS[half], radius // 2), (_ALL_BITS, radius)):
        for vantage in sample[:: -(-len(sample) // _N_VANTAGE_CANDIDATES)]:
            n_within = np.bincount(
                _popcount((sample ^ vantage) & mask), minlength=65 + overlap
            ).cumsum()
            comparisons = n_within[overlap:] ** 2 + (len(sample) - n_within[:65]) ** 2
            if comparisons.min() < min_cost:
                min_cost = comparisons.min()
                best_split = _Split(
                    int(vantage), mask, int(comparisons.argmin()), overlap
                )
        if best_split:
            break
    return best_split


def _build_tree(
    points: np.ndarray, half: int, radius: int, leaf_size: int
) -> Iterator[tuple[int, np.ndarray, _Split | None]]:
    """Yield each node's ID, points and split. The children of node n are 2n and 2n + 1."""
    stack = [(1, points)]
    while stack:
        node, points = stack.pop()
        split = (
            _find_best_split(points, half, radius) if len(points) > leaf_size else None
        )
        yield node, points, split
        if split:
            stack += zip((2 * node, 2 * node + 1), split.sides(points))


def _route_to_shards(
    points: np.ndarray, routing_trees: Sequence[dict[int, tuple]]
) -> pa.RecordBatch:
    """Route each point through both trees to every shard it belongs to."""
    stack = [(half, 1, points) for half in range(len(routing_trees))]
    shards = []
    while stack:
        half, node, points = stack.pop()
        if node in routing_trees[half]:
            children = enumerate(
                _Split(*routing_trees[half][node]).sides(points), start=2 * node
            )
            stack += [
                (half, child, subset) for child, subset in children if len(subset)
            ]
        else:
            shards.append(
                (np.full(len(points), half), np.full(len(points), hash(node)), points)
            )
    return pa.record_batch(
        [*map(np.concatenate, zip(*shards))], names=["half", "shard", "node"]
    )


def _find_leaf_edges(points: np.ndarray, radius: int) -> Edges:
    edges = points[:0], points[:0]
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(points))
    for start in range(0, len(points), batch_size):
        remaining = points[start:]
        left, right = np.nonzero(
            _popcount(remaining[:batch_size, None] ^ remaining) <= radius
        )
        if (pair_mask := left < right).any():
            edges = to_star_edges(
                [edges, (remaining[left[pair_mask]], remaining[right[pair_mask]])]
            )
    return edges


def find_neighbour_edges(
    points: DataFrame, radius: int, shard_size: int = 4096
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``radius`` bits.

    ``points`` is a materialized table of distinct fingerprints in ``node``. Each shard emits at most
    one edge per fingerprint, so a large cluster of near-duplicates never expands into all its pairs.
    """
    points = points.select("node")
    shard_size = max(shard_size, points.count() // _MAX_SHARDS)
    sample_df = points.filter(uniform("node") < _SAMPLES_PER_SHARD / shard_size)
    sample = np.sort(sample_df.toArrow()["node"].to_numpy())
    trees = (
        _build_tree(sample, half, radius, _SAMPLES_PER_SHARD)
        for half in range(len(_HALF_MASKS))
    )
    trees_bc = points.sparkSession.sparkContext.broadcast(
        [{node: tuple(split) for node, _, split in tree if split} for tree in trees]
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _route_to_shards(batch["node"].to_numpy(), trees_bc.value)
            for batch in batches
            if len(batch)
        )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard_points = np.sort(shard["node"].to_numpy())
        tree = _build_tree(shard_points, shard["half"][0].as_py(), radius, _LEAF_SIZE)
        return build_star_table(
            _find_leaf_edges(leaf, radius) for _, leaf, split in tree if not split
        )

    routed = points.mapInArrow(route_batches, "half long, shard long, node long")
    return routed.groupBy("half", "shard").applyInArrow(search_shard, EDGE_SCHEMA)
