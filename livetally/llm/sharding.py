"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Documents with identical text form a group that is never split. Groups are ordered by their smallest
document id. A binary search finds the minimum capacity at which greedily filled shards hold every
group, and the shard boundaries are chosen for that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from itertools import accumulate
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import (
    nest_rows,
    document_key,
    parts,
    with_global_rank,
    stored,
    stores_result,
    unnest_rows,
)
from livetally.llm.words import text_or_empty

RECORD_OVERHEAD = 16

_MIN_BLOCK_GROUPS = 128


class _OffsetIndex:
    """Index of group boundaries as byte offsets, only a few of which are collected to the driver.

    It starts with the total size of each block of about sqrt(groups / shards) groups. An unfetched
    block is assumed to be splittable at any offset, and is recorded in ``guessed`` when a split
    falls inside it. The resulting capacity is a lower bound, and is exact if none of its splits
    relied on that assumption.
    """

    def __init__(self, groups: DataFrame, n_shards: int, block_groups: int):
        self._block_groups = max(block_groups, isqrt(groups.count() // n_shards))
        self._groups = groups.selectExpr(
            "rank", "size", f"rank DIV {self._block_groups} AS block"
        )
        totals = (
            self._groups.groupBy("block").agg(F.sum("size").alias("size")).toArrow()
        )
        sizes = totals.sort_by("block")["size"].to_pylist()
        self._edges = list(accumulate(sizes, initial=0))
        self._places: dict[int, np.ndarray] = {}
        self.total = self._edges[-1]
        self.guessed: set[int] = set()
        mean_shard_size = self.total / n_shards
        self.fetch(block for block, size in enumerate(sizes) if size > mean_shard_size)
        # Start offset and size of each group that exceeds the mean shard size on its own.
        self.giants = [
            (int(start), int(size))
            for boundaries in self._places.values()
            for start, size in zip(boundaries, np.diff(boundaries))
            if size > mean_shard_size
        ]

    def fetch(self, blocks: Iterable[int]) -> None:
        if blocks := sorted(blocks):
            rows = (
                self._groups.filter(F.col("block").isin(blocks))
                .toArrow()
                .sort_by("rank")
            )
            for i, block in enumerate(blocks):
                sizes = rows["size"].slice(i * self._block_groups, self._block_groups)
                self._places[block] = np.append(
                    self._edges[block], sizes.to_numpy()
                ).cumsum()

    def floor(self, offset: int) -> int:
        """Return the last group boundary at or before ``offset``."""
        return self._find(
            offset, lambda boundaries, target: bisect_right(boundaries, target) - 1
        )

    def ceiling(self, offset: int) -> int:
        """Return the first group boundary at or after ``offset``."""
        return self._find(offset, bisect_left)

    def groups_before(self, boundary: int) -> int:
        """Count the groups before ``boundary``. May overcount at the end of the corpus."""
        block = bisect_right(self._edges, boundary) - 1
        return block * self._block_groups + bisect_left(
            self._places.get(block, ()), boundary
        )

    def _find(self, offset: int, search: Callable[[np.ndarray, int], int]) -> int:
        offset = min(max(offset, 0), self.total)
        block = bisect_right(self._edges, offset) - 1
        if block in self._places:
            return int(self._places[block][search(self._places[block], offset)])
        if offset != self._edges[block]:
            self.guessed.add(block)
        return offset


def _find_min_capacity(index: _OffsetIndex, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = index.floor(offset + capacity)
        return offset == index.total

    return bisect_left(range(index.total), True, key=is_feasible)


def _choose_boundaries(index: _OffsetIndex, n_shards: int, capacity: int) -> list[int]:
    """Choose shard boundaries within ``capacity``, balancing the remaining bytes where possible."""
    # With n shards left, the remaining data must fit in them and include a group for each.
    earliest, latest = [index.total], [index.total]
    for _ in range(n_shards - 1):
        earliest.append(index.ceiling(earliest[-1] - capacity))
        latest.append(index.floor(latest[-1] - 1))
    boundaries = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        start = boundaries[-1]
        oversized = [size for offset, size in index.giants if offset >= start]
        target = start + parts(
            index.total - start - sum(oversized),
            max(1, n_remaining + 1 - len(oversized)),
        )
        nearest = min(
            index.floor(target),
            index.ceiling(target),
            key=lambda offset: abs(offset - target),
        )
        capped = min(nearest, latest[n_remaining], index.floor(start + capacity))
        boundaries.append(max(capped, earliest[n_remaining], index.ceiling(start + 1)))
    return boundaries[1:]


def find_minimax_boundaries(
    groups: DataFrame, n_shards: int, block_groups: int = _MIN_BLOCK_GROUPS
) -> list[int]:
    """Return the starting ``rank`` of each shard after the first. ``size`` must be positive."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    index = _OffsetIndex(groups, n_shards, block_groups)
    while True:
        capacity = _find_min_capacity(index, n_shards)
        index.guessed.clear()
        boundaries = _choose_boundaries(index, n_shards, capacity)
        if not index.guessed:
            return [index.groups_before(boundary) for boundary in boundaries]
        index.fetch(index.guessed)


@stores_result
def _plan_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Compute ``shard``, first ``slot`` and ``n_rows`` per ``doc`` in one scan, shuffling no text."""
    text = text_or_empty()
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD
    content_hash = F.unhex(F.md5(text))
    rows = stored(
        docs.select(document_key(), content_hash.alias("content"), size.alias("size"))
    )
    groups = rows.groupBy("content").agg(
        *map(F.expr, ["min(doc.id) first", "sum(size) size"])
    )
    groups = with_global_rank(groups, ["first", "content"])
    shard_expr = _shard_of_rank(find_minimax_boundaries(groups, n_shards))
    assigned = rows.join(
        groups.selectExpr("content", "rank AS turn", f"{shard_expr} AS shard"),
        "content",
    )
    assigned = with_global_rank(
        assigned.select("doc", "turn", "shard"), ["turn", "doc"]
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("rank").alias("start"))
    rows_by_doc = assigned.join(F.broadcast(shard_starts), "shard").groupBy("doc")
    return rows_by_doc.agg(
        F.min("shard").alias("shard"),
        F.expr("min(rank - start) AS slot"),
        F.count("*").alias("n_rows"),
    )


def _shard_of_rank(boundaries: list[int], first_shard: int = 0) -> str:
    """Build a SQL expression that maps ``rank`` to a shard by binary search over ``boundaries``."""
    if not boundaries:
        return str(first_shard)
    middle = len(boundaries) // 2
    left_expr = _shard_of_rank(boundaries[:middle], first_shard)
    right_expr = _shard_of_rank(boundaries[middle + 1 :], first_shard + middle + 1)
    return f"if(rank < {boundaries[middle]}L, {left_expr}, {right_expr})"


def _assign_duplicate_slots(duplicates: DataFrame) -> DataFrame:
    """Assign distinct slots to rows that share a ``doc``, spreading skewed keys across tasks."""
    with_row_ids = stored(
        duplicates.withColumn("turn", F.monotonically_increasing_id())
    )
    # A document's rows have consecutive ranks, so ``rank % n_rows`` is unique among them.
    return with_global_rank(with_row_ids, ["doc", "turn"]).withColumn(
        "slot", F.expr("slot + rank % n_rows")
    )


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add or replace zero-based ``shard`` and ``slot``, the consecutive row index within a shard.

    A row's size is the UTF-8 byte length of its text plus ``RECORD_OVERHEAD``. Duplicate rows get
    adjacent slots, and null ids sort first. Shards are empty only if there are too few groups.
    """
    rows = nest_rows(docs, document_key())
    plan = _plan_shards(docs, n_shards)
    assigned = rows.join(plan.filter("n_rows = 1"), "doc")
    if not (duplicates := plan.filter("n_rows > 1")).isEmpty():
        assigned = assigned.union(
            _assign_duplicate_slots(rows.join(duplicates, "doc")).select(
                *assigned.columns
            )
        )
    return unnest_rows(assigned, "shard", "slot")


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write Parquet partitions ``<path>/shard=<n>``. Reading files by name gives slot order."""
    sharded = shard_documents(docs, n_shards).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
