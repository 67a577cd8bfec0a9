"""Exact Hamming-distance search over 128-bit fingerprints using permuted block tables.

The bits are split into more blocks than the radius, so two fingerprints within the radius match
exactly on some blocks. One table is keyed on each combination of blocks, so every such pair shares
a bucket in at least one table (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).

A large radius means short blocks and large buckets, so a fixed fraction of all pairs is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.components import Edges, to_star_edges
from livetally.llm.frames import parts, stored

BITS = 128

# Build more tables once the expected bucket size for unrelated fingerprints exceeds this.
_TARGET_BUCKET_SIZE = 32

# Each table shuffles every fingerprint. Above this many tables, let buckets grow to task size first.
_TABLE_COUNT_THRESHOLD = 128

_ENTRIES_PER_TASK = 50_000
_EDGES_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 32
_SMALL_TILE_SIZE = 64


def _expected_bucket_size(n_points: int, n_bits: int) -> int:
    """Estimate the number of unrelated fingerprints per bucket for a key of ``n_bits`` bits."""
    return parts(n_points, 1 << n_bits)


def build_table_masks(radius: int, n_points: int) -> np.ndarray:
    """Return one row per table, holding the two signed 64-bit masks that select its key bits."""
    n_key_blocks = 1
    while n_key_blocks < radius:
        within_table_limit = (
            comb(radius + n_key_blocks + 1, radius) <= _TABLE_COUNT_THRESHOLD
        )
        bucket_size = _expected_bucket_size(
            n_points, BITS * n_key_blocks // (radius + n_key_blocks)
        )
        if bucket_size <= (
            _TARGET_BUCKET_SIZE if within_table_limit else _ENTRIES_PER_TASK
        ):
            break
        n_key_blocks += 1
    bit_to_block = np.arange(BITS) * (radius + n_key_blocks) // BITS
    block_combinations = combinations(range(radius + n_key_blocks), n_key_blocks)
    return np.packbits(
        [np.isin(bit_to_block, blocks) for blocks in block_combinations], axis=1
    ).view(np.int64)


def _find_close_pairs(
    bits: np.ndarray, starts: np.ndarray, sides: np.ndarray, radius: int
) -> Iterator[Edges]:
    """Yield batches of index pairs within ``radius`` bits, for the tiles beginning at ``starts``.

    Side 0 entries are compared with each other. Side -1 entries are compared with the side 1
    entries that follow them.
    """
    high, low = np.ascontiguousarray(bits.view(np.uint64).T)

    def is_within_radius(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        high_distance = np.bitwise_count(high[left_idx] ^ high[right_idx])
        return (
            high_distance + np.bitwise_count(low[left_idx] ^ low[right_idx]) <= radius
        )

    sizes = np.diff(starts, append=len(bits))
    is_small = (sizes <= _SMALL_TILE_SIZE) & (sides[starts] == 0)
    # Vectorize across all small tiles: compare each entry with the one at offset 1, 2, and so on.
    active = np.flatnonzero(np.repeat(is_small, sizes))
    ends = np.repeat(starts + sizes, sizes)
    for offset in range(1, _SMALL_TILE_SIZE):
        active = active[active + offset < ends[active]]
        matches = active[is_within_radius(active, active + offset)]
        yield matches, matches + offset
    for start, size in zip(starts[~is_small], sizes[~is_small]):
        end = start + size
        first_column, rows_end = start + np.searchsorted(sides[start:end], [0, 1])
        for row in range(start, rows_end, _ROWS_PER_BATCH):
            column = max(first_column, row)
            high_batch = high[row : min(row + _ROWS_PER_BATCH, rows_end), None]
            # Prefilter on the high 64 bits, which rules out nearly all unrelated pairs.
            candidates = np.flatnonzero(
                np.bitwise_count(high_batch ^ high[column:end]) <= radius
            )
            left, right = np.divmod(candidates, end - column)
            left, right = left + row, right + column
            matches = is_within_radius(left, right) & (left < right)
            if matches.any():
                yield left[matches], right[matches]


def _scan_tiles(entries: pa.Table, masks: np.ndarray, radius: int) -> pa.Table:
    """For each entry with neighbours in its tile, return their total copies and a connected root."""
    tile_keys = ["table_no", "bucket", "row_part", "column_part"]
    entries = entries.sort_by([(name, "ascending") for name in (*tile_keys, "side")])
    columns = {name: entries[name].to_numpy() for name in entries.column_names}
    bits = np.column_stack([columns["high"], columns["low"]])
    starts = np.flatnonzero(
        np.any([np.diff(columns[name], prepend=-1) for name in tile_keys], axis=0)
    )
    neighbour_counts = np.zeros(len(entries), np.int64)
    edges, n_buffered = [], 0
    for left, right in _find_close_pairs(bits, starts, columns["side"], radius):
        # Deduplicate across tables: count a pair only in the first table where its keys match.
        diff_bits = bits[left] ^ bits[right]
        key_matches = (
            diff_bits[:, :1] & masks[:, 0] | diff_bits[:, 1:] & masks[:, 1]
        ) == 0
        is_first_table = key_matches.argmax(axis=1) == columns["table_no"][left]
        left = left[is_first_table]
        right = right[is_first_table]
        np.add.at(neighbour_counts, left, columns["copies"][right])
        np.add.at(neighbour_counts, right, columns["copies"][left])
        edges.append((left, right))
        if (n_buffered := n_buffered + len(left)) > _EDGES_PER_BATCH:
            edges, n_buffered = [to_star_edges(edges)], 0

    member_idx, root_idx = to_star_edges(edges)
    root = columns["node"].copy()
    root[member_idx] = columns["node"][root_idx]
    return pa.table(
        {"node": columns["node"], "root": root, "nearby": neighbour_counts}
    ).filter(neighbour_counts > 0)


def aggregate_close_fingerprints(
    points: DataFrame, radius: int, part_size: int = 1024
) -> DataFrame:
    """Aggregate fingerprint pairs within ``radius`` bits without materializing every pair.

    ``points`` is a materialized table of distinct fingerprints with columns ``node``, ``high``,
    ``low`` and ``copies`` (the occurrence count). In the result, summing ``nearby`` per node gives
    the total copies of its neighbours, and the edges from ``node`` to ``root`` form the same
    connected components as the pairs.

    To handle skew, a bucket that exceeds its expected size by more than ``part_size`` is split into
    parts, and each pair of parts is compared in its own tile. This spreads large clusters of near
    duplicates across many tasks.
    """
    n_points = points.count()
    masks = build_table_masks(radius, n_points)
    min_key_bits = int(np.bitwise_count(masks.view(np.uint64)).sum(axis=1).min())
    part_size += _expected_bucket_size(n_points, min_key_bits)
    bucket_keys = (
        F.xxhash64(
            F.col("high").bitwiseAND(high),
            F.col("low").bitwiseAND(low),
            F.lit(table_no),
        )
        for table_no, (high, low) in enumerate(masks.tolist())
    )
    table_buckets = F.posexplode(F.array(*bucket_keys)).alias("table_no", "bucket")
    entries_df = points.select("node", "high", "low", "copies", table_buckets)
    skewed_df = entries_df.groupBy("bucket").count().filter(F.col("count") > part_size)
    skewed_df = stored(
        skewed_df.withColumn("n_parts", F.ceil(F.col("count") / part_size))
    )
    n_replicated = skewed_df.selectExpr("nvl(sum(count * (n_parts - 1)), 0)").first()[0]
    n_tasks = parts(n_points * len(masks) + n_replicated, _ENTRIES_PER_TASK)

    tiled_df = entries_df.join(skewed_df.drop("count"), "bucket", "left").selectExpr(
        *entries_df.columns,
        "pmod(xxhash64(node), nvl(n_parts, 1)) AS part",
        "explode(sequence(0, nvl(n_parts, 1) - 1)) AS other",
    )
    tiled_df = tiled_df.selectExpr(
        *entries_df.columns,
        "least(part, other) AS row_part",
        "greatest(part, other) AS column_part",
        "int(sign(part - other)) AS side",
    )
    task_id = F.pmod(F.xxhash64("bucket", "row_part", "column_part"), F.lit(n_tasks))
    task_groups = tiled_df.withColumn("task", task_id).groupBy("task")
    return task_groups.applyInArrow(
        lambda rows: _scan_tiles(rows, masks, radius),
        "node long, root long, nearby long",
    )
