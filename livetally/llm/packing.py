"""Pack documents into few training sequences with hierarchical best-fit bin packing.

Partitions form a tree. Each leaf packs a bounded subset of the pieces and emits its nearly full
bins. Its underfull bins are passed to the parent as items and repacked with those of its siblings,
recursively up to the root. Only piece sizes are shuffled through the tree, never tokens.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import nest_rows, parts, stored, unnest_rows
from livetally.llm.tokens import build_token_encoder
from livetally.llm.words import apply_text_udf

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

_TOKEN_ID_DTYPE = np.dtype("<u4")

# A bin's id is the id of its first item. ``residual`` is set only on that row of an underfull bin.
_PLACEMENT_SCHEMA = "node long, item long, bin long, offset long, residual long"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row, append ``end_token_id`` and split into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are split, and only the first piece can be short. Each
    output row has ``doc_id``, the ``piece`` index, ``start`` and ``length`` in tokens, and the
    token ``ids`` as little-endian 32-bit integers. An empty text yields only ``end_token_id``.
    Duplicate rows each produce their own pieces.
    """
    encode = build_token_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(text: bytes) -> list[tuple[int, int, int, bytes]]:
        ids = np.array(
            encode(text.decode(errors="replace")) + [end_token_id], _TOKEN_ID_DTYPE
        )
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        return [
            (index, start, end - start, ids[start:end].tobytes())
            for index, (start, end) in enumerate(zip([0, *ends], ends))
        ]

    pieces = apply_text_udf(
        tokenize_and_split,
        "array<struct<piece int, start long, length long, ids binary>>",
    )
    return docs.select("doc_id", F.inline_outer(pieces))


@dataclass(frozen=True)
class Packer:
    """Hierarchical best-fit bin packer.

    Each tree node has ``fan_in`` children and packs at most roughly ``node_items`` items. A bin
    with at most ``tolerance`` free tokens counts as nearly full. If a node has more underfull bins
    than its parent can accept, it promotes the emptiest and emits the rest unchanged.
    """

    capacity: int = SEQUENCE_TOKENS
    tolerance: int = 2
    node_items: int = 32_768
    fan_in: int = 16

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Add or replace ``sequence_id`` and ``offset`` on rows with a ``length`` in tokens.

        Every row is placed, including duplicates. A length outside [0, capacity] raises an error.
        """
        is_valid_length = F.col("length").between(0, self.capacity)
        length_error = F.raise_error(
            f"a piece must have a length from 0 to {self.capacity}"
        )
        size = F.when(is_valid_length, F.col("length").cast("long")).otherwise(
            length_error
        )
        items = nest_rows(
            pieces, F.monotonically_increasing_id().alias("item"), size.alias("size")
        )
        items = stored(items)
        short_items = items.filter(F.col("size") < self.capacity).select("item", "size")
        n_leaves = parts(short_items.count(), self.node_items)
        partitioned = short_items.withColumn(
            "node", F.pmod(F.xxhash64("item"), F.lit(n_leaves))
        )
        placed = items.join(
            self._place(partitioned, n_leaves), "item", "left"
        ).selectExpr(
            "row", "coalesce(bin, item) AS sequence_id", "coalesce(offset, 0) AS offset"
        )
        return unnest_rows(placed, "sequence_id", "offset")

    def _place(self, items: DataFrame, n_nodes: int) -> DataFrame:
        """Return the final ``bin`` and ``offset`` of each ``item`` at one level of the tree."""
        limits = self.capacity, self.tolerance, self.node_items // self.fan_in
        nodes = items.groupBy("node")
        placements = stored(
            nodes.applyInArrow(
                lambda rows: _pack_node(rows, *limits), _PLACEMENT_SCHEMA
            )
        )
        if n_nodes == 1:
            return placements.select("item", "bin", "offset")
        underfull = placements.filter("residual IS NOT NULL").selectExpr(
            "bin AS item",
            f"{self.capacity} - residual AS size",
            f"node DIV {self.fan_in} AS node",
        )
        merged = self._place(underfull, parts(n_nodes, self.fan_in)).toDF(
            "bin", "host", "shift"
        )
        return placements.join(merged, "bin", "left").selectExpr(
            "item",
            "coalesce(host, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )


def _pack_node(
    items: pa.Table, capacity: int, tolerance: int, max_promoted_bins: int
) -> pa.Table:
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    bin_ids, offsets, residuals = map(
        np.array, best_fit(items["size"].to_pylist(), capacity)
    )
    emptiest_bins = np.argsort(-residuals, kind="stable")[:max_promoted_bins]
    is_emitted = np.ones(len(residuals), bool)
    is_emitted[emptiest_bins] = residuals[emptiest_bins] <= tolerance
    return pa.table(
        {
            "node": items["node"],
            "item": items["item"],
            "bin": items["item"].take(bin_ids),
            "offset": offsets,
            "residual": pa.array(residuals, mask=is_emitted),
        }
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in, opening a new bin if needed.

    Returns three lists indexed by item: the bin id (the index of the bin's first item), the offset
    within the bin, and the bin's residual capacity (set only for the first item of each bin).
    """
    bin_ids = []
    offsets = []
    residuals = [0] * len(sizes)
    sorted_residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    for item, size in enumerate(sizes):
        bin_id, residual = item, capacity
        if (best_index := bisect_left(sorted_residuals, size)) < len(sorted_residuals):
            residual = sorted_residuals[best_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del sorted_residuals[best_index]
        bin_ids.append(bin_id)
        offsets.append(capacity - residual)
        residuals[bin_id] = residual - size
        if not bins_by_residual[residual - size]:
            insort(sorted_residuals, residual - size)
        bins_by_residual[residual - size].append(bin_id)
    return bin_ids, offsets, residuals


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ``ids`` and each part's ``doc_id`` and ``offset``."""
    sequence_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sequence_parts.alias("parts"),
    )
