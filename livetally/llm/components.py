"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import parts, stored, stores_result

EDGE_SCHEMA = "node long, root long"

Edges = tuple[np.ndarray, np.ndarray]


def to_star_edges(links: Iterable[Edges]) -> Edges:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    empty = np.empty(0, np.int64)
    left, right = map(np.concatenate, zip((empty, empty), *links))
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = nodes[root] != nodes
    return nodes[is_non_root], nodes[root[is_non_root]]


def build_star_table(links: Iterable[Edges]) -> pa.Table:
    """Reduce one task's edges with ``to_star_edges`` and return a table with ``EDGE_SCHEMA``."""
    return pa.table(list(to_star_edges(links)), names=["node", "root"])


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches)
    yield from build_star_table(links).to_batches()


@stores_result
def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each task contracts its partition of the edges to stars. Then, until no two stars share a node,
    edges are redirected to their root's root (pointer jumping), repartitioned by node and
    contracted again. A node has at most one edge from each task, so the members of a giant
    component are never all shuffled to their root's task.
    """
    links = stored(links.select("node", "root"))
    n_tasks = parts(links.count(), links_per_task)
    links = stored(links.repartition(n_tasks).mapInArrow(_contract_edges, EDGE_SCHEMA))
    while not (shared_nodes_df := stored(_find_shared_nodes(links))).isEmpty():
        redirected_df = links.join(shared_nodes_df, "root", "left")
        redirected_df = redirected_df.select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        links = stored(
            redirected_df.repartition(n_tasks, "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
    return links


def _find_shared_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes shared between stars as ``root``, each with its smallest ``parent``."""
    endpoints_df = links.selectExpr(
        "stack(2, node, root, root, CAST(NULL AS long)) AS (root, parent)"
    )
    degrees_df = endpoints_df.groupBy("root").agg(
        F.min("parent").alias("parent"), F.count("*").alias("n")
    )
    return degrees_df.filter("parent IS NOT NULL AND n > 1").drop("n")


def with_group_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the component's ``root`` and ``group_id`` to rows with ``node`` and ``first_id``.

    ``group_id`` is the minimum ``first_id`` in the component, or null if all are null.
    """
    rooted_df = nodes.join(connected_components(links), "node", "left")
    rooted_df = stored(rooted_df.withColumn("root", F.coalesce("root", "node")))
    groups_df = rooted_df.groupBy("root").agg(
        F.min("first_id").alias("least"), F.count("*").alias("n")
    )
    joined_df = rooted_df.join(
        stored(groups_df.filter("n > 1").drop("n")), "root", "left"
    )
    return joined_df.select(
        *nodes.columns, "root", F.coalesce("least", "first_id").alias("group_id")
    )
