"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from brickyard.session import checkpoint_root

LINKS_AT_ONCE = 2_000_000


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that have a smaller one in their component of these links, and the smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[below], nodes[root[below]]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by a link from each node to the smallest it reaches."""
    def forest() -> pa.RecordBatch:
        found = _forest(*(np.concatenate([h[side] for h in held]) for side in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["node", "next"])

    held = []
    for batch in batches:
        held.append([batch[side].to_numpy() for side in ("node", "next")])
        if sum(len(h[0]) for h in held) > LINKS_AT_ONCE:
            yield forest()
            held = []
    if held:
        yield forest()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``(node, component)`` for every node that ``links`` tie to another one.

    Nodes are whole numbers, and the component is its smallest node. Every task first
    joins what its own links connect, which leaves short paths. Then, each round, every
    node takes the smallest label among its neighbours and the label of that label, so
    distances shrink by more than half. Rounds are checkpointed, which keeps plans short
    and survives the loss of executors. Nothing but a count of changes reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    one_way = links.select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("next"))
    # A node's links to smaller ones meet in one task, which leaves hardly more links than nodes.
    one_way = one_way.where("node <> next").repartition("node").mapInArrow(_shorten, "node long, next long")
    ways = F.explode(F.array(F.struct("node", "next"), F.struct(F.col("next").alias("node"), F.col("node").alias("next"))))
    both = one_way.select(ways.alias("way")).select("way.*").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "next"), "next")
                .groupBy("node").agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("by"), F.col("component").alias("was"))
        jump = labels.select(F.col("node").alias("by"), F.col("component").alias("beyond"))
        moved = nearer.join(jump, "by").select("node", F.least("by", "beyond").alias("component"), "was").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> was").isEmpty():
            return labels
