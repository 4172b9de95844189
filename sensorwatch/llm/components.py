"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.session import reliable_checkpoint, ship_package


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node to the least node it can reach (none for that node itself)."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    parent = list(range(len(nodes)))
    for x, y in zip(ends[: len(a)].tolist(), ends[len(a) :].tolist()):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[max(x, y)] = min(x, y)
    up = np.array(parent, np.int64)
    while (up[up] != up).any():
        up = up[up]
    below = np.flatnonzero(up != np.arange(len(up)))
    return nodes[below], nodes[up[below]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, least = forest(*(c.to_numpy() for c in batch.columns))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(least)], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its least id) of each node in the ``links`` ``a`` to ``b``.

    Links are first contracted where they lie. Then each node takes the least component of its
    neighbours, and the component of that component, until none changes; the number of
    steps grows with the logarithm of the longest path. No component is ever gathered in one task.
    """
    ship_package(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").mapInArrow(_contract, "a bigint, b bigint")
    links = reliable_checkpoint(links.union(links.select("b", "a")).distinct())
    state = reliable_checkpoint(links.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        near = links.join(state, links.b == state.id).groupBy("a").agg(F.min("component").alias("near"))
        nearer = state.join(near, state.id == near.a).select("id", F.least("component", "near").alias("step"), F.col("component").alias("old"))
        up = state.select(F.col("id").alias("step"), F.col("component").alias("up"))
        moved = reliable_checkpoint(nearer.join(up, "step").select("id", F.least("step", "up").alias("component"), "old"))
        state = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return state
