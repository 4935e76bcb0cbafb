"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.common import checkpointed


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the pairs (a, b) do: each id once, with the smallest it reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[:len(a)], ends[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[one], label[other])
        new = label.copy()
        np.minimum.at(new, label[one], low)
        np.minimum.at(new, label[other], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    rest = label != np.arange(len(ids))
    return ids[rest], ids[label[rest]]


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long) but those that are their component's smallest.

    Each round moves a node's larger neighbours and then its smaller ones to the
    smallest of them, until only stars are left. The rounds grow with the
    logarithm of the longest chain. Every round is checkpointed, so a lost
    executor costs the current round only. Hubs are joined, not gathered, and
    adaptive execution splits their rows.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = checkpointed(edges)
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest).distinct())
        edges = checkpointed(edges)
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Number of links and a checksum of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.shiftright(F.xxhash64("v", "u"), 24))).first())
