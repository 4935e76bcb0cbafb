"""Near-duplicate embeddings: all pairs above a cosine, by dual traversal of cover trees.

On unit vectors a cosine is a distance. A cover tree holds a block of vectors in
nested levels whose radii halve: a level's centres stay centres below, and every
vector lies within the radius of one. Two trees are descended together. A pair of
nodes is dropped if their distance exceeds the limit by more than both covering
radii, and taken whole if even their farthest members are near enough; all others
go on as pairs of their children, down to single vectors. The centres of a level
that still have pairs are measured by one matrix product for many of them.

Equal vectors are one before anything is compared. Those of a label are dealt to
the nearest of a few pivots, each pivot's share in blocks of bounded size, and the
same kind of bound keeps a vector from blocks where it can have no link. Where the
bounds exclude nothing, as between random directions, every block of a label meets
every other one: an exact search can't avoid that. A task passes on how many links
each vector has, and only as many links as keep them connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.components import connected, spanning_links
from cadence.operators.common import checkpointed
from cadence.sources.tables import read_table

COSINE = 0.93

#: Vectors of a block. A task holds two blocks.
BLOCK_ROWS = 2_048

#: Most pivots; they are taken from all vectors, one for each block of the largest label.
MAX_PIVOTS = 256

#: Radius of the last level whose centres stand for others.
LEAST_RADIUS = 1 / 32

#: Room for rounding where a bound, not a cosine, decides.
MARGIN = 1e-7

#: Centres that are measured against another tree's at once.
STEP = 128


def unit_vectors(lists: pa.ListArray, size: int | None = None) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors end in zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), size or max(1, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    largest = np.abs(out).max(axis=1, keepdims=True, initial=0)
    out /= np.where(largest > 0, largest, 1)  # squares neither overflow nor vanish
    return out / np.maximum(np.sqrt((out ** 2).sum(axis=1, keepdims=True)), 1e-300)


class CoverTree:
    """Levels of centres over unit vectors, the last of which are all vectors themselves.

    ``above[k]`` gives each vector's centre at level k, ``radius[k]`` the largest
    distance from a centre to a vector below it, ``weight[k]`` the copies below it.
    """

    def __init__(self, vectors: np.ndarray, copies: np.ndarray) -> None:
        self.vectors = vectors
        products = vectors @ vectors.T
        everything = np.arange(len(vectors))
        centres, near, radius = [np.array([0])], [np.zeros(len(vectors), np.int64)], 1.0
        while radius >= LEAST_RADIUS and len(centres[-1]) < len(vectors):
            own = np.full(len(vectors), -1)
            found = []
            for old in centres[-1]:  # centres stay centres
                own[old] = old
                found.append(old)
            left = everything[own < 0]
            for at in found:
                left = self._covered(products[at], int(at), left, own, radius)
            while len(left):
                at, left = int(left[0]), left[1:]
                own[at] = at
                found.append(at)
                left = self._covered(products[at], at, left, own, radius)
            centres.append(np.array(found))
            near.append(own)
            radius /= 2
        centres.append(everything)
        near.append(everything)
        self.centres = centres
        self.above = [everything]
        for own in reversed(near[:-1]):
            self.above.insert(0, own[self.above[0]])
        self.radius, self.weight = [], []
        for above in self.above:
            far = np.zeros(len(vectors))
            np.maximum.at(far, above, np.sqrt(((vectors - vectors[above]) ** 2).sum(axis=1)))
            self.radius.append(far)
            self.weight.append(np.bincount(above, copies, len(vectors)).astype(np.int64))

    def _covered(self, products: np.ndarray, centre: int, left: np.ndarray, own: np.ndarray, radius: float) -> np.ndarray:
        """Give the centre, whose ``products`` with all vectors are known, those of ``left`` within the radius; returns the others."""
        inside = products[left] >= 1 - radius ** 2 / 2
        own[left[inside]] = centre
        return left[~inside]


def linked(one: CoverTree, other: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Links between two trees: how many copies each vector of either links with, and pairs (row, other row) that connect them all.

    Rows of ``other`` are numbered after those of ``one``, unless it is the same tree.
    """
    limit, shift = np.sqrt(2 - 2 * cosine), 0 if one is other else len(one.vectors)
    depth = max(len(one.centres), len(other.centres))
    for tree in (one, other):  # the shallower tree repeats its last level
        while len(tree.centres) < depth:
            tree.centres.append(tree.above[-1])
            tree.above.append(tree.above[-1])
            tree.radius.append(tree.radius[-1])
            tree.weight.append(tree.weight[-1])
    counts, other_counts = np.zeros(len(one.vectors), np.int64), np.zeros(len(other.vectors), np.int64)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    going_on = np.zeros((len(one.vectors), len(other.vectors)), bool)  # pairs of centres whose children are compared
    for level in range(depth):
        a, b, last = one.centres[level], other.centres[level], level == depth - 1
        if level:  # centres below those that still have pairs
            a = a[going_on.any(axis=1)[one.above[level - 1][a]]]
            b = b[going_on.any(axis=0)[other.above[level - 1][b]]]
        whole, other_whole, open_pairs = np.zeros(len(one.vectors), np.int64), np.zeros(len(other.vectors), np.int64), going_on
        going_on = np.zeros_like(going_on)
        for at in range(0, len(a), STEP):
            rows = a[at:at + STEP]
            pairs = open_pairs[one.above[level - 1][rows]][:, other.above[level - 1][b]] if level else np.True_
            products = one.vectors[rows] @ other.vectors[b].T
            if last:
                taken = pairs & (products >= cosine)
            else:
                apart = np.sqrt(np.maximum(2 - 2 * products, 0))
                reach = one.radius[level][rows][:, None] + other.radius[level][b]
                taken = pairs & (apart + reach < limit - MARGIN)
                going_on[np.ix_(rows, b)] = pairs & ~taken & (apart <= limit + reach + MARGIN)
            near, other_near = np.nonzero(taken)
            near, other_near = rows[near], b[other_near]
            np.add.at(whole, near, other.weight[level][other_near])
            np.add.at(other_whole, other_near, one.weight[level][near])
            links.append((near, other_near + shift))
            if sum(len(ends) for ends, _ in links) > 1_000_000:
                links = [spanning_links(*map(np.concatenate, zip(*links, strict=True)))]
        counts += whole[one.above[level]]
        other_counts += other_whole[other.above[level]]
        for tree, sums, first in ((one, whole, 0), (other, other_whole, shift)):
            inside = np.flatnonzero(sums[tree.above[level]])  # all below a node that was taken whole are connected
            links.append((inside + first, tree.above[level][inside] + first))
    return counts, other_counts, links


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a label whose vector is finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
                         & F.exists("embedding", lambda x: x != 0))


def _met_blocks(distinct: DataFrame, cosine: float) -> DataFrame:
    """(label, low, high, node, copies, embedding, lower): each vector once for every pair of blocks that it has to be compared in."""
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    count = min(MAX_PIVOTS, -(-largest // BLOCK_ROWS)) or 1
    chosen = distinct.orderBy(F.xxhash64("embedding"), "node").limit(count).select("embedding").toArrow()
    size = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    pivots = unit_vectors(chosen.column(0).combine_chunks(), size) if chosen.num_rows else np.zeros((1, size))
    limit = float(np.sqrt(2 - 2 * cosine)) + MARGIN

    def distances(batch: pa.RecordBatch) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * unit_vectors(batch.column("embedding"), size) @ pivots.T, 0))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1))],
                                             [*batch.schema.names, "pivot", "far"])

    fields = "node long, label {}, copies long, embedding {}".format(*[distinct.schema[c].dataType.simpleString() for c in ("label", "embedding")])
    dealt = distinct.select("node", "label", "copies", "embedding").mapInArrow(nearest, f"{fields}, pivot long, far double")
    shares = dealt.groupBy("label", "pivot").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far"))
    shares = checkpointed(shares.select("label", "pivot", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"), "far"))
    reach = np.full(len(pivots), -np.inf)
    for pivot, far in shares.groupBy("pivot").agg(F.max("far")).collect():  # one row for each pivot
        reach[pivot] = far
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, own = distances(batch), batch.column("pivot").to_numpy()
            home = far[np.arange(len(own)), own][:, None]
            beyond = (far ** 2 - home ** 2) / np.maximum(2 * between[own], 1e-9)  # distance to the border between the two shares
            may = (far <= reach + limit) & ((beyond <= limit + MARGIN) | (between[own] < 1e-6))
            may[np.arange(len(own)), own] = True
            rows, others = np.nonzero(may)
            batch = batch.select(["node", "label", "copies", "embedding", "pivot"])
            for at in range(0, len(rows), 10_000):
                part = batch.take(pa.array(rows[at:at + 10_000]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(others[at:at + 10_000])], [*part.schema.names, "other"])

    met = dealt.mapInArrow(reached, f"{fields}, pivot long, other long")
    own_share = shares.select("label", "pivot", F.col("blocks").alias("own_blocks"))
    other_share = shares.select("label", F.col("pivot").alias("other"), "blocks")
    own = F.struct("pivot", F.pmod(F.xxhash64("node"), F.col("own_blocks")).alias("block"))
    met = (met.join(own_share, ["label", "pivot"]).join(other_share, ["label", "other"]).withColumn("own", own)
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumn("with", F.struct(F.col("other").alias("pivot"), F.col("with").alias("block"))))
    return met.select("label", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                      "node", "copies", "embedding", (F.col("own") == F.least("own", "with")).alias("lower"))


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Two rows of the same label are linked if the cosine of their vectors is at
    least ``cosine``, which must be above 0. ``n_links`` counts the other rows
    linked directly, repeated ones too; ``component_id`` is the smallest vec_id
    that links reach, and ``kept`` marks its rows. Shorter vectors end in zeros.
    Rows without an id, a label or a finite vector other than zero link with
    nothing and are kept. Other columns are left out; no rows give no rows.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    distinct = _usable(rows).groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    distinct = checkpointed(distinct).withColumn("node", F.monotonically_increasing_id())

    def compare(table: pa.Table) -> pa.Table:
        same = table.column("low")[0].equals(table.column("high")[0])
        lower = table.column("lower").to_numpy()
        sides = [table] if same else [table.filter(pa.array(side)) for side in (lower, ~lower)]
        if not all(side.num_rows for side in sides):
            return pa.table({"node": [], "links": [], "near": []}, schema=pa.schema([(c, pa.int64()) for c in ("node", "links", "near")]))
        size = max(1, *(table.column("embedding").combine_chunks().value_lengths().to_numpy()))
        trees = [CoverTree(unit_vectors(side.column("embedding").combine_chunks(), size), side.column("copies").to_numpy()) for side in sides]
        counts, other_counts, links = linked(trees[0], trees[-1], cosine)
        nodes = np.concatenate([side.column("node").to_numpy() for side in sides])
        counts = counts - trees[0].weight[-1] if same else np.concatenate([counts, other_counts])
        near = nodes.copy()
        ids, least = spanning_links(*(nodes[np.concatenate(ends)] for ends in zip(*links, strict=True)))
        order = np.argsort(nodes)
        near[order[np.searchsorted(nodes, ids, sorter=order)]] = least
        found = (counts > 0) | (near != nodes)
        return pa.table({"node": nodes[found], "links": counts[found], "near": near[found]})

    found = _met_blocks(distinct, cosine).groupBy("label", "low", "high").applyInArrow(compare, "node long, links long, near long")
    found = checkpointed(found)
    components = connected(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    named = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(components, "node", "left")
             .select("label", "embedding", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(least, "component").select(F.col("label").alias("of_label"), F.col("embedding").alias("of"), "n_links", "component_id")
    joined = rows.join(named, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of")) & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicates(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
