"""Exact top-k search by inner product over an impact-ordered index.

Vectors are held in blocks. A block's index has, for each dimension and quantised
component ("impact"), the list of vectors with it. The lists are added to all
queries' scores at once, from the largest impact down. What a vector has beyond
the impacts added so far is known exactly, and by the Cauchy-Schwarz inequality
it bounds what its score can still change. Adding stops as soon as these bounds
prove that few vectors can be among the best k; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

SCALE = 256
TOP = 5
QUERY_STEP = 50

#: Rows of a block of vectors and of a block of queries, which bound a task's memory.
VECTOR_BLOCK, QUERY_BLOCK = 8_192, 1_024

#: Width of an impact level, in quantised units.
IMPACT = 4

#: Possible members per query that are few enough to score exactly.
FEW = 40


class ImpactIndex:
    """Posting lists of one block of integer vectors, by descending impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        size = vectors.shape[1]
        impacts = np.rint(vectors / IMPACT).astype(np.int64)
        rows, dims = np.nonzero(impacts)
        values = impacts[rows, dims]
        lists = (np.abs(values) * size + dims) * 2 + (values < 0)
        order = np.argsort(-lists, kind="stable")
        self.rows, dims, values = rows[order].astype(np.int32), dims[order], values[order]
        starts = np.flatnonzero(np.diff(lists[order], prepend=-1)) if len(order) else np.array([], np.int64)
        self.segments = list(zip(starts.tolist(), [*starts[1:].tolist(), len(order)], dims[starts].tolist(),
                                 values[starts].tolist(), strict=True)) if len(order) else []
        self._impacts = impacts

    def rest(self, level: int) -> np.ndarray:
        """Length of what each vector has beyond its impacts of ``level`` and more."""
        added = np.where(np.abs(self._impacts) >= level, self._impacts * IMPACT, 0)
        return np.sqrt(((self.vectors - added).astype(float) ** 2).sum(axis=1))

    def possible(self, queries: np.ndarray, k: int, excluded: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector row, query row) that include each query's best k, without the ``excluded`` pairs."""
        most = float(np.abs(queries).max(initial=0)) * float(np.abs(self.vectors).sum(axis=1).max(initial=0)) * 2
        scores = np.zeros((len(self.vectors), len(queries)), np.int32 if most < 2 ** 31 else np.float64)
        weights = np.ascontiguousarray(queries.T * IMPACT).astype(scores.dtype)
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        at, level, k = 0, abs(self.segments[0][3]) if self.segments else 0, min(k, len(self.vectors))
        while True:
            while at < len(self.segments) and abs(self.segments[at][3]) >= level:
                start, end, dim, value = self.segments[at]
                scores[self.rows[start:end]] += weights[dim] * scores.dtype.type(value)
                at += 1
            if level <= 4 or at == len(self.segments):
                bound = self.rest(max(level, 1))[:, None] * lengths * (1 + 1e-9) + 1
                least = scores - bound
                least[excluded] = -np.inf
                needed = np.partition(least, len(least) - k, axis=0)[len(least) - k]
                may = scores + bound >= needed
                may[excluded] = False
                if at == len(self.segments) or may.sum() <= FEW * len(queries):
                    return np.nonzero(may)
            level = min(level - 1, 4) if level <= 5 else level - 1

    def best(self, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query id, vector id, score) of each query's best k rows but its own; ties go to the smaller id."""
        excluded = np.nonzero(ids[:, None] == query_ids[None, :])
        rows, of = self.possible(queries, k + 1 if len(excluded[0]) else k, excluded)
        scores = np.concatenate([np.zeros(0, np.int64), *[
            np.einsum("ij,ij->i", self.vectors[rows[i:i + 100_000]], queries[of[i:i + 100_000]])
            for i in range(0, len(rows), 100_000)]])
        order = np.lexsort([ids[rows], -scores, of])
        of, rows, scores = of[order], rows[order], scores[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        kept = rank < k
        return query_ids[of[kept]], ids[rows[kept]], scores[kept]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; shorter vectors end in zeros."""
    ids, lists = table.column("vec_id").to_numpy(), table.column("vector").combine_chunks()
    flat, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    out = np.zeros((len(ids), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return ids, out


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): every component as floor(256 * x), once for each id.

    Rows without an id, and those whose vector is null or has null or
    non-finite components, are left out. Of rows that share an id, the one with
    the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def search(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """Each query's ``k`` highest inner products among ``vectors``: query_id, rank, vec_id, score.

    Both tables are (vec_id, vector) as ``quantised`` returns them; a vector is
    no result for the query with its own id. Fewer than ``k`` others are all
    returned, no others give no row. Every block of queries meets every block of
    vectors in a task of its own.
    """
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(table: DataFrame, own: int, name: str, other: int, other_name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(name)
        return table.select("vec_id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name))

    def run(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids, rows = _matrix(found)
        query_ids, wanted = _matrix(asked)
        size = max(rows.shape[1], wanted.shape[1])
        rows, wanted = (np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (rows, wanted))
        best = ImpactIndex(rows).best(ids, wanted, query_ids, k) if len(ids) and len(query_ids) else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], best, strict=True)))

    keys = ["vector_block", "query_block"]
    met = (dealt(vectors, vector_blocks, "vector_block", query_blocks, "query_block").groupBy(*keys)
           .cogroup(dealt(queries, query_blocks, "query_block", vector_blocks, "vector_block").groupBy(*keys))
           .applyInArrow(run, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth embedding."""
    vectors = quantised(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
