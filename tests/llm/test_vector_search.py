"""Top-k search against all inner products."""

import math

import numpy as np
import pytest

from cadence.llm import vector_search as vs


def brute(vectors, k=5):
    """vectors: id -> components."""
    kept = {i: [math.floor(256 * float(x)) for x in v] for i, v in vectors.items()
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in kept:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def made_up_vectors():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(700, 16)).astype("f4") / 4
    rows[100:260] = rows[100]  # ties
    rows[300:305] *= 40
    vectors = {i: r.tolist() for i, r in enumerate(rows)}
    return vectors | {50: None, 51: [None] * 16, 52: [math.nan] * 16, 53: [math.inf] * 16, 54: [0.0] * 16, 55: []}


@pytest.mark.parametrize("blocks", [(8192, 1024), (100, 4)])
def test_search_matches_all_inner_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(vs, "VECTOR_BLOCK", blocks[0])
    monkeypatch.setattr(vs, "QUERY_BLOCK", blocks[1])
    vectors = made_up_vectors()
    rows = [(i, v, 1) for i, v in vectors.items()]
    table = spark.createDataFrame([*rows, rows[0], (None, rows[0][1], 1)], "vec_id long, embedding array<float>, rank int")
    found = vs.quantised(table)
    got = vs.search(found, found.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == brute(vectors)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (3, [0.5])], "vec_id long, embedding array<float>")
    found = vs.quantised(table)
    assert [tuple(r) for r in vs.search(found, found.where("vec_id = 0")).collect()] == [(0, 1, 3, 256 * 128)]
    assert vs.search(found.limit(0), found.limit(0)).count() == 0


def test_adding_stops_before_the_last_impact():
    rng = np.random.default_rng(1)
    index = vs.ImpactIndex(np.rint(rng.normal(size=(3000, 32)) * 40).astype(np.int64))
    rows, _ = index.possible(index.vectors[:20], 5, (np.arange(20), np.arange(20)))
    assert len(rows) <= vs.FEW * 20
