"""Embedding links against all pairs."""

import math
import time

import numpy as np
import pytest

from cadence.llm import embedding_links as links


def brute(rows, cosine=0.93):
    """rows: (vec_id, embedding, label) -> sorted (vec_id, n_links, component_id, kept)."""
    def usable(row):
        return None not in row and all(x is not None and math.isfinite(x) for x in row[1]) and any(row[1])

    def near(a, b):
        return usable(a) and usable(b) and a[2] == b[2] and sum(x * y for x, y in zip(a[1], b[1])) >= cosine * math.hypot(*a[1]) * math.hypot(*b[1])

    pairs = [[j for j, b in enumerate(rows) if j != i and near(a, b)] for i, a in enumerate(rows)]
    label = [row[0] for row in rows]
    while True:
        new = [min([label[i], *(label[j] for j in others)]) if others else label[i] for i, others in enumerate(pairs)]
        if new == label:
            return sorted(((r[0], len(p), c, r[0] == c) for r, p, c in zip(rows, pairs, label, strict=True)), key=repr)
        label = new


def made_up_rows(seed, size=500, dims=6):
    """Loose and tight groups, chains of neighbours, copies, scaled copies and lone vectors."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(25, dims))
    spread = rng.choice([0.01, 0.1, 0.3], 25)
    of = rng.integers(0, 25, size)
    rows = centres[of] + rng.normal(size=(size, dims)) * spread[of, None]
    rows[:40, :2] = [[math.cos(i / 5), math.sin(i / 5)] for i in range(40)]
    rows[:40, 2:] = 0
    rows[60:90] = rows[60]
    rows[90:95] = rows[95] * 1e3
    order = rng.permutation(size)
    return [(int(order[i]), row, int(i % 7 == 0)) for i, row in enumerate(rows.astype("f4").tolist())]


@pytest.mark.parametrize("block_rows", [2048, 30])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(links, "BLOCK_ROWS", block_rows)
    rows = made_up_rows(2)
    odd = [(900, None, 0), (901, [], 0), (902, [0.0] * 6, 0), (903, [math.nan] * 6, 0), (904, [math.inf, 1.0], 0), (905, [None, 1.0], 0),
           (906, rows[60][1], None), (907, [1.0], 0), (908, [-0.0, 1.0], 0), (909, [0.0, 1.0], 0), rows[3], (rows[5][0], rows[80][1], 0)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, node int, component string").repartition(5)
    got = links.near_duplicates(table).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute(rows + odd)


def test_rows_without_an_id_and_no_rows(spark):
    table = spark.createDataFrame([(None, [1.0], 0), (None, [1.0], 0), (1, [1.0], 0)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, links.near_duplicates(table).collect()), key=repr) == [(1, 0, 1, True), (None, 0, None, True), (None, 0, None, True)]
    assert links.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("dims", [2, 5, 40])
def test_traversal_drops_and_takes_whole_nodes(dims):
    rng = np.random.default_rng(dims)
    near = np.repeat(rng.normal(size=(20, dims)), 60, axis=0) + rng.normal(size=(1200, dims)) * 0.02
    vectors = near / np.linalg.norm(near, axis=1, keepdims=True)
    copies = rng.integers(1, 4, 1200)
    one, other = links.CoverTree(vectors[:700], copies[:700]), links.CoverTree(vectors[700:], copies[700:])
    for level, radius in enumerate(one.radius):  # every vector lies below a centre of each level
        assert np.array_equal(np.unique(one.above[level]), np.sort(one.centres[level]))
        assert radius.max() <= 2 ** (2 - level) + 1e-6
    counts, other_counts, _ = links.linked(one, other, 0.93)
    near = vectors[:700] @ vectors[700:].T >= 0.93
    assert np.array_equal(counts, near @ copies[700:]) and np.array_equal(other_counts, copies[:700] @ near)
