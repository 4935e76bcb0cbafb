"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from cadence.llm import simhash
from cadence.llm.components import connected, spanning_links


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reached(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def made_up_texts():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "Two words", "x " * 30_000, "ÀÉ\xa0ß a b c d"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.randint(5, 250))
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return texts


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    want = [plain_fingerprint(t) for t in texts]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, node long, print string")
    label = smallest_reached(range(len(texts)), lambda i, j: (want[i] ^ want[j]).bit_count() <= 4)
    for block_rows in (simhash.BLOCK_ROWS, 2):
        monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
        got = {r.doc_id: (r.print % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
        assert got == {i: (want[i], label[i]) for i in range(len(texts))}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_choice_of_parts_finds_all_links(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 40, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(400)], np.uint64)
    prints = np.unique(base[rng.integers(0, 40, 400)] ^ flips)
    groups = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "print long, node long")
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    want = dict(zip(*map(np.ndarray.tolist, spanning_links(*np.nonzero(near))), strict=True))
    for thresholds in ([0, 0, 0, 0, 0], [1, 0, 0, 0], [0, 2, 0], [1, -1, 1, 0, 0]):
        parts = simhash.probes(simhash.group_bits(prints, len(thresholds)), thresholds)
        monkeypatch.setattr(simhash, "plan_parts", lambda *_, parts=parts: parts)
        assert {r.node: r.component for r in connected(simhash.near_links(groups)).collect()} == want


def test_thresholds_are_the_cheapest():
    price, chosen = simhash.allocate([[0, 5, 9], [0, 1, 2], [0, 7, 8]], 1)
    assert sum(chosen) == 1 and price == min(
        a + b + c for i, a in enumerate([0, 5, 9]) for j, b in enumerate([0, 1, 2]) for k, c in enumerate([0, 7, 8]) if i + j + k == 4)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in connected(chain).collect()} == {0}
    assert connected(chain.limit(0)).count() == 0
