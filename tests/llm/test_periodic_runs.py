"""Periodic runs against a comparison of every stretch."""

import random

import numpy as np
import pytest

from cadence.llm import periodic_runs as pr


def plain_runs(words):
    """(start, end, smallest period) of every maximal repetition with at least two periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def found_runs(words):
    return [tuple(r) for r in pr.find_runs(np.array(words, np.int64)).tolist()]


def fibonacci(size):
    a, b = [0], [0, 1]
    while len(b) < size:
        a, b = b, b + a
    return b[:size]


def made_up_sequences():
    rng = random.Random(11)
    yield from ([], [1], [1] * 300, fibonacci(700), [i.bit_count() % 2 for i in range(1024)])
    ab = [0, 1] * 60
    yield ab + [0] + ab + [0] + ab[:-3] + [0, 0, 2] + ab
    yield [0] * 90 + [1] + [0] * 90 + [1] + [0] * 200 + [1] + [0] * 200
    for block in (3, 7, 12, 17):  # two long repetitions of the same words, out of step
        unit = [rng.randrange(3) for _ in range(block)]
        yield unit * 20 + unit[:block // 2] + unit * 25 + [9] + unit * 12
    for _ in range(150):
        letters, out = rng.choice([2, 3, 50]), []
        while len(out) < rng.choice([60, 500]):
            part = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 5, 12, 40, 90]))]
            out += part * rng.choice([1, 1, 2, 3, 12]) + part[:rng.randrange(len(part) + 1)]
            if rng.random() < 0.3:
                out += out[-rng.randint(1, len(out)):]
        yield out


def test_every_run_is_found():
    for words in made_up_sequences():
        assert found_runs(words) == plain_runs(words), words


def test_documents_are_searched_apart():
    rng = random.Random(5)
    texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.choice([0, 1, 30, 200]))] * rng.choice([1, 2, 5]) for _ in range(60)]
    got = [list(map(tuple, runs.tolist())) for runs in pr.document_runs(texts, 12)]
    assert got == [[run for run in plain_runs(words) if run[1] - run[0] >= 12] for words in texts]


@pytest.mark.parametrize("at_once", [100_000, 50])
def test_repetitions_are_left_out_of_texts(spark, monkeypatch, at_once):
    monkeypatch.setattr(pr, "WORDS_AT_ONCE", at_once)
    line = "eins zwei\tdrei  vier"
    rows = [(1, " ".join([line] * 5) + " ende"), (2, None), (3, ""), (4, "a a a"), (4, "a a a"), (None, "ü " * 30_000), (6, "x\xa0y " * 12)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in pr.repetitions(docs).collect()]
    assert sorted(got, key=repr) == sorted([
        (1, [(0, 20, 4)], "eins zwei drei vier ende"), (2, [], ""), (3, [], ""), (4, [], "a a a"), (4, [], "a a a"),
        (None, [(0, 30_000, 1)], "ü"), (6, [(0, 12, 1)], "x\xa0y")], key=repr)
    assert pr.repetitions(docs.limit(0)).count() == 0
