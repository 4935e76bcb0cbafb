"""Backoff scores against counts kept in dictionaries."""

import math
from collections import Counter

import pytest

from cadence.llm import stupid_backoff as sb

TEXTS = ["the cat sat on the mat", "The cat sat on\nthe dog", "a cat", "", None, "  ", "unseen words only here", "the cat sat on the mat",
         "é à é à", "x " * 3000, "cat"]


def plain(texts, order=3):
    docs = [(t or "").lower().split() for t in texts]
    grams = [Counter(tuple(d[i:i + n]) for n in range(1, order + 1) for i in range(len(d) - n + 1)) for d in docs]
    total = sum(grams, Counter())
    out = []
    for d, own in zip(docs, grams, strict=True):
        others = lambda g: total[g] - own[g]
        mass, score = sum(map(len, docs)) - len(d), 0.0
        for i in range(len(d)):
            factor = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(d[i - n + 1:i + 1])
                if n == 1 or others(gram):
                    score += math.log10(factor * max(others(gram), 1) / max(mass if n == 1 else others(gram[:-1]), 1))
                    break
                factor *= 0.4
        out.append((len(d), score))
    return out


@pytest.mark.parametrize("block_chars, table_rows", [(16_000_000, 2_000_000), (900, 3)])
def test_scores_match_dictionaries(spark, monkeypatch, block_chars, table_rows):
    monkeypatch.setattr(sb, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(sb, "TABLE_ROWS", table_rows)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, block long")
    got = {r.doc_id: r for r in sb.score_documents(docs).collect()}
    for i, (words, score) in enumerate(plain(TEXTS)):
        assert got[i].n_words == words and got[i].log10_score == pytest.approx(score)
        assert (got[i].mean_log10_score is None) == (words == 0)
    assert sb.score_documents(docs.limit(0)).count() == 0
