"""Packing: exact round trips over the tokenizer's own ids, and the differencing against brute force."""

import os
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.llm.packing import TOKENIZER_FILE, divide, pack, pack_documents

TEXTS = ["", None, "One two, three.", "don't <|endoftext|> WE'LL x&&& ##", "a\x1cb a\xa0b É é Straße ΟΔΟΣ", "日本語 1234 a1", "the of and " * 4000,
         "One two, three.", "x" * 9000]


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_pieces_hold_every_id_once(spark, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, start long")
    rows = pack_documents(docs.repartition(3), vocabulary).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    assert len(pieces) == len(TEXTS)
    for doc_id, parts in pieces.items():
        ids, at = tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in windows.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0  # nothing to pad
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 150), max_size=80), st.integers(1, 6))
def test_windows_are_full_or_powers_of_two(lengths, pool_windows):
    docs = [(i, np.arange(n, dtype="<u4")) for i, n in enumerate(lengths)]
    held = defaultdict(int)
    for row in pack(iter(docs), 64, pool_windows):
        held[row[5]] += row[2]
    assert sum(held.values()) == sum(lengths)
    assert all(n <= 64 and n & (n - 1) == 0 for n in held.values())


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=7), st.integers(1, 3))
def test_differencing_is_close_to_the_best_division(lengths, windows):
    found = divide(lengths, windows)
    assert sorted(i for items in found for i in items) == list(range(len(lengths)))
    best = min(max(sum(n for n, w in zip(lengths, where, strict=True) if w == k) for k in range(windows))
               for where in product(range(windows), repeat=len(lengths)))
    assert max(sum(lengths[i] for i in items) for items in found) <= best * 4 / 3
