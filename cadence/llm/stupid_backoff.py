"""Stupid-backoff scores of documents under an n-gram model of the whole corpus.

The corpus is the model: each document is scored by what all others say, that is,
by the corpus counts less its own. Words are exploded to hashed n-grams in blocks
of documents. Every block sends its distinct n-grams with their counts to the
count tables, which are partitioned by hash range; the joined totals come back to
the block, where each document's scores are summed. A frequent n-gram is thus one
entry per block, never one per occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.blocks import in_blocks, packed, unpacked
from cadence.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4

#: Characters of text in a block, and n-grams in one partition of the count tables: they bound a task's memory.
BLOCK_CHARS, TABLE_ROWS = 16_000_000, 2_000_000

#: Bits of an n-gram's hash.
HASH_BITS = 56

#: Bytes of text that are hashed at once.
CHUNK_BYTES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(1).integers(1, 2 ** 63, 256, np.uint64)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return keys ^ (keys >> np.uint64(29))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of UTF-8 ``data`` starts, and its hash; words end at ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    letters = np.flatnonzero((codes != 32) & ((codes < 9) | (codes > 13)))
    if not len(letters):
        return letters, np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    lengths = np.diff(np.append(first, len(letters)))
    places = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _MIX))
    return letters[first], _mixed(np.add.reduceat(_BYTES[codes[letters]] * powers[places], first))


def ngrams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The document number of each word, and for n = 1 ... ``order`` the hashes of the n-grams that end at it (0: none)."""
    of, words, held, size, first = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [], 0, 0
    for number, text in enumerate(texts, 1):
        held.append((text.as_py() or "").lower().encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size > CHUNK_BYTES or number == len(texts):
            starts, hashes = word_hashes(b" ".join(held))
            ends = np.cumsum([len(own) + 1 for own in held])
            of.append(first + np.searchsorted(ends, starts, side="right"))
            words.append(hashes)
            held, size, first = [], 0, number
    of, words = np.concatenate(of), np.concatenate(words)
    place = np.arange(len(of)) - np.searchsorted(of, of)
    keys, out = words, []
    for n in range(1, order + 1):
        if n > 1:
            keys = np.concatenate([keys[:1], _mixed(keys[:-1] + np.uint64(n)) + words[1:]])
        out.append(np.where(place >= n - 1, (_mixed(keys) >> np.uint64(64 - HASH_BITS)) | np.uint64(1), np.uint64(0)))
    return of, out


def _totals(blocks: DataFrame, order: int, tables: int) -> DataFrame:
    """(block, n, table, count, totals, mass): corpus counts of every block's distinct n-grams, in the order of their hashes."""
    def explode(table: pa.Table) -> pa.Table:
        _, keys = ngrams(table.column("text"), order)
        rows = []
        for n, own in enumerate(keys, 1):
            distinct, counts = np.unique(own[own > 0], return_counts=True)
            ends = np.searchsorted(distinct, np.arange(1, tables, dtype=np.uint64) * np.uint64(2 ** HASH_BITS // tables))
            for part, (k, c) in enumerate(zip(np.split(distinct, ends), np.split(counts, ends), strict=True)):
                if len(k) or n == 1:
                    rows.append((table.column("block")[0].as_py(), n, part, len(k), packed(np.diff(k, prepend=np.uint64(0))), packed(c)))
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
            ["block", "n", "part", "count", "keys", "counts"])

    def count(table: pa.Table) -> pa.Table:
        sizes = table.column("count").to_numpy()
        keys = np.concatenate([np.cumsum(unpacked(k.as_py(), s)) for k, s in zip(table.column("keys"), sizes, strict=True)])
        counts = np.concatenate([unpacked(c.as_py(), s) for c, s in zip(table.column("counts"), sizes, strict=True)])
        ranks = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[ranks], prepend=np.uint64(0)) > 0)
        sums = np.add.reduceat(counts[ranks], first) if len(first) else counts
        totals = np.empty_like(counts)
        totals[ranks] = np.repeat(sums, np.diff(np.append(first, len(keys))))
        parts = np.split(totals, np.cumsum(sizes)[:-1])
        return table.select(["block", "n", "part", "count"]).append_column(
            "totals", pa.array([packed(p) for p in parts], pa.binary())).append_column(
            "mass", pa.array(np.full(len(sizes), counts.sum(), np.int64)))

    sent = blocks.groupBy("block").applyInArrow(explode, "block int, n int, part int, count long, keys binary, counts binary")
    return sent.groupBy("n", "part").applyInArrow(count, "block int, n int, part int, count long, totals binary, mass long")


def score_block(of: np.ndarray, keys: list[np.ndarray], totals: list[np.ndarray], mass: int, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed log10 scores of each document, from the corpus totals of the distinct n-grams."""
    lengths, others = np.bincount(of, minlength=documents), []
    for own, total in zip(keys, totals, strict=True):
        at = np.flatnonzero(own)
        at = at[np.argsort(own[at], kind="stable")]  # equal n-grams together, each document's own beside each other
        new = np.diff(own[at], prepend=np.uint64(0)) > 0
        runs = np.flatnonzero(new | (np.diff(of[at], prepend=-1) != 0))
        own_counts = np.diff(np.append(runs, len(at)))
        count = np.full(len(own), -1.0)  # -1: no such n-gram, too near the document's start
        count[at] = total[np.cumsum(new) - 1].astype(float) - np.repeat(own_counts, own_counts)
        others.append(count)
    score = np.maximum(others[0], 1) / np.maximum(mass - lengths[of], 1)  # a word of no other document counts as seen once
    for shorter, count in zip(others, others[1:]):
        context = np.concatenate([[1.0], shorter[:-1]])
        score = np.where(count > 0, count / np.maximum(context, 1), np.where(count == 0, BACKOFF * score, score))
    return lengths, np.bincount(of, np.log10(score), minlength=documents)


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, n_words, log10_score, mean_log10_score.

    A word's score is the count of its n-gram over that of the n-gram's context,
    both in all other rows; where the n-gram is in none, ``BACKOFF`` times the score
    with one word less. Null and texts without words have a score of 0 and a null
    mean. Repeated rows and null ids are kept and count like any other row; other columns are left
    out; an empty table gives an empty one.
    """
    blocks, number = in_blocks(docs, BLOCK_CHARS)
    tables = 1 << max(0, (number * BLOCK_CHARS // 6 // TABLE_ROWS).bit_length())

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        of, keys = ngrams(table.column("text"), order)
        answers = answers.sort_by([("n", "ascending"), ("part", "ascending")])
        totals: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in range(order)]
        mass = 0
        for n, count, data, held in zip(*(answers.column(c).to_pylist() for c in ("n", "count", "totals", "mass")), strict=True):
            totals[n - 1].append(unpacked(data, count))
            mass += held if n == 1 else 0
        words, sums = score_block(of, keys, [np.concatenate(t) for t in totals], mass, table.num_rows)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": words.astype(np.int64), "log10_score": sums,
                         "mean_log10_score": pa.array(sums / np.maximum(words, 1), mask=words == 0)})

    return blocks.groupBy("block").cogroup(_totals(blocks, order, tables).groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, log10_score double, mean_log10_score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram scores of all documents."""
    return score_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
