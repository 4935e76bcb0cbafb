"""Documents that hold test items of a benchmark, whole, edited or paraphrased.

Every three-word sequence of a test item is a seed, so an edited copy is found by
whatever the edits left. Where a document has a seed, the words around it are
aligned with the item by Smith-Waterman, and the alignment's score decides. Common
phrases bring many seeds; most of them go without an alignment, because the words
around them couldn't reach the score in any order.

The documents are never shuffled. Test items go to every task in slices of a
bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

SEED_WORDS = 3

MATCH, MISMATCH, GAP = 2, -1, -1

#: Share of the highest possible score from which an alignment is a leak.
LEAST_SCORE = 0.5

#: Half of a shorter test item is an everyday phrase, so only a whole copy of it is a leak.
LEAST_WORDS = 8

#: Longer test items are judged by passages of this length that overlap by half: any half passage of copied words is found.
PASSAGE_WORDS = 200

#: Characters of test items that tasks hold at once.
SLICE_CHARS = 20_000_000

_MARKS = string.punctuation + "¡¿«»“”„’…"
_BITS = 21


class Passage(NamedTuple):
    item_id: int | None
    words: np.ndarray
    least_score: float


def passages(item_id: int | None, numbers: np.ndarray) -> Iterator[Passage]:
    """The whole item, or overlapping parts of a long one; the last part ends with the item."""
    last = max(0, len(numbers) - PASSAGE_WORDS)
    for at in [*range(0, last, PASSAGE_WORDS // 2), last]:
        yield Passage(item_id, numbers[at:at + PASSAGE_WORDS], LEAST_SCORE if len(numbers) >= LEAST_WORDS else 1.0)


class _Vocabulary(dict):
    """Numbers of the words that test items have; 0 for any other, -1 for mere punctuation."""

    def __missing__(self, word: str) -> int:
        number = self.get(word.strip(_MARKS), 0) if word[:1] in _MARKS or word[-1:] in _MARKS else 0
        if len(self) < 1_000_000:
            self[word] = number
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return numbers[numbers >= 0]


def sequences(numbers: np.ndarray) -> np.ndarray:
    """A number for each three-word sequence; 0 where a word is in no test item."""
    if len(numbers) < SEED_WORDS:
        return np.zeros(0, np.int64)
    a, b, c = numbers[:-2], numbers[1:-1], numbers[2:]
    return np.where((a > 0) & (b > 0) & (c > 0), (a << 2 * _BITS) | (b << _BITS) | c, 0)


def align(item: np.ndarray, text: np.ndarray) -> int:
    """Highest Smith-Waterman score of the two word sequences."""
    before, ramp, best = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1) * -GAP, 0
    for word in item:
        row = np.zeros_like(before)
        row[1:] = np.maximum(before[:-1] + np.where(text == word, MATCH, MISMATCH), before[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + ramp) - ramp, 0)  # gaps along the text
        best = max(best, int(row.max()))
        before = row
    return best


class Matcher:
    """Finds a slice of test items in texts."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        words = sorted({w.strip(_MARKS) for _, text in items for w in text.lower().split()} - {""})
        self.vocabulary = _Vocabulary({w: i for i, w in enumerate(words, 1)} | {"": -1})
        self.gains = np.full(len(words) + 1, MISMATCH)
        self.passages = [passage for item_id, text in items for passage in passages(item_id, self.vocabulary.numbers(text))]
        places = defaultdict(list)
        for number, passage in enumerate(self.passages):
            for i, seed in enumerate(sequences(passage.words).tolist()):
                places[seed].append((number, i))
        self.places = dict(places)
        self.seeds = np.array(sorted(places), np.int64)

    def hits(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of seeds in a text, and the seeds."""
        found = sequences(numbers)
        at = np.flatnonzero(found)
        if not len(at) or not len(self.seeds):
            return at[:0], found[:0]
        near = np.minimum(np.searchsorted(self.seeds, found[at]), len(self.seeds) - 1)
        at = at[self.seeds[near] == found[at]]
        return at, found[at]

    def reachable(self, item: np.ndarray, text: np.ndarray) -> int:
        """What no alignment of the two can exceed: the best stretch of the text if all its words that the item has matched."""
        self.gains[item] = MATCH
        sums = np.cumsum(self.gains[text])
        self.gains[item] = MISMATCH
        return int((sums - np.minimum.accumulate(np.append(0, sums[:-1]))).max())

    def leaks(self, text: str | None) -> dict[int | None, float]:
        """Test items in the text, with the share of the highest score that they reach."""
        numbers = self.vocabulary.numbers(text)
        starts = defaultdict(set)
        for at, seed in zip(*map(np.ndarray.tolist, self.hits(numbers)), strict=True):
            for passage, i in self.places[seed]:
                starts[passage].add(at - i)
        best: dict[int | None, float] = {}
        for passage, own in starts.items():
            item_id, words, least = self.passages[passage]
            pad, ordered = len(words), sorted(own)  # a copy with more words put in can't reach the score
            groups = np.split(ordered, np.flatnonzero(np.diff(ordered) > pad) + 1)
            for group in groups:
                around = numbers[max(0, int(group[0]) - pad):int(group[-1]) + len(words) + pad]
                if self.reachable(words, around) >= least * MATCH * len(words):
                    score = align(words, around) / (MATCH * len(words))
                    if score >= max(least, best.get(item_id, 0)):
                        best[item_id] = score
        return best


def matchers(benchmark: DataFrame) -> Iterator[Matcher]:
    """A matcher for each slice of the test items."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    slices = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS) + 1
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).orderBy("item_id", "text").collect()
        yield Matcher([tuple(row) for row in own])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for every test item of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    ``score`` is the alignment's share of the highest possible score, ``LEAST_SCORE``
    or more. Null texts hold nothing, repeated documents give repeated rows, null ids
    are kept, other columns left out. Items under ``LEAST_WORDS`` words count only where
    they are copied whole, and those under ``SEED_WORDS``, mere names and terms, never.
    Without documents or items the result is empty.
    """
    out = None
    for matcher in matchers(benchmark):
        def run(batches: Iterator[pa.RecordBatch], matcher: Matcher = matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), item_id, score) for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
                        for item_id, score in matcher.leaks(text.as_py()).items()]
                columns = list(zip(*rows, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                                 ["doc_id", "item_id", "score"])

        found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, score double")
        out = found if out is None else out.union(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no test item."""
    text, out = docs.columns.index("text"), docs
    for matcher in matchers(benchmark):
        def run(batches: Iterator[pa.RecordBatch], matcher: Matcher = matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not matcher.leaks(t.as_py()) for t in batch.column(text)], pa.bool_()))

        out = out.mapInArrow(run, docs.schema)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
