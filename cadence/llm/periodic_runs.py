"""Periodic runs in texts: stretches of words that repeat with some period, found by string synchronising sets.

A run is a stretch whose smallest period q fits at least twice and that can't be
extended with that period. At every scale t = 4, 8, 16, ... some positions are
selected by hashes of the t words after them: a position counts if its hash, or
that t words on, is the least in between. So the selection depends on the words
nearby only, and a run with a period of about 3t to 6t words has a selected
position whose context occurs again one period later. Such pairs propose periods.
Each proposal is extended both ways by comparing hashes of stretches.

Where the words repeat with a period below t / 3, hashes select nothing or too
much, so such positions are left out. What is missed there is supplied: periods
of up to 10 words are found by comparing the text with itself, and two repetitive
regions that meet with the same repeated words propose the periods across their
border.

Many documents are searched at once, parted by marks that occur nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_WORDS = 12

#: First scale, and the periods below it, which need no selected positions.
FIRST_SCALE = 4
DIRECT_PERIODS = range(1, 3 * FIRST_SCALE - 1)

#: Words searched at once; one longer document is searched alone.
WORDS_AT_ONCE = 100_000

#: Moduli and bases of the two hashes of stretches.
MODULI = np.array([2147483647, 2147483629], np.uint64)
BASES = (911382323, 972663749)

NONE_LEFT = np.uint64(2 ** 64 - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit integer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Stretches:
    """Compares stretches of a sequence by prefix hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        self.prefixes, self.powers = [], []
        for modulus, base in zip(MODULI, BASES, strict=True):
            powers = np.ones(self.size + 1, np.uint64)
            done, step = 1, np.uint64(base)  # step is base ** done
            while done <= self.size:
                more = min(done, self.size + 1 - done)
                powers[done:done + more] = powers[:more] * step % modulus
                done, step = done + more, step * step % modulus
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum((_mixed(words.astype(np.uint64) + np.uint64(1)) % modulus) * powers[:-1] % modulus, out=sums[1:])
            self.prefixes.append(sums % modulus)
            self.powers.append(powers)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from a and from b (a <= b) are the same."""
        same = np.ones(len(a), bool)
        for modulus, sums, powers in zip(MODULI, self.prefixes, self.powers, strict=True):
            one, other = sums[a + length] + modulus - sums[a], sums[b + length] + modulus - sums[b]
            same &= one % modulus * powers[b - a] % modulus == other % modulus
        return same

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """Number of equal words from a and b on, or before them, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a - middle, b - middle, middle) if back else self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _stretched(stretches: Stretches, start: np.ndarray, period: np.ndarray, reach: int) -> np.ndarray:
    """Rows (start, end, period) of the runs with the proposed periods around the proposed starts."""
    if not len(start):
        return np.zeros((0, 3), np.int64)
    other = start + period
    after = stretches.shared(start, other, np.minimum(reach, stretches.size - other), False)
    before = stretches.shared(start, other, np.minimum(reach, start), True)
    runs = np.stack([start - before, other + after, period], axis=1)
    return np.unique(runs[runs[:, 1] - runs[:, 0] >= 2 * period], axis=0)


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    """Runs with the given period, found by comparing each word with the one a period later."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:] if len(words) > period else same[1:-1]
    start, end = np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)
    kept = end - start >= period
    return np.stack([start[kept], end[kept] + period, np.full(kept.sum(), period)], axis=1)


def _selected(hashes: np.ndarray, scale: int, repetitive: np.ndarray) -> np.ndarray:
    """Positions whose hash, or that ``scale`` words on, is the least in between; repetitive positions have none."""
    hashes = np.where(repetitive, NONE_LEFT, hashes)
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], hashes[scale:])
    return np.flatnonzero((least != NONE_LEFT) & ((least == hashes[:-scale]) | (least == hashes[scale:])))


def _same_context(at: np.ndarray, contexts: np.ndarray, least: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of pairs with equal contexts whose distance is in [least, below)."""
    order = np.lexsort([at, contexts])
    at, contexts = at[order], contexts[order]
    starts, distances, one, step = [at[:0]], [at[:0]], np.arange(len(at)), 1
    while len(one := one[one + step < len(at)]):
        apart = at[one + step] - at[one]
        near = (contexts[one + step] == contexts[one]) & (apart < below)
        one, apart = one[near], apart[near]
        starts.append(at[one[apart >= least]])
        distances.append(apart[apart >= least])
        step += 1
    return np.concatenate(starts), np.concatenate(distances)


def _across_borders(runs: np.ndarray, stretches: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods proposed by neighbouring runs of the same period that repeat the same words, out of step."""
    runs = runs[np.lexsort([runs[:, 0], runs[:, 2]])]
    one, other = runs[:-1], runs[1:]
    meet = np.flatnonzero((one[:, 2] == other[:, 2]) & (other[:, 0] <= one[:, 1]))
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (start, end, period), (next_start, next_end, _) in zip(one[meet].tolist(), other[meet].tolist(), strict=True):
        shifts = start + np.arange(period)
        shifts = shifts[shifts + period <= end]
        same = np.flatnonzero(stretches.equal(shifts, np.full(len(shifts), next_start), np.full(len(shifts), period)))
        if len(same):
            first = (next_start - shifts[same[0]]) % period  # equal places lie this far apart, or whole periods more
            found = np.arange(first, min(end - start, next_end - next_start) + period, period)
            places = np.maximum(start, next_start - found)
            kept = (found > period) & (places < end) & (places + found < next_end)
            starts.append(places[kept])
            periods.append(found[kept])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of at least two periods as rows (start, end, smallest period), by start and then period.

    ``words`` are integers; no run may be longer than ``longest``.
    """
    longest = len(words) if longest is None else longest
    runs = np.concatenate([_direct(words, period) for period in DIRECT_PERIODS])
    runs = _smallest_periods(runs)
    if longest < 2 * (DIRECT_PERIODS[-1] + 1):
        return runs
    stretches = Stretches(words)
    runs = _smallest_periods(np.concatenate([runs, _stretched(stretches, *_across_borders(runs, stretches), longest)]))
    hashes, width = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while 2 * (3 * width - 1) <= longest:
        if width >= FIRST_SCALE:
            dense = runs[(runs[:, 2] * 3 <= width) & (runs[:, 1] - runs[:, 0] >= width)]
            marks = np.zeros(len(words) + 1, np.int64)
            np.add.at(marks, dense[:, 0], 1)
            np.add.at(marks, dense[:, 1] - width + 1, -1)
            at = _selected(hashes, width, np.cumsum(marks)[:len(hashes)] > 0)
            contexts = _mixed(hashes[at] + np.uint64(3) * hashes[at + width])
            found = _stretched(stretches, *_same_context(at, contexts, 3 * width - 1, 6 * width - 1), longest)
            borders = _stretched(stretches, *_across_borders(found, stretches), longest)
            runs = _smallest_periods(np.concatenate([runs, found, borders]))
        hashes = _mixed(hashes[:-width] + np.uint64(3) * hashes[width:])
        width *= 2
    return runs


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def document_runs(texts: list[list[bytes]], least_words: int = LEAST_WORDS) -> Iterator[np.ndarray]:
    """For each document, given as words, its runs of at least ``least_words`` words: rows (start, end, period)."""
    numbers: dict[bytes, int] = {}
    ids: list[int] = []
    starts = []
    for at, words in enumerate(texts):
        starts.append(len(ids))
        ids.extend([numbers.setdefault(word, len(numbers)) for word in words])
        ids.append(-1 - at)
    runs = find_runs(np.array(ids, np.int64), max(map(len, texts), default=0))
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    bounds = np.searchsorted(runs[:, 0], [*starts, len(ids)])
    for start, first, end in zip(starts, bounds[:-1], bounds[1:], strict=True):
        yield runs[first:end] - [start, start, 0]


def _described(words: list[bytes], runs: np.ndarray) -> tuple:
    """The columns that ``repetitions`` returns for one document."""
    lengths = runs[:, 1] - runs[:, 0]
    best = runs[np.argmax(lengths)].tolist() if len(runs) else None
    if best:  # every repeated word after a run's first period goes
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        words = [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    listed = [{"start": start, "length": end - start, "period": period} for start, end, period in runs.tolist()]
    return listed, b" ".join(words)


def repetitions(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All periodic runs of every row of ``docs`` (doc_id, text), and its text without the repetitions.

    Returns doc_id, ``runs`` (start, length, period in words; by start, then
    period) and ``collapsed``: the words that are in no run after its first
    period, joined by one space. Words end at ASCII white space. Runs have at
    least ``least_words`` words and two periods. A null or empty text has no runs
    and an empty text. Repeated rows and null ids are kept, other columns left
    out; no rows give no rows.
    """
    def searched(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        rows = [_described(words, runs) for words, runs in zip(texts, document_runs(texts, least_words), strict=True)]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([r[0] for r in rows], pa.list_(run)),
                                           pa.array([r[1] for r in rows], pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                words = (text.as_py() or b"").split()
                if texts and size + len(words) > WORDS_AT_ONCE:
                    yield searched(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                size += len(words) + 1
        yield searched(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
