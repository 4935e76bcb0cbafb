"""Packing of documents into fixed training windows by multiway differencing.

Documents are tokenized where they lie and cut into full windows; what is left
of each joins a pool. Whenever the pool holds enough for a set of windows, the
Karmarkar-Karp method divides it: every piece starts as a partition of its own,
and the two partitions with the largest imbalances are merged with opposing
order, fullest window onto emptiest, until one is left. The number of windows
rises until none exceeds its capacity. The surplus windows are then cut up to
fill the small gaps in the others, so nothing is padded. The rest of a pool
goes on to the next one; the last rest becomes short sequences whose lengths are
powers of two.

A task holds one pool at a time, and nothing is shuffled.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cadence.llm.tokens import WordEncoder
from cadence.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

#: Windows that one pool fills. More balance better, fewer merge faster.
POOL_WINDOWS = 32

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Piece(NamedTuple):
    """``length`` ids of document number ``doc`` (in its task), from ``start`` on."""

    doc: int
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, length), Piece(self.doc, self.start + length, self.length - length)


def divide(lengths: list[int], windows: int) -> list[list[int]]:
    """Distribute items over ``windows`` by differencing: the item numbers in each, sums nearly equal."""
    heap = [(-length, i, [(length, [i])]) for i, length in enumerate(lengths)]  # windows without items are left out
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, order, other = heapq.heappop(heap)
        over = len(one) + len(other) - windows  # so many windows have items of both
        if over > 0:
            one, both = one[:len(one) - over], one[len(one) - over:]
            other, second = other[:len(other) - over], other[len(other) - over:]
            both = [(a + b, x + y) for (a, x), (b, y) in zip(both, reversed(second), strict=True)]
            merged = one + other + both
        else:
            merged = one + other
        merged.sort(key=lambda w: -w[0])
        low = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[0][0], order, merged))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(pool: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from the pool, and the pieces of the rest, which is less than one window."""
    lengths = [piece.length for piece in pool]
    full = count = sum(lengths) // capacity
    if not full:
        return [], pool
    while True:
        windows = divide(lengths, count)
        sums = [sum(lengths[i] for i in items) for items in windows]
        exceeded = sum(total > capacity for total in sums)
        if not exceeded:
            break
        count += max(1, exceeded // 4)
    order = sorted(range(len(windows)), key=lambda w: -sums[w])
    spare = [pool[i] for w in order[full:] for i in windows[w]]
    spare.sort(key=lambda piece: piece.length)
    out = []
    for w in order[:full]:
        window, gap = [pool[i] for i in windows[w]], capacity - sums[w]
        while gap:
            piece = spare.pop()
            if piece.length > gap:
                piece, rest = piece.cut(gap)
                spare.append(rest)
            window.append(piece)
            gap -= piece.length
        out.append(window)
    return out, spare


def short_windows(rest: list[Piece]) -> list[list[Piece]]:
    """Windows whose lengths are different powers of two, from what is left at the end."""
    left, total = list(rest), sum(piece.length for piece in rest)
    out = []
    for size in (1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1):
        window = []
        while size:
            piece = left.pop()
            if piece.length > size:
                piece, more = piece.cut(size)
                left.append(more)
            window.append(piece)
            size -= piece.length
        out.append(window)
    return out


def pack(documents: Iterator[tuple[int | None, np.ndarray]], capacity: int = CAPACITY,
         pool_windows: int = POOL_WINDOWS) -> Iterator[tuple]:
    """Rows (doc_id, start, length, ids_crc32, doc_tokens, window number, offset) for documents of token ids."""
    held: dict[int, tuple[int | None, np.ndarray]] = {}  # the documents that the pool has pieces of
    pool: list[Piece] = []
    pooled = number = 0

    def rows(windows: list[list[Piece]]) -> Iterator[tuple]:
        nonlocal number
        for window in windows:
            offset = 0
            for doc, start, length in window:
                doc_id, ids = held[doc]
                yield (doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids), number, offset)
                offset += length
            number += 1

    for doc, (doc_id, ids) in enumerate(documents):
        held[doc] = doc_id, ids
        whole = len(ids) // capacity * capacity
        yield from rows([[Piece(doc, start, capacity)] for start in range(0, whole, capacity)])
        if len(ids) > whole:
            pool.append(Piece(doc, whole, len(ids) - whole))
            pooled += len(ids) - whole
        else:
            del held[doc]
        if pooled >= pool_windows * capacity:
            windows, pool = fill_windows(pool, capacity)
            yield from rows(windows)
            pooled = sum(piece.length for piece in pool)
            held = {piece.doc: held[piece.doc] for piece in pool}
    windows, rest = fill_windows(pool, capacity)
    yield from rows(windows + short_windows(rest))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into windows of at most ``capacity`` ids; one row per piece.

    Each document is its token ids and then ``END_ID``, so a null or empty text
    is one id. Windows hold ``capacity`` ids, but for each task's last few,
    whose lengths are powers of two. Repeated rows and null ids are packed like
    any others, other columns are left out, an empty table gives an empty one.
    ``sequence_id`` is the task's number and then the window's number in it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        end = np.array([END_ID], "<u4")
        first = TaskContext.get().partitionId() << 33

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield doc_id.as_py(), np.concatenate([encoder.encode(text.as_py() or ""), end])

        rows: list[tuple] = []
        for row in pack(documents(), capacity):
            rows.append(row)
            if len(rows) == 50_000:
                yield _batch(rows, first)
                rows = []
        yield _batch(rows, first)
        encoder.clear()  # the worker lives on, for other tasks

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple], first: int) -> pa.RecordBatch:
    columns = [list(column) for column in zip(*rows, strict=True)] or [[]] * 7
    columns[5] = [first + number for number in columns[5]]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                      [field.split()[0] for field in SCHEMA.split(", ")])


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 ids of the word-end BPE vocabulary.

    ``tokenizer_dir`` (default: environment variable ``TOKENIZER_DIR``) holds the vocabulary file.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return pack_documents(docs, os.path.join(folder, TOKENIZER_FILE))
