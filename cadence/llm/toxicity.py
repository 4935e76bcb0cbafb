"""Toxicity of documents by a chain of linear classifiers.

The categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. In training these are out-of-fold
predictions, so later models learn from probabilities as good as those they will
meet. A document's features are its distinct words and their first letters,
which catch inflected forms in any language. The models are fitted on a bounded
sample of the labelled documents; scoring is one narrow pass over all texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

#: At most so many labelled documents are used for fitting (those with the smallest hashed ids).
TRAIN_ROWS = 8_000

FOLDS = 5
FEATURE_BITS = 20
PREFIX_LETTERS = (4, 5, 6)

#: Features that one model keeps, by their association with its category, and documents that must have each.
KEPT_FEATURES, LEAST_DOCUMENTS = 300, 5

#: Least chi-square statistic of a kept feature, so that chance finds few among all words.
LEAST_STRENGTH = 15.0

#: Share of true positives that a threshold must reach on held-out rows; if none does, nothing is rejected.
LEAST_PRECISION = 0.8

#: Documents with a lower probability are never rejected.
LEAST_PROBABILITY = 0.3

RIDGE = 1.0

#: Words whose features a task remembers while it scores texts.
REMEMBERED_WORDS = 200_000

_MARKS = string.punctuation + "¡¿«»“”„’…"


def categories() -> dict[str, Column]:
    """The categories of the label table in chain order, each 0, 1 or null."""
    return {"low_quality": 1 - F.col("quality"), "toxic": F.col("toxic")}


def word_features(word: str) -> list[int]:
    word = word.strip(_MARKS)
    parts = [word, *(f"{word[:n]}*" for n in PREFIX_LETTERS if len(word) >= n)] if word else []
    return [xxhash.xxh32_intdigest(part) & (1 << FEATURE_BITS) - 1 for part in parts]


class Link(NamedTuple):
    """One model of the chain. ``weights`` are those of ``features``, then of the earlier categories, then the constant."""

    category: str
    features: list[int]
    weights: list[float]
    threshold: float


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class _Rows:
    """Documents as sets of features."""

    def __init__(self, documents: list[np.ndarray]) -> None:
        self.features = np.concatenate([np.zeros(0, np.int32), *documents])
        self.rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        self.count = len(documents)

    def table(self, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        where = np.full(1 << FEATURE_BITS, -1)
        where[features] = np.arange(len(features))
        columns = where[self.features]
        out = np.zeros((self.count, len(features)))
        out[self.rows[columns >= 0], columns[columns >= 0]] = 1
        return np.hstack([out, earlier, np.ones((self.count, 1))])


def _fit(rows: _Rows, earlier: np.ndarray, truth: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and ridge logistic weights from the rows in ``used``."""
    size, positive = 1 << FEATURE_BITS, used & (truth > 0)
    total = np.bincount(rows.features[used[rows.rows]], minlength=size)
    hits = np.bincount(rows.features[positive[rows.rows]], minlength=size)
    share = positive.sum() / max(1, used.sum())
    strength = (hits - total * share) ** 2 / np.maximum(total * share * (1 - share), 1e-9)
    strength[total < LEAST_DOCUMENTS] = 0
    features = np.sort(np.argsort(-strength, kind="stable")[:KEPT_FEATURES])
    features = features[strength[features] >= LEAST_STRENGTH]
    x, y = rows.table(features, earlier)[used], truth[used]
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = _sigmoid(x @ weights)
        slope = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max(initial=0) < 1e-4:
            break
    return features, weights


def _cut(truth: np.ndarray, probability: np.ndarray) -> float:
    """The probability above which F1 is highest at enough precision, halfway to the next lower one in log-odds."""
    order = np.argsort(-probability, kind="stable")
    p, hits = probability[order], np.cumsum(truth[order])
    ends = np.flatnonzero(np.diff(p, append=-1))
    ends = ends[hits[ends] >= LEAST_PRECISION * (ends + 1)] if len(ends) else ends
    if not len(ends) or not hits[-1]:
        return 1.0
    best = int(ends[np.argmax(2 * hits[ends] / (ends + 1 + hits[-1]))])
    z = np.log(np.clip(p[best:best + 2], 1e-9, 1 - 1e-9) / (1 - np.clip(p[best:best + 2], 1e-9, 1 - 1e-9)))
    return max(LEAST_PROBABILITY, float(_sigmoid(z.mean())))


def fit_chain(documents: list[np.ndarray], labels: dict[str, np.ndarray]) -> list[Link]:
    """The chain for documents given as feature arrays; a label of NaN leaves the row out of that category's fit."""
    rows, chain = _Rows(documents), []
    fold, earlier = np.arange(rows.count) % FOLDS, np.zeros((rows.count, 0))
    for category, truth in labels.items():
        known, held_out = ~np.isnan(truth), np.zeros(rows.count)
        for k in range(FOLDS):
            features, weights = _fit(rows, earlier, truth, known & (fold != k))
            held_out[fold == k] = _sigmoid(rows.table(features, earlier)[fold == k] @ weights)
        features, weights = _fit(rows, earlier, truth, known)
        chain.append(Link(category, features.tolist(), weights.tolist(), _cut(truth[known], held_out[known])))
        earlier = np.hstack([earlier, held_out[:, None]])
    return chain


def train(docs: DataFrame, labels: DataFrame, wanted: dict[str, Column] | None = None) -> list[Link]:
    """Fit the chain on at most ``TRAIN_ROWS`` labelled rows of ``docs`` (doc_id, text).

    ``labels`` has doc_id and the columns that ``wanted`` uses. Rows without an id or
    without any label are left out. Without labelled documents the chain rejects nothing.
    """
    wanted = wanted or categories()
    chosen = (labels.select("doc_id", *[value.cast("double").alias(name) for name, value in wanted.items()])
              .where(F.col("doc_id").isNotNull() & F.coalesce(*wanted).isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    names = list(wanted)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.array([f for w in set((text.as_py() or "").lower().split()) for f in word_features(w)], "<i4"))
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tobytes() for f in found], pa.binary()), *batch.columns[2:]],
                                             ["doc_id", "found", *names])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).sort_by("doc_id") if (held := list(batches)) else None
        if table is None or not table.num_rows:
            return
        chain = fit_chain([np.frombuffer(f.as_py(), "<i4") for f in table.column("found")],
                          {name: table.column(name).to_numpy().astype(float) for name in names})
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*chain, strict=True)], Link._fields)

    fields = ", ".join(f"{name} double" for name in names)
    fitted = (sample.mapInArrow(prepare, f"doc_id long, found binary, {fields}").repartition(1)
              .mapInArrow(fit, "category string, features array<long>, weights array<double>, threshold double"))
    chain = {row.category: Link(*row) for row in fitted.collect()}
    return [chain.get(name, Link(name, [], [0.0] * i + [-30.0], 1.0)) for i, name in enumerate(names)]


class Scorer:
    """Probabilities of the chain's categories for one text at a time."""

    class _Words(dict):
        def __init__(self, kept: frozenset[int]) -> None:
            super().__init__()
            self.kept = kept

        def __missing__(self, word: str) -> tuple[int, ...]:
            found = tuple(f for f in word_features(word) if f in self.kept)
            if len(self) < REMEMBERED_WORDS:
                self[word] = found
            return found

    def __init__(self, chain: list[Link]) -> None:
        self._words = self._Words(frozenset(f for link in chain for f in link.features))
        self._links = [(dict(zip(link.features, link.weights, strict=False)), link.weights[len(link.features):]) for link in chain]

    def score(self, text: str | None) -> list[float]:
        found = {f for features in map(self._words.__getitem__, set((text or "").lower().split())) if features for f in features}
        out: list[float] = []
        for weights, rest in self._links:
            z = rest[-1] + sum(w * p for w, p in zip(rest, out)) + sum(weights.get(f, 0.0) for f in sorted(found))
            out.append(float(_sigmoid(np.float64(z))))
        return out


def score_documents(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """Every row of ``docs`` (doc_id, text): doc_id, a probability for each category, and whether it is toxic.

    The last category decides. Null texts count as empty. Repeated rows and null ids
    are kept, other columns left out; an empty table gives an empty one.
    """
    names = [f"{link.category}_probability" for link in chain]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(chain)
        for batch in batches:
            found = np.array([scorer.score(text.as_py()) for text in batch.column(1)]).reshape(-1, len(chain))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T), pa.array(found[:, -1] > chain[-1].threshold)],
                                             ["doc_id", *names, "toxic"])

    return docs.select("doc_id", "text").mapInArrow(
        run, ", ".join(["doc_id long", *(f"{name} double" for name in names), "toxic boolean"]))


def without_toxic(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the chain doesn't find toxic."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(chain)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(t.as_py())[-1] <= chain[-1].threshold for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by the chain that their labels train."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_documents(docs, train(docs, read_table(spark, data_dir, "labels")))
