"""Secrets in documents: pattern candidates, and a random forest that removes the false ones.

Candidates are long runs of letters and digits, and whatever is assigned to a
credential's name or stands as the password in a URL. What they are shows in their
length, their character transitions, how much of them dictionary words cover,
the path they come from and the words beside them. A random forest learns this
from labelled findings. Without labels of their own, users train it on the
findings whose nature is certain: provider formats and values assigned to a
credential's name on one side; card, phone and other numbers, addresses and
identifiers on the other. The forest judges
all but the values of credentials, which their names settle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.common import checkpointed
from cadence.session import run_dir
from cadence.sources.tables import read_table

TREES, DEPTH, SEED = 40, 8, 17

#: At most so many labelled findings are used for fitting, half of each kind.
TRAIN_ROWS = 20_000

#: The dictionary holds so many of the corpus' words, the most frequent ones.
DICTIONARY_WORDS = 2_000

MASK = "[SECRET]"

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}")
_CREDENTIAL = re.compile(r"(?:(?<!com)(?<!by)(?<!sur)(?<!tres)pass(?:word|wd|phrase)?|pwd|secret(?:[_-]?key)?|token|api[_-]?key|access[_-]?key"
                         r"|private[_-]?key|credentials?|auth)(?:\\?[\"'`])?\s*[:=]+>?\s*(?:\\?[\"'`])?\Z", re.I)
_ASSIGNMENT = re.compile(r"[:=]+>?[^\S\n]*")
_QUOTED = re.compile(r"(\\?[\"'`])((?:(?!\1)(?:\\.|[^\\\n]))+)\1")
#: Ends at white space, a closing quote, markup or the next of several assignments.
_BARE = re.compile(r"(?:\\?[\"'`])?((?:(?!\\?[\"'`](?:\W|\Z)|</?[a-z]|[&;,][\w.-]+=)\S)+)", re.I)
#: What stands where there is no value: nothing, a type, a variable, a call, a mask.
_NO_VALUE = re.compile(r"(?:none|null|nil|undefined|true|false|str|string|int|bytes|bool)\W*|\W+|\$\{?\w+\}?\W*|\$?\{+[^{}]*\}+\W*|\[SECRET\]?"
                       r"|[a-z_][\w.]*(?:\(\S*\)|[(\[][\"'`].*)\W*", re.I)
_URL_PASSWORD = re.compile(r"//[^\s/:@\"<>]*:(?!\d+[/?#])([^\s/?#\"<>]{1,2000}|[^\s\"<>]{1,2000}?)@")
_URL_USER = re.compile(r"//[^\s/:@\"<>]*:\Z")
_PROVIDER = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}"
                       r"|AIza[A-Za-z0-9_-]{35}")
_HARMLESS = re.compile(r"[0-9+/_-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
_TEST_PATH = re.compile(r"test|example|sample|mock|fixture|docs?\b", re.I)
_KINDS = str.maketrans({**dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"),
                        **dict.fromkeys("0123456789", "0"), **dict.fromkeys("+/_-=", "-")})

FINDING = "doc_id long, start long, value string, before string, after string, path string, secret double"


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value that is assigned to a credential's name, and of every password in a URL."""
    end = 0
    for sign in _ASSIGNMENT.finditer(text):
        if sign.start() < end or not _CREDENTIAL.search(text[max(0, sign.start() - 40):sign.end()]):
            continue
        if found := _QUOTED.match(text, sign.end()):
            if not _NO_VALUE.fullmatch(found[2]):
                end = found.end(2)
                yield found.start(2), end
        elif (found := _BARE.match(text, sign.end())) and not _NO_VALUE.fullmatch(found[1]):
            end = found.end(1)
            yield found.start(1), end - len(found[1]) + len(found[1].rstrip(".,;:)]}>\\"))
    for found in _URL_PASSWORD.finditer(text):
        if not _NO_VALUE.fullmatch(found[1]):
            yield found.span(1)


def candidates(text: str | None) -> Iterator[tuple[int, str, str, str]]:
    """Start, value and the text before and after each candidate, in the order of the text and without overlaps."""
    text, end = text or "", 0
    spans = sorted({*_assigned(text), *(found.span() for found in _CANDIDATE.finditer(text))}, key=lambda span: (span[0], -span[1]))
    for start, stop in spans:
        if start >= end:
            yield start, text[start:stop], text[max(0, start - 40):start], text[stop:stop + 20]
            end = stop


def is_credential(before: str, after: str) -> bool:
    """Whether a value is assigned to a credential's name or is the password in a URL."""
    return bool(_CREDENTIAL.search(before) or after.startswith("@") and _URL_USER.search(before))


def certain_label(value: str, before: str, after: str, words: frozenset[str] = frozenset()) -> bool | None:
    """True for surely secret findings, False for surely harmless ones, None for the others.

    A common word after a colon that a sentence goes on from ("password: must be") is no credential.
    """
    if _PROVIDER.fullmatch(value):
        return True
    if is_credential(before, after):
        return not (value.lower() in words and before.endswith(": ") and re.match(r",? [^\W\d_]", after))
    if _HARMLESS.fullmatch(value) or after.startswith(("@", "://")) or re.search(r"(?:://\S*|@|www\.\S*)\Z", before):
        return False
    return None


def features(value: str, before: str, after: str, path: str | None, words: frozenset[str]) -> list[float]:
    kinds = value.translate(_KINDS)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    covered = sum(len(part) for part in re.findall("[a-z]{3,}", value.lower()) if part in words)
    beside = re.findall(r"[^\W\d_]+", before.lower())[-3:]
    return [float(x) for x in (
        len(value), changes / max(1, len(value) - 1), entropy, kinds.count("0") / len(value), kinds.count("A") / len(value),
        covered / len(value), bool(_TEST_PATH.search(path or "")), (path or "").count("/"),
        is_credential(before, after), sum(w in words for w in beside) / 3,
        before[-1:] in ("=", '"', "'", ":"), after[:1] in ("@", ":", "."))]


class Forest:
    """A fitted forest as arrays, to score findings where their text is."""

    def __init__(self, trees: list[tuple[np.ndarray, ...]], words: frozenset[str]) -> None:
        self.trees, self.words = trees, words

    def is_secret(self, value: str, before: str, after: str, path: str | None) -> float:
        """Mean probability over the trees; 1 or 0 where a credential's name settles it."""
        if is_credential(before, after):
            return float(certain_label(value, before, after, self.words))
        x, total = features(value, before, after, path, self.words), 0.0
        for feature, cut, left, right, share in self.trees:
            node = 0
            while left[node] >= 0:
                node = left[node] if x[feature[node]] <= cut[node] else right[node]
            total += share[node]
        return total / max(1, len(self.trees))


def dictionary(docs: DataFrame) -> frozenset[str]:
    """The most frequent plain words of all documents."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) > 2").groupBy("word").count()
    return frozenset(row.word for row in words.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect())


def certain_findings(docs: DataFrame, words: frozenset[str] = frozenset()) -> DataFrame:
    """The candidates of ``docs`` (doc_id, text, source) whose nature is certain, with the text beside them and ``secret`` 1 or 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id.as_py(), *found, source.as_py(), float(label)) for doc_id, text, source in zip(*batch.columns, strict=True)
                    for found in candidates(text.as_py()) if (label := certain_label(*found[1:], words)) is not None]
            types = [pa.int64(), pa.int64(), *[pa.string()] * 4, pa.float64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             [field.split()[0] for field in FINDING.split(", ")])

    return docs.select("doc_id", "text", "source").mapInArrow(run, FINDING)


def train(labelled: DataFrame, words: frozenset[str]) -> Forest:
    """Fit the forest on labelled findings (value, before, after, path, secret 0 or 1).

    Of more than ``TRAIN_ROWS``, those with the smallest hashes are used, half of each kind.
    Without findings of both kinds, every finding gets the one kind's value, or 0.
    """
    ranked = labelled.where("value IS NOT NULL AND secret IS NOT NULL").select("value", "before", "after", "path", F.col("secret").cast("double"))
    order = F.xxhash64("value", "before", "after", "path")
    chosen = (ranked.where("secret = 1").orderBy(order).limit(TRAIN_ROWS // 2)
              .union(ranked.where("secret = 0").orderBy(order).limit(TRAIN_ROWS // 2)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, before, after, path, secret = (column.to_pylist() for column in batch.columns)
            found = [features(v, b or "", a or "", p, words) for v, b, a, p in zip(value, before, after, path, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(secret, pa.float64()), pa.array(found, pa.list_(pa.float64()))], ["secret", "x"])

    rows = chosen.mapInArrow(measure, "secret double, x array<double>").cache()
    kinds = [row.secret for row in rows.select("secret").distinct().collect()]
    if len(kinds) < 2:
        rows.unpersist()
        return Forest([tuple(np.array([v]) for v in (0, 0.0, -1, -1, sum(kinds)))], words)
    model = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(
        rows.select("secret", array_to_vector("x").alias("features")))
    rows.unpersist()
    path = run_dir(labelled.sparkSession, "secret_forest")
    model.write().save(path)
    nodes = labelled.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    trees: dict[int, list] = {}
    for node in nodes:
        trees.setdefault(node.treeID, []).append((
            max(0, node.split.featureIndex), (node.split.leftCategoriesOrThreshold or [0.0])[0], node.leftChild, node.rightChild,
            node.impurityStats[1] / max(1e-9, sum(node.impurityStats))))
    return Forest([tuple(map(np.array, zip(*tree, strict=True))) for tree in trees.values()], words)


def default_forest(docs: DataFrame) -> Forest:
    """A forest trained on the certain findings of ``docs`` themselves."""
    words = dictionary(docs)
    return train(checkpointed(certain_findings(docs, words)), words)


def find_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """The secrets of ``docs`` (doc_id, text, source): doc_id, start, value, probability.

    ``start`` counts characters from 0. Null texts have none; null ids and sources and
    repeated rows are kept, other columns left out; an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id.as_py(), start, value, p) for doc_id, text, source in zip(*batch.columns, strict=True)
                    for start, value, before, after in candidates(text.as_py())
                    if (p := float(forest.is_secret(value, before, after, source.as_py()))) > 0.5]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.float64()), strict=True)],
                ["doc_id", "start", "value", "probability"])

    return docs.select("doc_id", "text", "source").mapInArrow(run, "doc_id long, start long, value string, probability double")


def masked(text: str | None, path: str | None, forest: Forest) -> str | None:
    """The text with ``MASK`` in place of its secrets."""
    if text is None:
        return None
    out, at = [], 0
    for start, value, before, after in candidates(text):
        if forest.is_secret(value, before, after, path) > 0.5:
            out += [text[at:start], MASK]
            at = start + len(value)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, forest: Forest) -> DataFrame:
    """All rows and columns of ``docs``, with secrets masked in ``text``, and ``n_chars`` set to its new length."""
    text, source, size = (docs.columns.index(c) for c in ("text", "source", "n_chars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column(text)
            new = [masked(t.as_py(), s.as_py(), forest) for t, s in zip(old, batch.column(source), strict=True)]
            sizes = [n if t.as_py() == m else len(m) for t, m, n in zip(old, new, batch.column(size).to_pylist(), strict=True)]
            columns = list(batch.columns)
            columns[text], columns[size] = pa.array(new, old.type), pa.array(sizes, batch.column(size).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of all documents."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return find_secrets(docs, default_forest(docs))
