"""Quality filter: perplexity under a modified Kneser-Ney model of trusted text.

The model's n-grams are characters, so their number levels off as the corpus grows
and the count tables stay small beside the text. Blocks of documents count their
n-grams; the counts of trusted documents are summed and joined order by order into
interpolated probabilities, one for each n-gram that any document has; and those go
back to the blocks that asked for them. Per language, the limit for all comes from a
quantile of the perplexities of trusted documents that the model hasn't read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.blocks import block_of, in_blocks
from cadence.operators.common import checkpointed
from cadence.sources.tables import read_table

#: Characters in an n-gram, each with 16 bits of a long.
ORDER = 4

#: Every so many trusted documents stay out of the model and set the limits, as unread texts are always less expected.
HELD_OUT = 4

#: Share of a language's held-out documents that the limit accepts, and how far above it others may be.
ACCEPTED, MARGIN = 0.995, 1.25

BLOCK_CHARS = 16_000_000

#: Characters whose n-grams are held at once, beside the distinct ones of a block. A longer text is held alone.
CHUNK_CHARS = 1_000_000

#: Characters that the model could meet beside those it knows.
SPARE_CHARACTERS = 1


def character_ngrams(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The document number of each character, and the n-gram that ends at it, for a bounded number at a time; zeros stand before a text."""
    gap, first, held, size = np.zeros(ORDER - 1, "<u2"), 0, [], 0
    for number, text in enumerate(texts, 1):
        held.append(np.frombuffer((text.as_py() or "").replace("\0", " ").encode("utf-16-le", "surrogatepass"), "<u2"))
        size += len(held[-1])
        if size > CHUNK_CHARS or number == len(texts):
            stream = np.concatenate([gap, *[part for own in held for part in (own, gap)]]).astype(np.int64)
            keys = np.zeros(len(stream) - ORDER + 1, np.int64)
            for n in range(ORDER):
                keys <<= 16
                keys |= stream[n:len(stream) - ORDER + 1 + n]
            yield np.repeat(np.arange(first, number), [len(own) for own in held]), keys[stream[ORDER - 1:] > 0]
            first, held, size = number, [], 0


def _suffix(gram: str, order: int) -> Column:
    """The n-gram without its first character."""
    return F.col(gram).bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))


def discounts(counts: DataFrame) -> DataFrame:
    """One row (d1, d2, d3): what modified Kneser-Ney takes from counts of 1, 2 and more."""
    of = [F.count_if(F.col("c") == n).cast("double") for n in (1, 2, 3, 4)]
    y = of[0] / F.greatest(of[0] + 2 * of[1], F.lit(1.0))
    return counts.agg(*[
        F.least(F.greatest(n - (n + 1) * y * of[n] / F.greatest(of[n - 1], F.lit(1.0)), F.lit(0.1)), F.lit(float(n) - 0.1)).alias(f"d{n}")
        for n in (1, 2, 3)])


def probabilities(grams: DataFrame) -> DataFrame:
    """(gram, p) for every row of ``grams`` (gram, n): the interpolated probability of its last character after the others.

    ``n`` is the n-gram's count in trusted text. Lower orders count the different
    characters before an n-gram instead of its occurrences.
    """
    counts, asked = {ORDER: grams.where("n > 0").select("gram", F.col("n").alias("c"))}, {ORDER: grams.select("gram")}
    for order in range(ORDER, 1, -1):
        shorter = _suffix("gram", order).alias("gram")
        counts[order - 1] = checkpointed(counts[order].groupBy(shorter).agg(F.count(F.lit(1)).alias("c")))
        asked[order - 1] = asked[order].select(shorter).distinct()
    characters = counts[1].count() + SPARE_CHARACTERS
    found = None
    for order in range(1, ORDER + 1):
        d1, d2, d3 = discounts(counts[order]).first()
        taken = lambda c: F.when(c == 1, d1 or 0.1).when(c == 2, d2 or 0.1).otherwise(d3 or 0.1)
        context = F.shiftrightunsigned("gram", 16)
        contexts = counts[order].groupBy(context.alias("context")).agg(F.sum("c").alias("total"), F.sum(taken(F.col("c"))).alias("left"))
        lower = F.lit(1.0 / characters) if order == 1 else F.col("lower")
        rows = asked[order].withColumn("context", context).withColumn("suffix", _suffix("gram", order))
        if order > 1:
            rows = rows.join(found.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
        own = F.when(F.col("c").isNotNull(), F.col("c") - taken(F.col("c"))).otherwise(0.0)
        found = checkpointed(rows.join(counts[order], "gram", "left").join(contexts, "context", "left").select("gram", F.when(
            F.col("total").isNotNull(), own / F.col("total") + F.col("left") / F.col("total") * lower).otherwise(lower).alias("p")))
    return found


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity per character) of every row of ``docs`` (doc_id, text, lang), by the texts whose doc_id is in ``trusted``."""
    blocks, number = in_blocks(docs, BLOCK_CHARS, "lang")
    chosen = trusted.select(block_of(F.col("doc_id"), number).alias("block"), "doc_id").distinct()

    def count(table: pa.Table, trusted: pa.Table) -> pa.Table:
        known = np.isin(table.column("doc_id").to_numpy().astype(float), trusted.column("doc_id").to_numpy())
        grams, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for of, keys in character_ngrams(table.column("text")):
            own, places = np.unique(keys, return_inverse=True)
            grams.append(own)
            counts.append(np.bincount(places[known[of]], minlength=len(own)))
        grams, places = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.bincount(places, np.concatenate(counts), len(grams)).astype(np.int64)
        block = table.column("block")[0].as_py() if table.num_rows else 0
        return pa.table({"block": pa.array(np.full(len(grams), block, np.int32)), "gram": grams, "n": counts})

    asked = checkpointed(blocks.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(count, "block int, gram long, n long"))
    found = probabilities(checkpointed(asked.groupBy("gram").agg(F.sum("n").alias("n"))))
    answers = asked.select("block", "gram").join(found, "gram")

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("gram")
        grams, bits = answers.column("gram").to_numpy(), -np.log2(answers.column("p").to_numpy())
        sums, sizes = np.zeros(table.num_rows), np.zeros(table.num_rows, np.int64)
        for of, keys in character_ngrams(table.column("text")):
            if len(of):
                first = of[0]
                own, held = np.bincount(of - first, bits[np.searchsorted(grams, keys)]), np.bincount(of - first)
                sums[first:first + len(own)] += own
                sizes[first:first + len(held)] += held
        return pa.table({"doc_id": table.column("doc_id"), "lang": table.column("lang"),
                         "perplexity": pa.array(2 ** (sums / np.maximum(sizes, 1)), pa.float64(), mask=sizes == 0)})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, lang string, perplexity double")


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang): doc_id, lang, perplexity, threshold, keep.

    A document is kept if its perplexity is at most ``MARGIN`` times the quantile ``ACCEPTED``
    of the held-out trusted documents in its language (null is a language of its own), or if
    its language has none. Texts without characters have a null perplexity and aren't kept. Repeated
    rows count and are kept like others; other columns are left out. Without trusted text all characters are
    equally likely; an empty table gives an empty one.
    """
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("limit")), F.lit(HELD_OUT)) == 0
    scored = checkpointed(perplexities(docs, trusted.where(~held_out)))
    limits = (scored.join(trusted.where(held_out).select("doc_id").distinct(), "doc_id", "left_semi").groupBy(F.col("lang").alias("of"))
              .agg((MARGIN * F.percentile_approx("perplexity", ACCEPTED, 10_000)).alias("threshold")))
    keep = F.col("perplexity").isNotNull() & (F.col("threshold").isNull() | (F.col("perplexity") <= F.col("threshold")))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "perplexity", "threshold", keep.alias("keep"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those that are labelled as good."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return judge(docs, read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id"))
