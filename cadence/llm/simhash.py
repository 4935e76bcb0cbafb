"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole join.

Fingerprints of 64 bits are split into parts. If two of them differ in at most
``distance`` bits, then some part i of them differs in at most t_i bits, as long
as the thresholds sum to ``distance`` minus the number of parts plus one. Bits
that go together are put into one part, and the thresholds may differ: both, and
the number of parts, follow from pair counts estimated on a bounded sample. That
choice decides how much work is done, never what is found. Fingerprints that
meet in a part are verified on all 64 bits.

Equal fingerprints are one row before anything is joined. A part value that many
fingerprints share is dealt out in blocks, so no task holds all of them, and each
task passes on only as many links as keep what it has seen connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.components import connected, spanning_links
from cadence.operators.common import checkpointed
from cadence.sources.tables import read_table

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
BITS = 64

#: Fingerprints from which bit correlations and candidate counts are estimated.
SAMPLE_ROWS = 2_000

#: A part value with more fingerprints than this is split over several tasks.
BLOCK_ROWS = 4_000

#: What shipping one probe costs, in verified pairs.
PROBE_COST = 200


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the hashes of the text's word shingles, repeats included.

    A-Z count as a-z; words end at ASCII white space. Fewer words than a shingle
    are one shingle; no words give zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(found) - words + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 50_000):
        bits = np.unpackbits(hashes[at:at + 50_000].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def group_bits(prints: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bit positions into ``parts``, correlated ones together."""
    bits = (prints[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0)
    norms = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    likeness = np.abs(centred.T @ centred) / np.outer(norms, norms)
    left, out = list(range(BITS)), []
    for part in range(parts):
        own = [left.pop(0)]
        while len(own) < BITS * (part + 1) // parts - BITS * part // parts:
            own.append(left.pop(int(np.argmax(likeness[np.ix_(left, own)].sum(axis=1)))))
        out.append(own)
    return out


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that sum to ``total``; costs[i][t + 1] is that of threshold t in part i."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (price, chosen) in best.items():
            for t, more in enumerate(cost, start=-1):
                if spent + t not in step or price + more < step[spent + t][0]:
                    step[spent + t] = price + more, [*chosen, t]
        best = step
    return best[total]


def plan_parts(prints: np.ndarray, rows: int, distance: int) -> list[tuple[int, list[int]]]:
    """For each part that is probed: the mask of its bits, and the flips to probe with (0 first)."""
    one, other = np.triu_indices(len(prints), 1)
    apart = prints[one] ^ prints[other]
    plans = []
    for parts in range(1, distance + 2):
        grouped = group_bits(prints, parts)
        masks = [sum(1 << bit for bit in own) for own in grouped]
        costs = []
        for own, mask in zip(grouped, masks, strict=True):
            near = np.bincount(np.bitwise_count(apart & np.uint64(mask)), minlength=distance + 1).cumsum()
            flips = np.cumsum([_choose(len(own), k) for k in range(distance + 1)])
            costs.append([0.0] + [rows * rows / 2 * (near[t] + 1) / (len(apart) + 1) + PROBE_COST * rows * float(flips[t])
                                  for t in range(distance + 1)])
        price, thresholds = allocate(costs, distance - parts + 1)
        plans.append((price, grouped, thresholds))
    return probes(*min(plans, key=lambda plan: plan[0])[1:])


def probes(grouped: list[list[int]], thresholds: list[int]) -> list[tuple[int, list[int]]]:
    """The mask and the flips of each part with a threshold of 0 or more."""
    return [(sum(1 << bit for bit in own), [sum(1 << bit for bit in flip) for k in range(t + 1) for flip in combinations(own, k)])
            for own, t in zip(grouped, thresholds, strict=True) if t >= 0]


def _choose(n: int, k: int) -> int:
    return int(np.prod([(n - i) / (i + 1) for i in range(k)]).round())


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def near_links(groups: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between ``node`` ids whose different fingerprints differ in at most ``distance`` bits.

    ``groups`` (print, node) has each fingerprint once. Of links that only join
    what other links already connect, not all are returned.
    """
    rows = groups.count()
    if rows < 2:
        return groups.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    sample = groups.orderBy(F.xxhash64("print"), "print").limit(SAMPLE_ROWS).select("print").collect()
    parts = plan_parts(np.array([r[0] for r in sample], np.int64).view(np.uint64), rows, distance)
    probe = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.lit(_signed(mask)).alias("mask"), F.lit(_signed(flip)).alias("flip"))
        for i, (mask, flips) in enumerate(parts) for flip in flips]))
    probed = groups.select("print", "node", probe.alias("p")).select(
        "print", "node", "p.part", F.col("print").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("value"),
        (F.col("p.flip") == 0).alias("home"))
    blocks = (probed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_ROWS)
              .select("part", "value", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.coalesce("blocks", F.lit(1))).cast("int")
    met = (probed.join(blocks, ["part", "value"], "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
           .select("print", "node", "home", F.xxhash64(
               "part", "value", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")))
    tasks = max(1, rows * sum(len(flips) for _, flips in parts) // 60_000)

    def verify(table: pa.Table) -> pa.Table:
        prints, nodes, home, meeting = (table.column(c).to_numpy() for c in ("print", "node", "home", "meeting"))
        order = np.argsort(meeting, kind="stable")
        prints, nodes, home, meeting = prints.view(np.uint64)[order], nodes[order], home[order], meeting[order]
        at, step, found = np.arange(len(order)), 1, []
        while len(at := at[at + step < len(order)]) and len(at := at[meeting[at] == meeting[at + step]]):
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            near = near[home[near] | home[near + step]]
            found.append((nodes[near], nodes[near + step]))
            step += 1
            if sum(len(a) for a, _ in found) > 1_000_000:
                found = [spanning_links(*map(np.concatenate, zip(*found, strict=True)))]
        a, b = spanning_links(*map(np.concatenate, zip(*found, strict=True))) if found else (nodes[:0], nodes[:0])
        return pa.table({"a": a, "b": b})

    return met.groupBy(F.pmod("meeting", F.lit(tasks)).alias("task")).applyInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs`` (doc_id, text): doc_id, print, component_id.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that links reach. A null text
    is an empty one. Repeated rows stay repeated. Rows without an id get the
    group of their fingerprint, but link nothing themselves. Other columns are
    left out; an empty table gives an empty one.
    """
    prints = checkpointed(fingerprints(docs, words))
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    components = connected(near_links(groups.where("node IS NOT NULL"), distance))
    named = groups.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprints as 16 hexadecimal digits."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
