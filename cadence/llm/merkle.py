"""Merkle manifest of a dataset: proofs that each row belongs to it, by a butterfly exchange of subtree roots.

A source's rows, in order, are the leaves of its tree; the sources' roots are the
leaves of the tree above them. Rows are dealt to aligned partitions, each a whole
subtree, and a partition hashes its own leaves. Then the partitions exchange roots
round by round: those below one ancestor, a group as large as the fanout, get each
other's current roots, and every one of them hashes the ancestor itself. So each
partition ends up with the upper part of its rows' proofs and the root, and nothing
has to be sent down the tree again.

Digests are lower-case hexadecimal SHA-256 of the concatenated inputs, with digests
as text. A proof is a list of levels from the leaf up, each with the digests before
and after the row's own in its run; ``folded`` gives the root that it leads to.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.common import checkpointed

FANOUT = 16

#: Levels inside a partition, which holds FANOUT ** HEIGHT leaves at most.
HEIGHT = 3

DIGEST = 64
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: of each column ``-`` if null, else its UTF-8 byte count, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to; a row is genuine if that is the manifest's root."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in the whole order as ``place``, from 0; sorted in ranges, so no task holds all rows."""
    rows = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    rows = rows.withColumn("part", F.spark_partition_id()).withColumn("own", F.monotonically_increasing_id().bitwiseAND(2 ** 33 - 1))
    before, starts = 0, []
    for part, count in sorted(map(tuple, rows.groupBy("part").count().collect())):  # one row for each partition
        starts.append((part, before))
        before += count
    starts = rows.sparkSession.createDataFrame(starts, "part int, before long")
    return rows.join(F.broadcast(starts), "part").withColumn("place", F.col("own") + F.col("before")).drop("part", "own", "before")


def _runs(nodes: list[str], height: int | None) -> list[list[str]]:
    """The text of every run, for each level: ``height`` levels, or until one node is left."""
    levels = []
    while len(levels) < height if height is not None else len(nodes) > 1:
        levels.append(["".join(nodes[at:at + FANOUT]) for at in range(0, len(nodes), FANOUT)])
        nodes = [hashlib.sha256(run.encode()).hexdigest() for run in levels[-1]]
    return [*levels, nodes]


def _subtree(table: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    """A partition's leaves in order, and the runs of its levels, with its root as the last."""
    table = table.sort_by("leaf_no")
    whole = table.num_rows and table.column("chunks")[0].as_py() > 1
    return table, _runs(table.column("leaf").to_pylist(), height if whole else None)


def _exchanged(parts: DataFrame, place: str, total: str, span: int, address: list[Column]) -> DataFrame:
    """One round: every partition gets the roots of its run of nodes, each of which covers ``span`` places.

    ``address`` is the partition to ask, in terms of ``member``: the place below
    the other node that corresponds to one's own, or its first if there is none.
    """
    node, nodes = F.floor(F.col(place) / span), F.ceil(F.col(total) / span)
    first = node - node % FANOUT
    asked = parts.select("tree", "chunk", place, total, F.explode(F.sequence(first, F.least(first + FANOUT, nodes) - 1)).alias("other"))
    start = F.col("other") * span
    member = F.when(start + F.col(place) % span < F.col(total), start + F.col(place) % span).otherwise(start)
    asked = asked.withColumn("member", member).select(
        F.col("tree").alias("to_tree"), F.col("chunk").alias("to_chunk"), "other", *address)
    run = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("other", "digest"))), lambda x: x.digest), "")
    got = (asked.join(parts.select("tree", "chunk", "digest"), ["tree", "chunk"])
           .groupBy(F.col("to_tree").alias("tree"), F.col("to_chunk").alias("chunk")).agg(run.alias("run")))
    at = ((node % FANOUT) * DIGEST).cast("int")
    level = F.struct(F.substring("run", F.lit(1), at).alias("before"), F.substring("run", at + DIGEST + 1, F.length("run")).alias("after"))
    return checkpointed(parts.join(got, ["tree", "chunk"]).withColumns({
        "upper": F.when(nodes > 1, F.concat("upper", F.array(level))).otherwise(F.col("upper")),
        "digest": F.when(nodes > 1, F.sha2("run", 256)).otherwise(F.col("digest"))}).drop("run"))


def with_proofs(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``rows`` (source, doc_id, leaf, more columns) with ``subroot`` of their source, ``root`` and ``proof``.

    Leaves ascend by doc_id, null first and equal ones by digest; sources ascend
    bytewise, a null source first. Every run of up to 16 nodes makes the next
    level's node. Repeated rows are leaves of their own. Further columns stay as
    they are, but may not have the names that are added. No rows give no rows. A
    partition holds ``height`` levels: that bounds its memory and changes no digest.
    """
    clash = {"subroot", "root", "proof"} & set(rows.columns)
    if clash:
        raise ValueError(f"columns {sorted(clash)} are in the way of the manifest's")
    data = F.struct(*rows.columns).alias("data")
    leaves = checkpointed(rows.select("source", "doc_id", "leaf", data)).withColumn("copy", F.monotonically_increasing_id())
    leaves = _numbered(leaves, F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("copy"))
    sources = _numbered(leaves.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")),
                        F.col("source").asc_nulls_first()).withColumnRenamed("place", "tree")
    trees, largest = sources.agg(F.count(F.lit(1)), F.max("size")).first()
    capacity = FANOUT ** height
    own = sources.select(F.col("source").alias("of"), "tree", "first", F.ceil(F.col("size") / capacity).alias("chunks"))
    leaf_no = F.col("place") - F.col("first")
    leaves = checkpointed(leaves.join(own, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", F.floor(leaf_no / capacity).alias("chunk"), "chunks", leaf_no.alias("leaf_no"), "leaf", "data"))

    def roots(key: tuple, table: pa.Table) -> pa.Table:
        table, levels = _subtree(table, height)
        return pa.table({"tree": [key[0].as_py()], "chunk": [key[1].as_py()], "chunks": table.column("chunks")[:1], "digest": levels[-1]})

    parts = (leaves.select("tree", "chunk", "chunks", "leaf_no", "leaf").groupBy("tree", "chunk")
             .applyInArrow(roots, "tree long, chunk long, chunks long, digest string"))
    parts = checkpointed(parts.withColumn("upper", F.array().cast(PROOF)).withColumn("trees", F.lit(trees)))
    span = 1
    while span * capacity < (largest or 0):
        parts = _exchanged(parts, "chunk", "chunks", span, [F.col("tree"), F.col("member").alias("chunk")])
        span *= FANOUT
    parts, span = parts.withColumn("subroot", F.col("digest")), 1
    while span < trees:
        parts = _exchanged(parts, "tree", "trees", span, [F.col("member").alias("tree"), F.lit(0).cast("long").alias("chunk")])
        span *= FANOUT

    def lower(table: pa.Table, part: pa.Table) -> pa.Table:
        table, levels = _subtree(table, height)
        proofs = []
        for at in range(table.num_rows):
            proof = []
            for runs in levels[:-1]:
                at, slot = divmod(at, FANOUT)
                proof.append({"before": runs[at][:slot * DIGEST], "after": runs[at][(slot + 1) * DIGEST:]})
            proofs.append(proof)
        levels = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"data": table.column("data"), "lower": pa.array(proofs, levels),
                         **{name: pa.repeat(part.column(name)[0], table.num_rows) for name in ("subroot", "root", "upper")}})

    schema = f"data {leaves.schema['data'].dataType.simpleString()}, lower {PROOF}, subroot string, root string, upper {PROOF}"
    proven = leaves.groupBy("tree", "chunk").cogroup(
        parts.select("tree", "chunk", "subroot", F.col("digest").alias("root"), "upper").groupBy("tree", "chunk")).applyInArrow(lower, schema)
    return proven.select("data.*", "subroot", "root", F.concat("lower", "upper").alias("proof"))
