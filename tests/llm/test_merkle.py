"""Merkle proofs against a plain tree over sorted rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cadence.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of leaves, and each leaf's proof as (before, after) texts."""
    proofs, place, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            proofs[leaf].append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        place = [at // 16 for at in place]
    return nodes[0], proofs


def plain_manifest(rows):
    """rows: (source, doc_id, leaf) -> sorted rows with subroot, root and proof."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        by_source.setdefault(row[0], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([r[2] for r in by_source[s]]) for s in names]
    root, tops = plain_tree([t[0] for t in trees])
    return sorted(((*row, tree[0], root, tuple(proof + top)) for s, tree, top in zip(names, trees, tops, strict=True)
                   for row, proof in zip(by_source[s], tree[1], strict=True)), key=repr)


def made_up_rows(sizes):
    rng = random.Random(4)
    rows = [(source, doc, digest(f"{source} {doc}")) for source, size in sizes.items() for doc in rng.sample(range(10 ** 6), size)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17, None: 1}, {"a": 4097}, {"a": 700, None: 3, "": 1, "ß": 257, "Z": 16, "z": 15},
    {f"s{i}": 1 + i % 3 for i in range(300)}])
@pytest.mark.parametrize("height", [1, 3])
def test_proofs_match_a_plain_tree(spark, sizes, height):
    rows = made_up_rows(sizes)
    if len(sizes) == 6:
        rows += [rows[0], rows[0], ("a", None, digest("no id")), ("a", rows[0][1], digest("same id"))]
    table = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(rows)],
                                  "source string, doc_id long, leaf string, place long, tree string").repartition(5)
    got = merkle.with_proofs(table, height).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(((r.source, r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got), key=repr) == plain_manifest(rows)
    assert all(r.folded == r.root for r in got)
    assert sorted(r.place for r in got) == list(range(len(rows))) and {r.tree for r in got} == {"x"}


def test_rows_digest_and_tampering(spark):
    docs = spark.createDataFrame([(1, None, "Ä:"), (2, "s", ""), (3, "s", None)], "doc_id long, source string, text string")
    leaves = docs.withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    assert {r.doc_id: r.leaf for r in leaves.collect()} == {1: digest("1:1-3:Ä:"), 2: digest("1:21:s0:"), 3: digest("1:31:s-")}
    proven = merkle.with_proofs(leaves)
    changed = F.when(F.col("doc_id") == 2, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    got = proven.select("doc_id", merkle.folded(changed, F.col("proof")) == F.col("root"), merkle.proof_digest(F.col("proof"))).collect()
    assert {r[0]: r[1] for r in got} == {1: True, 2: False, 3: True}
    subroot = digest(digest("1:21:s0:") + digest("1:31:s-"))
    assert {r[0]: r[2] for r in got}[1] == digest(subroot)


def test_no_rows_and_names_in_the_way(spark):
    table = spark.createDataFrame([], "source string, doc_id long, leaf string")
    assert merkle.with_proofs(table).count() == 0
    with pytest.raises(ValueError, match="root"):
        merkle.with_proofs(table.withColumn("root", F.lit(1)))
