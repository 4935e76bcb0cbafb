"""Preparation of a training corpus: toxic documents, near-duplicates and leaked test items go, secrets are masked, the rest is packed.

Every stage takes (spark, docs, data_dir) and returns a table that is stored and
read again as the next one's documents. They need the columns doc_id, text and
source; others, with any names, stay as they are until the last stage. Null texts
count as empty, and null ids as documents of their own; a stage of an empty table
gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontamination, packing, secrets, simhash, toxicity
from cadence.session import run_dir
from cadence.sources.sinks import write_table
from cadence.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity chain, trained on the labelled ones, doesn't reject."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id. Rows without an id or with the same one are documents of their own."""
    taken = {c.lower() for c in docs.columns}
    row = next(name for name in (f"row_{i}" for i in range(len(taken) + 1)) if name not in taken)
    rows = write_table(docs.withColumn(row, F.monotonically_increasing_id()), f"{run_dir(spark, 'near_duplicates')}/numbered")
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first).select(row)
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.without_secrets(docs, secrets.default_forest(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token windows, one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's table stays in the run's folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
