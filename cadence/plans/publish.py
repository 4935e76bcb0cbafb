"""Appending report rows to per-tenant tables, restartable without loss or duplicates.

Every tenant's table is the folder ``tenant={name}`` below ``root``, with one
partition per run. A run writes its partitions with Spark's dynamic partition
overwrite: resuming it replaces what it had written itself, whether whole or cut
short, and touches no other run. A rerun under a new run id adds its rows again,
as an append-only table does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.sinks import replace_partitions


def publish_report(spark: SparkSession, routed: DataFrame, root: str,
                   run_id: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Add the rows of ``routed`` to the table of their ``tenant`` and return this run's rows.

    ``stop_after`` ends the run after that many tenants, as an interruption would.
    """
    run_id = run_id or uuid.uuid4().hex
    rows = routed
    if stop_after is not None:
        # The tenant list is configuration (a handful of rows), not data.
        tenants = sorted(r["tenant"] for r in routed.select("tenant").distinct().collect())
        rows = routed.where(F.col("tenant").isin(tenants[:stop_after]))
    replace_partitions(rows.withColumn("run_id", F.lit(f"run-{run_id}")), root, ["tenant", "run_id"])
    return read_published(spark, root, run_id, routed)


def read_published(spark: SparkSession, root: str, run_id: str | None = None,
                   schema_of: DataFrame | None = None) -> DataFrame:
    """Rows of every tenant table (of one run if ``run_id`` is given), in the columns of ``schema_of``."""
    reader = spark.read
    if schema_of is not None:
        reader = reader.schema(schema_of.withColumn("run_id", F.lit("")).schema)
    rows = reader.parquet(root)
    if run_id is not None:
        rows = rows.where(F.col("run_id") == f"run-{run_id}")
    return rows.select(schema_of.columns if schema_of is not None else ["tenant", *[c for c in rows.columns if c not in ("tenant", "run_id")]])
