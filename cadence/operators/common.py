"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that a side may have to be shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000

# Rows per partition that ``spread`` aims at once every core has work.
SPREAD_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to have at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger sides are returned
    unchanged, so the planner falls back to a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, rows: int, order: str) -> DataFrame:
    """Even partitions for work that costs much time a row, in every core and however few files ``df`` comes from.

    ``rows`` is about the number of rows. They are sorted by ``order`` within each
    partition, so that seeded work that depends on their order can be repeated.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(3 * cores, rows // SPREAD_ROWS)).sortWithinPartitions(order)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder.

    Used before iterative work (model fits) so that a lost executor re-reads
    stored partitions instead of recomputing the whole lineage.
    """
    from cadence.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def conform(df: DataFrame, rename: dict[str, str] | None = None, drop: list[str] | None = None,
            order: list[str] | None = None) -> DataFrame:
    """Rename, drop and order columns (missing names in ``order`` are an error)."""
    out = df.withColumnsRenamed(rename or {})
    if drop:
        out = out.drop(*drop)
    if order:
        missing = [c for c in order if c not in out.columns]
        if missing:
            raise ValueError(f"columns {missing} are missing")
        out = out.select(*order)
    return out


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a feed becomes null."""
    if not dfs:
        raise ValueError("no feeds to union")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a per-partition top-n, then a merge)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def filter_audit(df: DataFrame, keep) -> DataFrame:
    """Rows before a filter, kept and dropped, in one aggregation."""
    kept = F.count_if(F.coalesce(keep, F.lit(False)))
    return df.agg(F.count(F.lit(1)).alias("rows_before"), kept.alias("rows_kept")) \
        .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_kept"))
