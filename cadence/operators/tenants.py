"""Tenant configuration: which countries each regional feed may carry and
which tenant's table receives a country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.common import broadcast_if_small


def tenant_tokens(tenants: DataFrame) -> DataFrame:
    """(tenant, route_order, country): lists split on single spaces.

    Empty tokens (from double spaces) match nothing and are removed. A
    country listed twice for one tenant appears once.
    """
    return (tenants
            .select("tenant", "route_order",
                    F.explode(F.split(F.col("countries"), " ")).alias("country"))
            .where(F.col("country") != "")
            .distinct())


def on_own_list(lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Keep lines whose country is on their own feed's list (exact match).

    Rows leaked from another tenant's extract, unlisted countries and
    misspelt codes drop out. A semi join against the (small, size-checked)
    token table keeps the lines' own partitioning.
    """
    allowed = tokens.select(F.col("tenant").alias("feed"), "country").distinct()
    return lines.join(broadcast_if_small(allowed), ["feed", "country"], "left_semi")


def country_owner(tokens: DataFrame) -> DataFrame:
    """(country, tenant): the listing tenant with the smallest route_order."""
    return (tokens.groupBy("country")
            .agg(F.min_by("tenant", F.struct("route_order", "tenant")).alias("tenant")))


def tenant_routing(filtered_lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per country of the tenant-filtered lines: receiving tenant and line count."""
    counts = filtered_lines.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    owners = broadcast_if_small(country_owner(tokens))
    return (counts.join(owners, "country", "left")
            .select("country", "tenant", "rows"))


def feed_country_audit(lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Rows per (feed, raw country), whether the feed may carry it, and its owner."""
    counts = lines.groupBy("feed", "country").agg(F.count(F.lit(1)).alias("rows"))
    allowed = (tokens.select(F.col("tenant").alias("feed"), "country").distinct()
               .withColumn("kept", F.lit(True)))
    owners = country_owner(tokens).withColumnRenamed("tenant", "owner")
    return (counts
            .join(broadcast_if_small(allowed), ["feed", "country"], "left")
            .join(broadcast_if_small(owners), "country", "left")
            .select("feed", "country", "rows",
                    F.coalesce(F.col("kept"), F.lit(False)).alias("kept"), "owner"))
