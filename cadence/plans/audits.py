"""Checks on the raw invoice feeds that the weekly churn run reports before
it cleans them: feed profiles, schema and format checks, duplicates across
and within feeds, late arrivals, and which feed carries which country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cadence.functions.dates import as_date
from cadence.operators import tenants
from cadence.sources import tables

AS_OF = "2024-07-22"
LATE_DAYS = 30
LONG_SOURCE_ID = 40

# Columns that identify a billing line (everything but the feed and load time).
LINE_KEY = ["country", "customer_id", "source_customer_id", "bill_number", "bill_date",
            "net_sales_amount", "net_sales_units"]


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, countries, customers and bill date range per feed."""
    lines = tables.invoice_lines(spark, data_dir)
    return (lines.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("country").alias("countries"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.min("bill_date").alias("min_bill_date"),
                 F.max("bill_date").alias("max_bill_date"),
                 F.count_if(F.col("bill_date").isNull()).alias("null_dates")))


def invoice_schema_validation(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Failing rows per feed and check (zero counts included)."""
    lines = tables.invoice_lines(spark, data_dir)
    checks = {
        "null_customer": F.col("customer_id").isNull(),
        "null_date": F.col("bill_date").isNull(),
        "null_amount": F.col("net_sales_amount").isNull(),
        "null_units": F.col("net_sales_units").isNull(),
        "future_date": F.col("bill_date") > as_date(as_of),
        "bad_country": F.col("country").isNull() | ~F.col("country").rlike(r"\A[A-Z]{2}\z"),
        "long_source_id": F.length("source_customer_id") > LONG_SOURCE_ID,
    }
    wide = lines.groupBy("feed").agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                                       for n, c in checks.items()])
    return wide.unpivot(["feed"], list(checks), "check", "rows").select(
        "feed", "check", F.col("rows").cast("long").alias("rows"))


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: lines, lines delivered more than once, lines also in another feed.

    One pass: both groupings aggregate map-side first, so a line delivered a
    million times reaches the shuffle as one partial count per task; the
    per-key window then sees at most one row per feed. Equal means equal in
    every key column, nulls included, as grouping treats them.
    """
    lines = tables.invoice_lines(spark, data_dir)
    different = lines.groupBy(*LINE_KEY, "feed", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_feed = different.groupBy(*LINE_KEY, "feed").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
    feeds = F.count(F.lit(1)).over(Window.partitionBy(*LINE_KEY))
    return (per_feed.withColumn("feeds", feeds).groupBy("feed")
            .agg(F.sum("n").alias("lines"), F.sum(F.col("n") - F.col("different")).alias("repeated_lines"),
                 F.sum(F.when(F.col("feeds") > 1, F.col("n")).otherwise(0)).alias("cross_feed_lines")))


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Lines, late lines and their amount per feed and bill month."""
    lines = tables.invoice_lines(spark, data_dir).where(F.col("bill_date").isNotNull())
    lag = F.datediff(F.to_date("loaded_at"), F.col("bill_date"))
    late = F.col("lag") > late_days
    return (lines.withColumn("lag", lag)
            .groupBy("feed", F.trunc("bill_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("net_sales_amount"))), F.lit(0))
                  .cast("decimal(28,2)").alias("late_amount"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def feed_country_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.invoice_lines(spark, data_dir)
    tokens = tenants.tenant_tokens(tables.tenant_countries(spark, data_dir))
    return tenants.feed_country_audit(lines, tokens)
