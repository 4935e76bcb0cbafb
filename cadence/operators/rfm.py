"""Weekly RFM summary (frequency, recency, tenure, monetary value) per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import whole_weeks

MIN_FREQUENCY = 3
MIN_RECENCY = 12


def rfm_summary(ledger: DataFrame, obs_end: Column) -> DataFrame:
    """RFM per customer from weekly (Monday to Sunday) purchase totals.

    frequency = purchase weeks - 1; recency = whole weeks from the first to
    the last purchase week; tenure = whole weeks from the first purchase
    week to the observation end's week; monetary_value = mean weekly amount
    without the first week, 0 when frequency is 0.
    """
    weekly = (ledger.withColumn("week", F.trunc("bill_date", "week"))
              .groupBy("customer_id", "week")
              .agg(F.sum("net_sales_amount").alias("amount")))
    per = (weekly.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("weeks"),
                F.min("week").alias("first_week"),
                F.max("week").alias("last_week"),
                F.sum("amount").alias("total"),
                F.min_by("amount", "week").alias("first_amount")))
    frequency = F.col("weeks") - 1
    monetary = F.when(frequency == 0, F.lit(0)).otherwise(
        (F.col("total") - F.col("first_amount")) / frequency)
    return per.select(
        "customer_id",
        frequency.cast("long").alias("frequency"),
        whole_weeks(F.col("last_week"), F.col("first_week")).alias("recency"),
        whole_weeks(F.trunc(obs_end, "week"), F.col("first_week")).alias("tenure"),
        monetary.cast("decimal(38,6)").alias("monetary_value"))


def repeat_buyers(rfm: DataFrame) -> DataFrame:
    """Customers with at least one repeat purchase week."""
    return rfm.where(F.col("frequency") > 0)


def is_eligible(min_frequency: int = MIN_FREQUENCY, min_recency: int = MIN_RECENCY) -> Column:
    return (F.col("frequency") >= min_frequency) & (F.col("recency") >= min_recency)


def eligible(rfm: DataFrame, min_frequency: int = MIN_FREQUENCY,
             min_recency: int = MIN_RECENCY) -> DataFrame:
    """Customers the churn model trains on and scores."""
    return rfm.where(is_eligible(min_frequency, min_recency))


def scoring_eligibility(rfm: DataFrame) -> DataFrame:
    """Repeat buyers with whether they are scored and why not."""
    elig = is_eligible()
    return (rfm.where(F.col("frequency") > 0)
            .select("customer_id", "frequency", "recency",
                    elig.alias("eligible"),
                    F.when(elig, F.lit("eligible"))
                     .when(F.col("frequency") < MIN_FREQUENCY, F.lit("few_purchases"))
                     .otherwise(F.lit("short_history")).alias("reason")))
