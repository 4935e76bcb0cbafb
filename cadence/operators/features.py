"""Per-customer purchase features over the daily ledger, countries pooled.

All functions expect the ledger partitioned by ``customer_id``
(``ledger.by_customer``) so that their aggregations and windows reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.dates import month_offset, trailing_window_start, weeks_between
from cadence.functions.numeric import half_even_quotient, safe_ratio

AMOUNT = "decimal(28,2)"


def last_seen(ledger: DataFrame, obs_end: Column) -> DataFrame:
    """Last purchase date and unrounded weeks from it to the observation end."""
    return (ledger.groupBy("customer_id")
            .agg(F.max("bill_date").alias("last_purchase_date"))
            .withColumn("last_seen_since_in_weeks", weeks_between(obs_end, F.col("last_purchase_date"))))


def purchase_gaps(ledger: DataFrame) -> DataFrame:
    """Previous purchase date and the gap to it, per ledger row.

    Rows of a customer are ordered by date, then country, so same-day rows
    in two countries give a gap of 0. ``gap_thousandths`` is the gap in
    weeks times 1000, rounded half-even, kept as an integer for exact sums.
    """
    w = Window.partitionBy("customer_id").orderBy("bill_date", "country")
    prev = F.lag("bill_date").over(w)
    gaps = (ledger
            .withColumn("previous_bill_date", prev)
            .withColumn("gap_days", F.datediff("bill_date", "previous_bill_date")))
    thousandths = half_even_quotient(F.col("gap_days").cast("long") * F.lit(1000), F.lit(7))
    return (gaps.withColumn("gap_thousandths", thousandths)
            .withColumn("gap_weeks", F.col("gap_thousandths").cast("double") / F.lit(1000.0)))


def purchase_cadence(ledger: DataFrame) -> DataFrame:
    """Mean gap between consecutive purchases, in weeks, to 2 places.

    Each gap is rounded to 3 places first; the mean of those values is
    rounded half-even exactly (on integer thousandths), so the result does
    not depend on the order of summation. Null for a single purchase.
    """
    g = purchase_gaps(ledger)
    per = (g.groupBy("customer_id")
           .agg(F.sum("gap_thousandths").alias("s"), F.count("gap_thousandths").alias("n")))
    hundredths = half_even_quotient(F.col("s"), F.col("n") * F.lit(10))
    return per.select(
        "customer_id",
        F.when(F.col("n") > 0, hundredths.cast("double") / F.lit(100.0))
         .alias("avg_purchase_pattern_in_weeks"))


def average_monthly_sales(ledger: DataFrame) -> DataFrame:
    """Active months, total amount and units, and amount per active month."""
    return (ledger.groupBy("customer_id")
            .agg(F.count_distinct(F.trunc("bill_date", "month")).alias("no_of_months"),
                 F.sum("net_sales_amount").cast(AMOUNT).alias("total_amount"),
                 F.sum("net_sales_units").cast("long").alias("total_units"))
            .withColumn("avg_monthly_sale",
                        F.col("total_amount").cast("double") / F.col("no_of_months")))


def trailing_window(ledger: DataFrame, obs_end: Column, months: int = 12) -> DataFrame:
    """Ledger rows in the observation end's month and the ``months - 1`` before."""
    return ledger.where((F.col("bill_date") > trailing_window_start(obs_end, months))
                        & (F.col("bill_date") <= obs_end))


def trailing_sales(ledger: DataFrame, obs_end: Column, months: int = 12) -> DataFrame:
    return (trailing_window(ledger, obs_end, months).groupBy("customer_id")
            .agg(F.sum("net_sales_amount").cast(AMOUNT).alias("last_12_month_total_sales")))


def monthly_breakup(ledger: DataFrame, obs_end: Column, months: int = 12) -> DataFrame:
    """One sales column per calendar month; month 1 is the observation month.

    An idle month is null, not 0. A single aggregation with one conditional
    sum per month replaces a pivot, so the column set is fixed.
    """
    offset = month_offset(F.col("bill_date"), obs_end)
    recent = ledger.withColumn("m", offset).where((F.col("m") >= 1) & (F.col("m") <= months))
    aggs = [F.sum(F.when(F.col("m") == j, F.col("net_sales_amount"))).cast(AMOUNT)
            .alias(f"last_month_{j}_sales") for j in range(months, 0, -1)]
    aggs.append(F.sum("net_sales_amount").cast(AMOUNT).alias("last_12_month_total_sales"))
    return recent.groupBy("customer_id").agg(*aggs)


def multi_country_customers(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("country")).alias("countries"),
                 F.count(F.lit(1)).alias("ledger_rows"),
                 F.sum("net_sales_amount").cast(AMOUNT).alias("amount"))
            .where(F.size("countries") >= 2))


def active(df: DataFrame, max_weeks: float = 52) -> DataFrame:
    """Rows seen within ``max_weeks`` weeks (364 days kept, 365 dropped)."""
    return df.where(F.col("last_seen_since_in_weeks") <= max_weeks)


def overdue_customers(ledger: DataFrame, obs_end: Column, max_weeks: float = 52) -> DataFrame:
    """Active customers whose weeks since last purchase exceed their mean gap."""
    seen = last_seen(ledger, obs_end)
    cadence = purchase_cadence(ledger)
    return (seen.join(cadence, "customer_id")
            .withColumn("ratio", safe_ratio(F.col("last_seen_since_in_weeks"),
                                            F.col("avg_purchase_pattern_in_weeks")))
            .where((F.col("last_seen_since_in_weeks") <= max_weeks) & (F.col("ratio") > 1))
            .select("customer_id", "last_purchase_date", "last_seen_since_in_weeks",
                    "avg_purchase_pattern_in_weeks", "ratio"))


def retention_cohorts(ledger: DataFrame, obs_end: Column) -> DataFrame:
    """For each month in which customers bought first, who still bought in each month up to the observation end, and how much.

    The customers' months are summed within the ledger's partitions; what is left,
    one row per cohort and month, is set against the full calendar, so that months
    without buyers are there too.
    """
    month = F.trunc("bill_date", "month")
    months = ledger.groupBy("customer_id", month.alias("month")).agg(F.sum("net_sales_amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    bought = (months.withColumn("cohort_month", first).groupBy("cohort_month", since)
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("amount").alias("amount")))
    last = F.months_between(F.trunc(obs_end, "month"), "cohort_month").cast("int")
    calendar = bought.where("months_since = 0").select("cohort_month", F.col("customers").alias("cohort_size"),
                                                       F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
    customers = F.coalesce("customers", F.lit(0)).cast("long")
    return calendar.join(bought, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention"),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"))
