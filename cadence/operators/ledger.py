"""From raw invoice lines to invoices and the daily ledger.

Partitioning: raw lines are only ever shuffled on full invoice or day keys
(country, customer, bill or date), never on the customer alone. One
distributor can hold a large share of all lines, and keying on the bill or
the day spreads its lines over many tasks, with partial (map-side)
aggregation before every shuffle. The ledger that results has at most one
row per customer, country and day, so it is safe to shuffle by customer
afterwards (see ``by_customer``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import as_date

AMOUNT = "decimal(28,2)"


def closed_months(lines: DataFrame, as_of) -> DataFrame:
    """Lines dated before the first day of ``as_of``'s month (the open month
    and null dates drop out)."""
    return lines.where(in_closed_month(as_of))


def in_closed_month(as_of) -> Column:
    return F.col("bill_date") < F.trunc(as_date(as_of), "month")


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per country, customer and bill: latest line date and summed amount and units.

    Nulls are skipped and an all-null sum is 0. Lines without a customer or
    bill number cannot form an invoice and drop out.
    """
    return (lines
            .where(F.col("customer_id").isNotNull() & F.col("bill_number").isNotNull()
                   & F.col("country").isNotNull())
            .groupBy("country", "customer_id", "bill_number")
            .agg(F.max("bill_date").alias("bill_date"),
                 F.coalesce(F.sum("net_sales_amount"), F.lit(0)).cast(AMOUNT).alias("net_sales_amount"),
                 F.coalesce(F.sum("net_sales_units"), F.lit(0)).cast("long").alias("net_sales_units")))


def positive_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.where(F.col("net_sales_amount") > 0)


def rejected_invoices(invoices: DataFrame) -> DataFrame:
    """Credit notes and cancellations: invoices whose total is zero or negative."""
    return invoices.where(F.col("net_sales_amount") <= 0)


def daily_ledger(invoices: DataFrame) -> DataFrame:
    """Positive invoices summed per country, customer and date."""
    return (positive_invoices(invoices)
            .groupBy("country", "customer_id", "bill_date")
            .agg(F.sum("net_sales_amount").cast(AMOUNT).alias("net_sales_amount"),
                 F.sum("net_sales_units").cast("long").alias("net_sales_units")))


def restated_days(lines: DataFrame, closed_at) -> DataFrame:
    """Ledger days that lines loaded at or after ``closed_at`` changed, with the sums before and after.

    ``lines`` are those that the ledger is made of. Both states of an invoice come
    from one grouping, and then both states of a day, so the ledgers are never
    joined. A late line can also move its invoice to another day or change its sign:
    then one day shrinks or goes, another grows or comes.
    """
    early = F.col("loaded_at") < F.lit(str(closed_at)).cast("timestamp_ntz")
    usable = F.col("customer_id").isNotNull() & F.col("bill_number").isNotNull() & F.col("country").isNotNull()

    def state(name: str, part: Column) -> Column:
        return F.struct(
            F.lit(name).alias("state"), F.max(F.when(part, F.col("bill_date"))).alias("bill_date"),
            F.sum(F.when(part, F.col("net_sales_amount"))).cast(AMOUNT).alias("amount"),
            F.coalesce(F.sum(F.when(part, F.col("net_sales_units"))), F.lit(0)).cast("long").alias("units"))

    invoices = (lines.where(usable).groupBy("country", "customer_id", "bill_number")
                .agg(F.array(state("before", early), state("after", F.lit(True))).alias("states"))
                .select("country", "customer_id", F.inline("states")).where(F.col("amount") > 0))
    sums = [F.sum(F.when(F.col("state") == state, F.col(c))).cast(kind).alias(f"{c}_{state}")
            for state in ("before", "after") for c, kind in (("amount", AMOUNT), ("units", "long"))]
    days = invoices.groupBy("country", "customer_id", "bill_date").agg(*sums)
    same = F.col("amount_before").eqNullSafe(F.col("amount_after")) & F.col("units_before").eqNullSafe(F.col("units_after"))
    return days.where(~same)


def by_customer(ledger: DataFrame) -> DataFrame:
    """Hash-partition the ledger by customer once.

    Every per-customer feature (last seen, gaps, cadence, monthly sales,
    RFM) then runs without a further shuffle. A customer's ledger is bounded
    by the number of days times countries, whatever its line count.
    """
    return ledger.repartition("customer_id")


def observation_end(ledger: DataFrame) -> Column:
    """The latest ledger date, as a scalar subquery usable in any expression."""
    return ledger.select(F.max("bill_date")).scalar()


def customer_source_ids(filtered_lines: DataFrame) -> DataFrame:
    """Sorted distinct source account ids per country and customer.

    Takes tenant-filtered lines of any date or amount. Source ids are first
    made distinct per (country, customer, id) with partial aggregation, so a
    customer with many lines contributes only its few distinct ids to the
    final grouping.
    """
    distinct_ids = (filtered_lines
                    .where(F.col("customer_id").isNotNull())
                    .select("country", "customer_id", "source_customer_id").distinct())
    return (distinct_ids.groupBy("country", "customer_id")
            .agg(F.array_sort(F.collect_list("source_customer_id")).alias("source_customer_ids")))
