"""Repair of invoice lines from the other lines of the same bill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Columns that can be repaired, in the order in which ``repaired`` names them.
REPAIRABLE = ["country", "customer_id", "bill_date"]


def clean_country(country: Column) -> Column:
    """Without spaces around it and with a-z as capitals; null if nothing is left."""
    return F.nullif(F.translate(F.trim(country), _LOWER, _UPPER), F.lit(""))


def _agreed(name: str) -> Column:
    """The value of all rows that have one, if they have the same; else null."""
    return F.when(F.min(name) == F.max(name), F.min(name)).alias(f"bill_{name}")


def repair_lines(lines: DataFrame, as_of) -> DataFrame:
    """Every row of ``lines`` with gaps filled from its bill, and the names of the changed columns in ``repaired``.

    A missing country or customer becomes the one that all other lines of the
    bill agree on. A missing bill date, or one after ``as_of``, becomes the
    bill's latest date up to ``as_of``. What the bill can't tell stays as it is.
    Lines without a bill number have no bill to ask. Only lines with a gap take
    part in the join, so complete lines aren't shuffled.
    """
    day = F.lit(as_of).cast("date")
    cleaned = lines.withColumns({"delivered_country": F.col("country"), "country": clean_country(F.col("country"))})
    date_fits = F.coalesce(F.col("bill_date") <= day, F.lit(False))
    has_gap = F.col("country").isNull() | F.col("customer_id").isNull() | ~date_fits
    bills = cleaned.groupBy("bill_number").agg(
        _agreed("country"), _agreed("customer_id"), F.max(F.when(date_fits, F.col("bill_date"))).alias("bill_bill_date"))
    known = F.coalesce(*[F.col(f"bill_{name}").cast("string") for name in REPAIRABLE]).isNotNull()
    filled = cleaned.where(has_gap).join(bills.where(known), "bill_number", "left").withColumns({
        "new_country": F.coalesce("country", "bill_country"),
        "new_customer_id": F.coalesce("customer_id", "bill_customer_id"),
        "new_bill_date": F.when(date_fits, F.col("bill_date")).otherwise(F.coalesce("bill_bill_date", "bill_date"))})
    complete = cleaned.where(~has_gap).withColumns({f"new_{name}": F.col(name) for name in REPAIRABLE})
    before = {name: F.col("delivered_country" if name == "country" else name) for name in REPAIRABLE}
    changed = F.concat_ws(",", *[F.when(~before[name].eqNullSafe(F.col(f"new_{name}")), F.lit(name)) for name in REPAIRABLE])
    columns = [F.col(f"new_{name}").alias(name) if name in REPAIRABLE else F.col(name) for name in lines.columns]
    return complete.select(*columns, changed.alias("repaired")).unionByName(filled.select(*columns, changed.alias("repaired")))
