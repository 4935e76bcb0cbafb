"""Properties that hold for any small ledger or sample the strategies build."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.operators import  features, rfm

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ledger_rows = st.lists(
    st.tuples(st.sampled_from(["DE", "MX"]), st.integers(1, 6),
              st.dates(dt.date(2022, 1, 1), dt.date(2024, 6, 30)),
              st.integers(1, 50_000)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1], r[2]))


def to_ledger(spark, rows):
    return spark.createDataFrame(
        [(c, k, d, Decimal(cents) / 100, 1) for c, k, d, cents in rows],
        "country string, customer_id bigint, bill_date date, net_sales_amount decimal(28,2), "
        "net_sales_units bigint")


@SETTINGS
@given(rows=ledger_rows)
def test_months_sum_to_trailing_total_and_rfm_bounds(spark, rows):
    led = to_ledger(spark, rows)
    end = F.lit(max(r[2] for r in rows).isoformat()).cast("date")
    breakup = features.monthly_breakup(led, end).collect()
    trailing = {r["customer_id"]: r["last_12_month_total_sales"] for r in features.trailing_sales(led, end).collect()}
    assert {r["customer_id"] for r in breakup} == set(trailing)
    for r in breakup:
        months = [r[f"last_month_{j}_sales"] for j in range(1, 13)]
        assert sum(m for m in months if m is not None) == r["last_12_month_total_sales"] == trailing[r["customer_id"]]
    for r in rfm.rfm_summary(led, end).collect():
        assert 0 <= r["recency"] <= r["tenure"] and r["frequency"] >= 0


@SETTINGS
@given(rows=ledger_rows, parts=st.integers(1, 7))
def test_features_survive_repartitioning(spark, rows, parts):
    led = to_ledger(spark, rows)
    moved = led.repartition(parts, "bill_date")
    for fn in (features.purchase_cadence, features.average_monthly_sales):
        assert sorted(map(tuple, fn(led).collect())) == sorted(map(tuple, fn(moved).collect()))
