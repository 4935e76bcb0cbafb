"""Hand-sized cases for the column functions and operators."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.functions.dates import model_version_label, trailing_window_start
from cadence.functions.engagement import bucket_six, bucket_two, capped_rate, decode_segment, engagement_rate
from cadence.functions.numeric import round_half_even
from cadence.operators import bgnbd, features, ledger, rfm, segments

D = dt.date


def col_values(spark, values, expr, dtype="double"):
    if dtype == "double":
        values = [None if v is None else float(v) for v in values]
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_engagement_rate_cases(spark):
    df = spark.createDataFrame([(0, 3), (4, 1), (2, 3), (None, 1), (5, None), (0, None)],
                               "offered bigint, taken bigint")
    got = [r[0] for r in df.select(engagement_rate(F.col("offered"), F.col("taken"))).collect()]
    assert got == [0.0, 0.25, 1.5, None, None, 0.0]


def test_capped_rate_cases(spark):
    assert col_values(spark, [0, 10, 20, 21, None], capped_rate, "bigint") == [0.0, 0.5, 1.0, 1.0, None]


def test_buckets(spark):
    got = col_values(spark, [0, 0.25, 0.5, 0.75, 0.8, 1, 1.5, None], bucket_six)
    assert got == ["No", "Low", "Medium", "AboveAverage", "High", "100_prcnt", None, None]
    assert col_values(spark, [0, 0.3, 1, 1.2, None], bucket_two) == ["0.0", ">0.0 - 1.0", ">0.0 - 1.0", None, None]


def test_decode_segment(spark):
    got = col_values(spark, [0, 1, 2, 3, 9999, None, 7], decode_segment, "int")
    assert got == ["DIGITAL", "NON_DIGITAL", "PRO_KNOWLEDGE", "SELECTIVELY_ENGAGED", "NOT_ENGAGED",
                   "NOT_ENGAGED", None]


def test_round_half_even_on_binary_value(spark):
    assert col_values(spark, [0.125, 0.545, 0.575], lambda c: round_half_even(c, 2)) == [0.12, 0.55, 0.57]


def test_model_version_label(spark):
    df = spark.createDataFrame([("DE", D(2021, 3, 5))], "country string, d date")
    assert df.select(model_version_label(F.col("country"), F.col("d"))).first()[0] == \
        "ML_DE_v2.0_01JAN2019_5MAR2021_PP_12Weeks"


def test_trailing_window_calendar_months(spark):
    df = spark.createDataFrame([(D(2020, 12, 15),), (D(2020, 2, 29),)], "d date")
    got = [r[0] for r in df.select(trailing_window_start(F.col("d"))).collect()]
    assert got == [D(2019, 12, 31), D(2019, 2, 28)]


LINE = "feed string, country string, customer_id bigint, source_customer_id string, bill_number bigint, " \
       "bill_date date, net_sales_amount decimal(18,2), net_sales_units bigint"


def test_cutoff_and_invoice_totals(spark):
    lines = spark.createDataFrame([
        ("EU", "DE", 1, "S1", 10, D(2021, 1, 4), Decimal("100.00"), 2),
        ("EU", "DE", 1, "S1", 10, D(2021, 1, 6), Decimal("-30.00"), -1),
        ("EU", "DE", 1, "S1", 11, D(2021, 1, 5), Decimal("50.00"), 1),
        ("EU", "DE", 1, "S1", 11, D(2021, 1, 5), Decimal("-50.00"), -1),
        ("EU", "DE", 2, "S2", 12, D(2021, 8, 31), Decimal("5.00"), None),
        ("EU", "DE", 2, "S2", 13, D(2021, 9, 1), Decimal("5.00"), 1),
        ("EU", "DE", 2, "S2", 14, None, Decimal("5.00"), 1),
    ], LINE)
    closed = ledger.closed_months(lines, "2021-09-15")
    assert closed.count() == 5
    inv = {r["bill_number"]: r for r in ledger.invoice_totals(closed).collect()}
    assert inv[10]["net_sales_amount"] == Decimal("70.00") and inv[10]["bill_date"] == D(2021, 1, 6)
    assert inv[11]["net_sales_amount"] == Decimal("0.00")
    assert inv[12]["net_sales_units"] == 0
    day = ledger.daily_ledger(ledger.invoice_totals(closed)).collect()
    assert sorted((r["customer_id"], r["bill_date"]) for r in day) == [(1, D(2021, 1, 6)), (2, D(2021, 8, 31))]


def ledger_frame(spark, rows):
    return spark.createDataFrame(
        [(c, cust, d, Decimal(a), 1) for c, cust, d, a in rows],
        "country string, customer_id bigint, bill_date date, net_sales_amount decimal(28,2), "
        "net_sales_units bigint")


def test_rfm_example(spark):
    led = ledger_frame(spark, [("DE", 1, D(2024, 1, 1), "10"), ("DE", 1, D(2024, 1, 7), "20"),
                               ("DE", 1, D(2024, 1, 8), "30"), ("DE", 1, D(2024, 1, 29), "50")])
    row = rfm.rfm_summary(led, F.lit("2024-02-14").cast("date")).first()
    assert (row["frequency"], row["recency"], row["tenure"]) == (2, 4, 6)
    assert row["monetary_value"] == Decimal("40.000000")


def test_cadence_example(spark):
    led = ledger_frame(spark, [("DE", 1, D(2024, 1, 1), "10"), ("DE", 1, D(2024, 1, 7), "20"),
                               ("DE", 1, D(2024, 1, 8), "30"), ("DE", 1, D(2024, 1, 29), "50"),
                               ("DE", 2, D(2024, 1, 3), "5"), ("DE", 3, D(2024, 1, 3), "5"),
                               ("MX", 3, D(2024, 1, 3), "5")])
    gaps = {(r["customer_id"], r["country"], r["bill_date"]): r["gap_weeks"]
            for r in features.purchase_gaps(led).collect()}
    assert [gaps[(1, "DE", d)] for d in (D(2024, 1, 7), D(2024, 1, 8), D(2024, 1, 29))] == [0.857, 0.143, 3.0]
    assert gaps[(3, "MX", D(2024, 1, 3))] == 0.0
    cad = {r["customer_id"]: r["avg_purchase_pattern_in_weeks"] for r in features.purchase_cadence(led).collect()}
    assert cad == {1: 1.33, 2: None, 3: 0.0}


def test_monthly_breakup_and_average(spark):
    led = ledger_frame(spark, [("DE", 1, D(2019, 1, 10), "10"), ("DE", 1, D(2021, 7, 3), "20"),
                               ("DE", 1, D(2021, 8, 9), "30"), ("DE", 2, D(2021, 2, 1), "7"),
                               ("DE", 2, D(2020, 12, 5), "3")])
    avg = {r["customer_id"]: r for r in features.average_monthly_sales(led).collect()}
    assert avg[1]["no_of_months"] == 3 and avg[1]["avg_monthly_sale"] == 20.0
    feb_end = F.lit("2021-02-28").cast("date")
    rows = {r["customer_id"]: r for r in features.monthly_breakup(led, feb_end).collect()}
    assert rows[2]["last_month_1_sales"] == Decimal("7.00")
    assert rows[2]["last_month_2_sales"] is None
    assert rows[2]["last_month_3_sales"] == Decimal("3.00")
    assert rows[2]["last_12_month_total_sales"] == Decimal("10.00")


def test_eligibility_reasons(spark):
    df = spark.createDataFrame([(1, 2, 20), (2, 3, 11), (3, 3, 12), (4, 0, 0)],
                               "customer_id bigint, frequency bigint, recency bigint")
    got = {r["customer_id"]: r["reason"] for r in rfm.scoring_eligibility(df).collect()}
    assert got == {1: "few_purchases", 2: "short_history", 3: "eligible"}


def test_bgnbd_point_values(spark):
    p = bgnbd.BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
    df = spark.createDataFrame([(2.0, 30.43, 38.86)], "x double, tx double, T double")
    alive = df.select(bgnbd.p_alive(F.col("x"), F.col("tx"), F.col("T"), p)).first()[0]
    expected = df.select(bgnbd.expected_purchases(F.col("x"), F.col("tx"), F.col("T"), 39, p)).first()[0]
    assert abs(alive - 0.726579) < 1e-6
    assert abs(expected - 1.226028) < 1e-6


def test_bgnbd_a_equal_one_limit_is_continuous(spark):
    df = spark.createDataFrame([(3.0, 20.0, 30.0)], "x double, tx double, T double")
    vals = []
    for a in (1.0, 1.0 + 1e-4):
        p = bgnbd.BgNbdParams(r=0.5, alpha=3.0, a=a, b=2.0)
        vals.append(df.select(bgnbd.expected_purchases(F.col("x"), F.col("tx"), F.col("T"), 12, p)).first()[0])
    assert abs(vals[0] - vals[1]) < 1e-3


def numpy_objective(theta, x, tx, T, penalizer=0.01):
    """Objective written independently with log-gamma functions."""
    r, al, a, b = np.exp(theta)
    total = 0.0
    for xi, ti, Ti in zip(x, tx, T):
        a1 = math.lgamma(r + xi) - math.lgamma(r) + r * math.log(al)
        a2 = math.lgamma(a + b) + math.lgamma(b + xi) - math.lgamma(b) - math.lgamma(a + b + xi)
        a3 = -(r + xi) * math.log(al + Ti)
        if xi > 0:
            a4 = math.log(a) - math.log(b + xi - 1) - (r + xi) * math.log(al + ti)
            total += a1 + a2 + np.logaddexp(a3, a4)
        else:
            total += a1 + a2 + a3
    return -total / len(x) + penalizer * float(np.sum(np.exp(theta) ** 2))


def test_bgnbd_fit_reaches_the_optimum(spark):
    rng = np.random.default_rng(7)
    rows = []
    for cid in range(300):
        T = int(rng.integers(20, 120))
        x = int(rng.integers(0, 15))
        tx = int(rng.integers(0, T)) if x else 0
        rows.append((cid, x, tx, T))
    df = spark.createDataFrame(rows, "customer_id bigint, frequency bigint, recency bigint, tenure bigint")
    p = bgnbd.fit_bgnbd(df)
    x, tx, T = (np.array([r[i] for r in rows], dtype=float) for i in (1, 2, 3))
    tmax = T.max()
    theta = np.log([p.r, p.alpha / tmax, p.a, p.b])
    best = numpy_objective(theta, x, tx / tmax, T / tmax)
    assert abs(best - p.loss) < 1e-9
    for i in range(4):
        for step in (-1e-3, 1e-3):
            moved = theta.copy()
            moved[i] += step
            assert numpy_objective(moved, x, tx / tmax, T / tmax) > best


def test_bgnbd_fit_rejects_empty_input(spark):
    empty = spark.createDataFrame([], "customer_id bigint, frequency bigint, recency bigint, tenure bigint")
    with pytest.raises(ValueError):
        bgnbd.fit_bgnbd(empty)


def long_frame(spark, baseline, current):
    rows = [("f", "baseline", float(v)) for v in baseline] + [("f", "current", float(v)) for v in current]
    return spark.createDataFrame(rows, "feature string, side string, value double").withColumn("w", F.lit(1).cast("long"))


def test_silhouette_example(spark):
    df = spark.createDataFrame([(0.0, "a"), (1.0, "a"), (4.0, "b"), (5.0, "b")], "p double, segment string")
    assert segments.silhouette(df, ["p"]).first()["accuracy"] == 0.746
    single = spark.createDataFrame([(0.0, "a"), (1.0, "a")], "p double, segment string")
    assert segments.silhouette(single, ["p"]).first()["accuracy"] is None


def profile_frame(spark, rows):
    return spark.createDataFrame(rows, "segment string, size bigint, min_email_sent bigint, email_pct double, "
                                       "email_full_pct double, learn_pct double, remote_pct double, f2f_pct double")


def test_segment_rules(spark):
    aligned = profile_frame(spark, [("PRO_KNOWLEDGE", 10, 1, 0.0, 0.0, 90.0, 0.0, 0.0)])
    status = {r["segment"]: r for r in segments.segment_status(aligned).collect()}
    assert status["PRO_KNOWLEDGE"]["status"] == "aligned with train results"
    assert status["PRO_KNOWLEDGE"]["characteristics"] == "ClusterSize=10,\nLEARNING_ENG=90.0%"
    assert status["DIGITAL"]["status"] == "not formed" and status["DIGITAL"]["characteristics"] is None
    dropped = profile_frame(spark, [("PRO_KNOWLEDGE", 10, 1, 0.0, 0.0, 80.0, 0.0, 0.0)])
    verdict = segments.model_verdict(segments.segment_status(dropped)).first()
    assert verdict["model_performance"] == "Dropped" and verdict["misclassified"] == 1
    assert segments.model_verdict(segments.segment_status(aligned)).first()["model_performance"] == "Stable"


def direct_expected(x, tx, T, t, r, al, a, b, terms=20000):
    """The expected-purchase formula with the textbook 2F1 series (no transformation)."""
    z = t / (al + T + t)
    A, B, C = r + x, b + x, a + b + x - 1
    term, total = 1.0, 1.0
    for j in range(terms):
        term *= (A + j) * (B + j) / ((C + j) * (j + 1)) * z
        total += term
        if term < 1e-18 * total:
            break
    alive = 1.0 / (1.0 + (a / (b + x - 1)) * ((al + T) / (al + tx)) ** (r + x)) if x > 0 else 1.0
    return (a + b + x - 1) / (a - 1) * (1 - ((al + T) / (al + T + t)) ** (r + x) * total) * alive


def test_expected_purchases_match_direct_series(spark, data_dirs):
    import os

    from cadence.plans import churn

    data_dir = os.path.join(data_dirs, "sf0.01")
    got = {r["customer_id"]: r["expected_purchases"]
           for r in churn.expected_purchases_fixed(spark, data_dir).collect()}
    elig = rfm.eligible(churn.rfm_summary(spark, data_dir)).collect()
    p = churn.FIXED_PARAMS
    assert len(got) == len(elig) > 0
    for row in elig:
        want = direct_expected(row["frequency"], row["recency"], row["tenure"], 12, p.r, p.alpha, p.a, p.b)
        assert abs(got[row["customer_id"]] - want) <= 1e-7 * max(1.0, abs(want))
