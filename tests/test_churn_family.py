"""The churn report and its satellites agree with the component jobs and
with exact counts computed in DuckDB."""

import os

import pytest

from compare import duck
from cadence.operators import bgnbd, rfm
from cadence.plans import churn, churn_sql


@pytest.fixture(scope="module")
def data_dir(data_dirs):
    return os.path.join(data_dirs, "sf0.01")


def test_report_rows_and_columns_agree_with_components(spark, data_dir):
    report = {(r["country"], r["customer_id"]): r for r in churn.churn_report(spark, data_dir).collect()}
    active = {(r["country"], r["customer_id"]) for r in churn.active_scored_customers(spark, data_dir).collect()}
    assert set(report) == active and len(report[next(iter(report))]) == 32
    cadence = {r["customer_id"]: r["avg_purchase_pattern_in_weeks"]
               for r in churn.purchase_cadence(spark, data_dir).collect()}
    versions = {r["country"]: r["model_version"] for r in churn.model_version_labels(spark, data_dir).collect()}
    ids = {(r["country"], r["customer_id"]): ",".join(r["source_customer_ids"])
           for r in churn.customer_source_ids(spark, data_dir).collect()}
    for key, row in report.items():
        assert row["avg_purchase_pattern_in_weeks"] == cadence[key[1]]
        assert row["model_version"] == versions.get(key[0], row["model_version"]) is not None
        assert row["source_customer_ids"] == ids[key]
        assert row["last_seen_since_in_weeks"] <= 52
        assert row["value_priority"] is None and row["priority_bucket"] is None


def test_report_names_a_version_for_countries_without_ledger_rows(spark, tmp_path):
    lines = [("EU", "DE", 1, "a", bill, f"2024-0{1 + bill % 6}-10", "10.00", 1, "2024-01-01 00:00:00") for bill in range(12)]
    lines.append(("EU", "FR", 1, "b", 99, "2024-03-01", "-5.00", -1, "2024-03-01 00:00:00"))  # a credit note only
    schema = ("feed string, country string, customer_id long, source_customer_id string, bill_number long, bill_date string, "
              "net_sales_amount string, net_sales_units long, loaded_at string")
    spark.createDataFrame(lines, schema).selectExpr(
        "feed", "country", "customer_id", "source_customer_id", "bill_number", "date(bill_date) AS bill_date",
        "CAST(net_sales_amount AS decimal(18,2)) AS net_sales_amount", "net_sales_units", "CAST(loaded_at AS timestamp_ntz) AS loaded_at",
    ).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    spark.sql("SELECT 'EU' AS tenant, 'DE FR' AS countries, 1 AS route_order, timestamp_ntz'2024-01-01 00:00:00' AS updated_at") \
        .write.parquet(f"{tmp_path}/tenant_countries.parquet")
    d = churn.churn_data(spark, str(tmp_path))
    scores = bgnbd.score(rfm.rfm_summary(d.ledger, d.obs_end), churn.FIXED_PARAMS, churn.HORIZON_WEEKS)
    versions = {r.country: r.model_version for r in churn.build_report(scores, d).collect()}
    assert versions == {c: f"ML_{c}_v2.0_01JAN2019_10JUN2024_PP_12Weeks" for c in ("DE", "FR")}


def test_top_risk_and_country_summary_agree_with_scores(spark, data_dir):
    scores = churn.score_churn(spark, data_dir).collect()
    ranked = sorted(scores, key=lambda r: (-r["probability_of_churn"], r["customer_id"]))[:20]
    top = sorted(churn.top_churn_risk(spark, data_dir).collect(), key=lambda r: r["rank"])
    assert [r["customer_id"] for r in top] == [r["customer_id"] for r in ranked]
    assert [r["rank"] for r in top] == list(range(1, 21))
    by_country = {r["country"]: r for r in churn.churn_risk_by_country(spark, data_dir).collect()}
    assert sum(r["customers"] for r in by_country.values()) >= len(scores)
    assert all(0.0 <= r["mean_probability_of_churn"] <= 1.0 for r in by_country.values())


def test_backtest_actuals_match_exact_weeks(spark, data_dir):
    got = {r["customer_id"]: r["actual"] for r in churn.churn_holdout_backtest(spark, data_dir).collect()}
    sql = churn_sql.LEDGER_STAGES + """,
    cal AS (SELECT obs_end - INTERVAL 84 DAY AS cal_end FROM obs)
    SELECT customer_id, count(DISTINCT date_trunc('week', bill_date))
    FROM ledger, cal WHERE date_trunc('week', bill_date) > date_trunc('week', cal_end)
    GROUP BY customer_id"""
    exact = dict(duck(data_dir).sql(sql).fetchall())
    assert got
    for customer, actual in got.items():
        assert actual == exact.get(customer, 0)


def test_routing_counts_cover_the_routed_report(spark, data_dir):
    per_tenant = churn.report_rows_per_tenant(spark, data_dir).collect()
    routed = churn.routed_report(spark, data_dir).collect()
    assert sum(r["rows"] for r in per_tenant) == len(routed)
    routing = {r["country"]: r["tenant"] for r in churn.tenant_routing(spark, data_dir).collect()}
    assert all(routing[r["country"]] == r["tenant"] for r in routed)
