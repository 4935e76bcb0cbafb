"""Drift per batch, country and run against the same comparison of only those rows, and the weekly run against its report."""

import os

import pytest
from pyspark.sql import functions as F

from cadence.operators import tenants
from cadence.plans import churn, monitoring
from cadence.sources import tables


@pytest.mark.parametrize("job, column, sides", [
    (monitoring.drift_by_batch, "execution_date", ["engagement_scored"]),
    (monitoring.drift_by_country, "country", ["engagement_train", "engagement_scored"])])
def test_drift_of_a_part_is_that_of_its_rows_alone(spark, data_dirs, tmp_path, job, column, sides):
    data_dir = os.path.join(data_dirs, "odd")
    got = {}
    for r in job(spark, data_dir).collect():
        got.setdefault(r[column], {})[r.feature] = r.kl_divergence
    assert len(got) > 1
    part = max(got)
    for name in ("engagement_train", "engagement_scored"):
        rows = tables.read_table(spark, data_dir, name)
        (rows.where(F.col(column) == part) if name in sides else rows).write.parquet(tables.table_path(str(tmp_path), name))
    want = {r.feature: r.kl_divergence for r in monitoring.kl_drift(spark, str(tmp_path)).collect()}
    assert got[part] == want


def test_runs_drift_by_their_repeat_buyers(spark, data_dirs):
    data_dir = os.path.join(data_dirs, "sf0.001")
    rows = churn.rfm_drift_between_runs(spark, data_dir).collect()
    buyers = [churn.rfm_summary(spark, data_dir, as_of).where("frequency > 0").count() for as_of in (churn.AS_OF_BEFORE, churn.AS_OF)]
    assert {r.feature for r in rows} == {"frequency", "recency", "tenure"}
    assert all([r.n_baseline, r.n_current] == buyers and r.kl_divergence >= 0 for r in rows)
    same = churn.rfm_drift_between_runs(spark, data_dir, churn.AS_OF, churn.AS_OF).collect()
    assert [r.kl_divergence for r in same] == [0.0] * 3


def test_weekly_run_publishes_the_report_once(spark, data_dirs):
    data_dir = os.path.join(data_dirs, "sf0.001")
    owners = {r.country: r.tenant for r in tenants.country_owner(tenants.tenant_tokens(tables.tenant_countries(spark, data_dir))).collect()}
    want = {(owners[r.country], r.country, r.customer_id): r for r in churn.churn_report(spark, data_dir).collect() if r.country in owners}
    refreshed = churn.weekly_churn_refresh(spark, data_dir).collect()
    assert sorted((r.tenant, r.country, r.customer_id) for r in refreshed) == sorted(want)
    for r in refreshed:
        report = want[r.tenant, r.country, r.customer_id]
        assert r.probability_of_churn == pytest.approx(report.probability_of_churn, rel=1e-6)
        assert (r.model_version, r.last_12_month_total_sales) == (report.model_version, report.last_12_month_total_sales)
    restarted = churn.weekly_run_restart(spark, data_dir).collect()
    assert sorted((r.tenant, r.country, r.customer_id) for r in restarted) == sorted(want)
