"""Approximate jobs against exact brute-force answers within their stated tolerances."""

import math
import os

from compare import duck
from cadence.plans import churn, churn_sql, monitoring


def test_approx_active_customers_within_five_percent(spark, data_dirs):
    data_dir = os.path.join(data_dirs, "sf0.01")
    got = {(r["country"], r["month"]): r["approx_customers"]
           for r in churn.approx_active_customers(spark, data_dir).collect()}
    exact = dict(((c, m), n) for c, m, n in duck(data_dir).sql(
        churn_sql.LEDGER_STAGES + "SELECT country, CAST(date_trunc('month', bill_date) AS DATE), "
        "count(DISTINCT customer_id) FROM ledger GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, data_dirs):
    data_dir = os.path.join(data_dirs, "sf0.01")
    rows = churn.approx_invoice_amount_quantiles(spark, data_dir).collect()
    amounts = {}
    for country, amount in duck(data_dir).sql(
            churn_sql.LEDGER_STAGES + "SELECT country, net_sales_amount FROM invoices WHERE net_sales_amount > 0"
    ).fetchall():
        amounts.setdefault(country, []).append(amount)
    assert {r["country"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["country"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < r[col]) + 1
            hi = sum(1 for v in values if v <= r[col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_ks_within_tolerance(spark, data_dirs):
    data_dir = os.path.join(data_dirs, "sf0.01")
    exact = {r["feature"]: r["d"] for r in monitoring.ks_drift(spark, data_dir).collect()}
    for r in monitoring.approx_ks_drift(spark, data_dir).collect():
        assert abs(r["d_approx"] - exact[r["feature"]]) <= 0.01


def test_pca_projection_matches_numpy(spark, data_dirs):
    import numpy as np

    from cadence.functions.engagement import INDICATOR_NAMES

    data_dir = os.path.join(data_dirs, "sf0.01")
    ind = monitoring.segment_indicators(spark, data_dir).collect()
    X = np.array([[r[c] for c in INDICATOR_NAMES] for r in ind])
    centred = X - X.mean(axis=0)
    vals, vecs = np.linalg.eigh(centred.T @ centred / len(X))
    top = vecs[:, np.argsort(-vals, kind="stable")[:2]]
    proj = centred @ top
    got = monitoring.pca_projection(spark, data_dir).collect()
    assert len(got) == len(ind)
    # Compare per row the squared norm of the two components (sign-free).
    want = sorted(np.round((proj ** 2).sum(axis=1), 9))
    have = sorted(round(r["pc1"] ** 2 + r["pc2"] ** 2, 9) for r in got)
    assert np.allclose(want, have, atol=1e-8)
