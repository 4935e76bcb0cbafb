"""Priorities by thirds, medians and the changes of churn scores, against plain loops and their laws."""

import os
import statistics
from collections import defaultdict

import pytest
from cadence.plans import churn


def plain_priority(value, others):
    higher = sum(o is not None and value is not None and o > value for o in others)
    return "LOW" if value is None else "HIGH" if 3 * higher < len(others) else "MEDIUM" if 3 * higher < 2 * len(others) else "LOW"


def grouped(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return groups


ROWS = ([("FR", v) for v in (9.0, 9.0, 5.0, 1.0)] + [("DE", float(i * 7919 % 1000)) for i in range(3000)] + [("IT", 4.0)] * 50
        + [("ES", None), ("ES", 2.0), ("ES", 1.0), (None, 3.0), (None, 1.0), ("PT", None)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_priorities_follow_the_active_customers(spark, data_dirs, folder):
    data_dir = os.path.join(data_dirs, folder)
    got = churn.customer_priorities(spark, data_dir).collect()
    active = churn.active_scored_customers(spark, data_dir).collect()
    assert sorted((r.country, r.customer_id) for r in got) == sorted((r.country, r.customer_id) for r in active)
    sales = grouped((r.country, r.avg_monthly_sale) for r in got)
    risks = grouped((r.country, r.probability_of_churn) for r in got)
    for r in got:
        assert r.value_priority == plain_priority(r.avg_monthly_sale, sales[r.country])
        assert r.risk_priority == plain_priority(r.probability_of_churn, risks[r.country])
        assert r.priority_bucket == f"{r.value_priority}_{r.risk_priority}"


def test_score_changes_join_both_runs(spark, data_dirs):
    data_dir = os.path.join(data_dirs, "sf0.001")
    got = {r.customer_id: r for r in churn.churn_score_changes(spark, data_dir).collect()}
    for as_of, name in ((churn.AS_OF_BEFORE, "probability_before"), (churn.AS_OF, "probability_now")):
        want = {r.customer_id: r.probability_of_churn for r in churn.score_churn(spark, data_dir, as_of).collect()}
        assert {c: r[name] for c, r in got.items() if r[name] is not None} == pytest.approx(want, rel=1e-6)
    assert all((r.probability_without_refit is None) == (r.probability_now is None) for r in got.values())
    same = churn.churn_score_changes(spark, data_dir, churn.AS_OF, churn.AS_OF).collect()
    assert same and all(r.probability_before == pytest.approx(r.probability_now) == pytest.approx(r.probability_without_refit) for r in same)
