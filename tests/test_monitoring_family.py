"""The one-row monitoring report and the metrics log agree with the component jobs."""

import os

from cadence.plans import monitoring


def test_report_and_metrics_agree_with_components(spark, data_dirs):
    data_dir = os.path.join(data_dirs, "sf0.01")
    report = monitoring.monitoring_report(spark, data_dir).collect()
    assert len(report) == 1
    row = report[0]
    assert len(row) == 21 and row["drift_test"] == "KL(P||Q)"
    kl = {r["feature"]: r["kl_divergence"] for r in monitoring.kl_drift(spark, data_dir).collect()}
    assert all(row[f] == kl[f] for f in monitoring.FEATURES)
    assert row["accuracy"] == monitoring.segment_silhouette(spark, data_dir).first()["accuracy"]
    status = {r["segment"]: r for r in monitoring.segment_status(spark, data_dir).collect()}
    assert row["cluster_digital"] == status["DIGITAL"]["characteristics"]
    assert row["cluster_not_engaged"] == status["NOT_ENGAGED"]["characteristics"]
    meta = monitoring.monitoring_batch_metadata(spark, data_dir).first()
    assert row["month"] == meta["month"] and row["model_version"] == meta["model_version"]
    assert row["model_performance"] == monitoring.model_verdict(spark, data_dir).first()["model_performance"]

    log = monitoring.monitoring_metrics_log(spark, data_dir, run_id="test-run").collect()
    scopes = {(r["scope"], r["metric"]): r for r in log}
    assert {s for s, _ in scopes} == {"drift", "drift_p", "silhouette", "segment", "model"}
    assert all(scopes[("drift", f)]["number"] == kl[f] for f in monitoring.FEATURES)
    assert scopes[("model", "model_performance")]["text"] == row["model_performance"]
    assert all(scopes[("segment", s)]["text"] == status[s]["status"] for s in status)
