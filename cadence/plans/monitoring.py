"""Weekly monitoring of the engagement segmentation model.

Baseline: the model's training output (``engagement_train``, which already
holds the four rates). Current: the scored batch (``engagement_scored``),
whose rates are derived here. Three branches, each reduced to a small table
after its first aggregation: feature drift (KL and KS per feature),
segment quality (silhouette of the bucket indicators) and business rules
per segment, which alone decide the Stable/Dropped verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.dates import as_timestamp, period_label
from cadence.functions.engagement import INDICATOR_NAMES, with_buckets, with_engagement_rates
from cadence.operators import clusters, drift, segments
from cadence.operators.common import broadcast_if_small
from cadence.session import metrics_table, run_dir
from cadence.sources import sinks, tables
from cadence.sources.tables import ENGAGEMENT_COUNTS

RUN_TS = "2024-07-22 06:00:00"
ALPHA = 0.05

# The ten drift features, in report order.
FEATURES = ["remote_calls", "face_to_face_app", "email_sent", "webinar_invited", "module_started",
            "meeting_invited", "email_engagement", "learning_engagement", "event_engagement",
            "meeting_engagement"]


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.engagement_train(spark, data_dir)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with the four engagement rates."""
    return with_engagement_rates(tables.engagement_scored(spark, data_dir))


def drift_long(spark: SparkSession, data_dir: str, by: list[str] | None = None) -> DataFrame:
    return (drift.long_values(baseline(spark, data_dir), FEATURES, drift.BASELINE, by)
            .unionByName(drift.long_values(current(spark, data_dir), FEATURES, drift.CURRENT, by)))


def drift_counts(spark: SparkSession, data_dir: str, by: list[str] | None = None) -> DataFrame:
    """The long table collapsed to distinct values with their counts.

    KL, KS and the histograms only need how often each value occurs, so this
    table is bounded by the distinct values per feature, not by the rows.
    """
    return drift.compress(drift_long(spark, data_dir, by), by)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.prepared(tables.engagement_scored(spark, data_dir))


# ---------------------------------------------------------------- rates and segments

def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(
        "contact_id", "execution_date", "email_engagement", "meeting_engagement",
        "event_engagement", "learning_engagement")


def engagement_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir).select(
        "contact_id", "execution_date", "email_bucket", "learning_bucket", "meeting_bucket", "event_bucket")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_counts(_prepared(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_profile(_prepared(spark, data_dir))


def segment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_status(segment_profile(spark, data_dir))


def model_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.model_verdict(segment_status(spark, data_dir))


def segment_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_indicators(_prepared(spark, data_dir))


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.missing_indicators(_prepared(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.silhouette(segment_indicators(spark, data_dir), INDICATOR_NAMES)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = segment_indicators(spark, data_dir)
    return segments.pca_project(ind, INDICATOR_NAMES).select("contact_id", "segment", "pc1", "pc2")


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per (training segment, current segment) pair."""
    base = segments.with_segment(baseline(spark, data_dir)).select(
        "contact_id", F.col("segment").alias("baseline_segment"))
    cur = segments.with_segment(tables.engagement_scored(spark, data_dir).distinct()).select(
        "contact_id", F.col("segment").alias("current_segment"))
    return (base.join(cur, "contact_id").groupBy("baseline_segment", "current_segment")
            .agg(F.count(F.lit(1)).alias("contacts")))


def segment_model_retrain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train four new segments on the scored batch, save the model and return each row's new and present segment."""
    rows = segments.engaged_rows(_prepared(spark, data_dir)).select("contact_id", "segment", *INDICATOR_NAMES)
    model = clusters.train_clusters(rows, INDICATOR_NAMES)
    model.write().save(f"{out_dir or run_dir(spark, 'segment_model_retrain')}/model")
    return clusters.assign_clusters(model, rows).select("contact_id", "segment", "cluster")


def segment_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every engaged contact's segment beside the one that the training output gives to contacts like it."""
    trained = segments.with_segment(with_buckets(baseline(spark, data_dir)))
    return segments.label_check(trained, _prepared(spark, data_dir))


def monitoring_batch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest execution date, its greatest model version, period label, row counts."""
    scored = tables.engagement_scored(spark, data_dir)
    latest = scored.select(F.max("execution_date")).scalar()
    meta = scored.agg(
        F.max(F.struct("execution_date", "model_version")).alias("m"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("execution_date") < latest).alias("stale_rows"))
    return meta.select(F.col("m.execution_date").alias("execution_date"),
                       F.col("m.model_version").alias("model_version"),
                       period_label(F.col("m.execution_date")).alias("month"),
                       "rows", "stale_rows")


def engagement_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per table and check, before the drift and segment steps."""
    def checks(df: DataFrame, name: str) -> DataFrame:
        counts = [F.col(c) for c in ENGAGEMENT_COUNTS]
        any_null = F.lit(False)
        any_neg = F.lit(False)
        for c in counts:
            any_null = any_null | c.isNull()
            any_neg = any_neg | F.coalesce(c < 0, F.lit(False))
        exceeds = F.lit(False)
        for taken, offered in [("email_opened", "email_sent"), ("meeting_attended", "meeting_invited"),
                               ("webinar_attended", "webinar_invited")]:
            exceeds = exceeds | F.coalesce(F.col(taken) > F.col(offered), F.lit(False))
        unknown = F.col("labels").isNotNull() & ~F.col("labels").isin(0, 1, 2, 3, 9999)
        agg = df.agg(F.count_if(any_null).alias("null_counts"), F.count_if(any_neg).alias("negative_counts"),
                     F.count_if(exceeds).alias("taken_exceeds_offered"),
                     F.count_if(unknown).alias("unknown_label"), F.count(F.lit(1)).alias("n"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("d"))
        wide = agg.withColumn("d", distinct.scalar())
        wide = wide.withColumn("repeated_rows", F.col("n") - F.col("d"))
        names = ["null_counts", "negative_counts", "taken_exceeds_offered", "unknown_label", "repeated_rows"]
        return (wide.select(*[F.col(c).cast("long").alias(c) for c in names])
                .unpivot([], names, "check", "rows")
                .select(F.lit(name).alias("table_name"), "check", "rows"))

    return (checks(baseline(spark, data_dir), "engagement_train")
            .unionByName(checks(tables.engagement_scored(spark, data_dir), "engagement_scored")))


# ---------------------------------------------------------------- drift

def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.histograms(drift_counts(spark, data_dir)).select(
        "feature", "bin", "lower", "upper", "baseline_count", "current_count")


def kl_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    kl = drift.kl_divergence(drift_counts(spark, data_dir))
    return drift.complete(kl, None, FEATURES).select("feature", "kl_divergence")


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    ks = drift.ks_test(drift_counts(spark, data_dir))
    full = drift.complete(ks, None, FEATURES)
    return full.select("feature", "d", "ks_p_value",
                       F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
                       F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"))


def _drift_table(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    long = drift.stored_counts(drift_long(spark, data_dir))
    flags = drift.drift_flags(drift.kl_divergence(long), drift.ks_test(long), alpha=alpha)
    return (drift.complete(flags, None, FEATURES)
            .withColumn("drift", F.coalesce("drift", F.lit("NOT_DETECTED")))
            .select("feature", "kl_divergence", "ks_p_value", "drift"))


def drift_report(spark: SparkSession, data_dir: str, alpha: float = ALPHA,
                 metrics_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """KL, KS p-value and drift flag per feature; logs one metrics row per feature."""
    run_id = run_id or sinks.new_run_id()
    table = sinks.write_table(_drift_table(spark, data_dir, alpha), f"{run_dir(spark, 'drift_report', run_id)}/drift")
    sinks.write_metrics(sinks.as_metrics(table, run_id, "drift", "feature", "kl_divergence", "drift"),
                        metrics_dir or metrics_table(spark, "monitoring"))
    return table


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    res = drift.approx_ks(drift_long(spark, data_dir))
    return drift.complete(res, None, FEATURES).select(
        "feature", "d_approx", F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.density_curves(drift_long(spark, data_dir)).select(
        "feature", "side", "point", "x", "density")


def drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """KL per feature for every scored batch against the whole baseline.

    The baseline is compressed to (feature, value, weight) once and paired
    with each batch date (a short list) by exploding that list, not by a join.
    """
    scored = current(spark, data_dir)
    batches = scored.select(F.collect_set("execution_date")).scalar()
    base = drift.compress(drift.long_values(baseline(spark, data_dir), FEATURES, drift.BASELINE))
    base = base.withColumn("execution_date", F.explode(batches))
    cur = drift.long_values(scored, FEATURES, drift.CURRENT, ["execution_date"])
    long = base.select("execution_date", "feature", "side", "value", "w").unionByName(cur)
    kl = drift.kl_divergence(long, ["execution_date"])
    keys = scored.select("execution_date").distinct()
    return (drift.complete(kl, keys, FEATURES, ["execution_date"])
            .select("execution_date", "feature", "kl_divergence",
                    F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current")))


def drift_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """KL per feature within each country present on both sides."""
    b = baseline(spark, data_dir)
    c = current(spark, data_dir)
    both = b.select("country").distinct().join(c.select("country").distinct(), "country")
    keep = broadcast_if_small(both)
    long = (drift.long_values(b.join(keep, "country", "left_semi"), FEATURES, drift.BASELINE, ["country"])
            .unionByName(drift.long_values(c.join(keep, "country", "left_semi"), FEATURES,
                                           drift.CURRENT, ["country"])))
    kl = drift.kl_divergence(drift.compress(long, ["country"]), ["country"])
    return (drift.complete(kl, both, FEATURES, ["country"])
            .select("country", "feature", "kl_divergence",
                    F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
                    F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current")))


# ---------------------------------------------------------------- report and metrics

def run_parts(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """Compute the run's small result tables once and store them below ``out``.

    The report, the metrics log and the CSV all read these stored tables, so
    no branch is computed twice.
    """
    # Input checks first: the counts are stored before any drift or segment step runs.
    sinks.write_table(engagement_input_validation(spark, data_dir), f"{out}/input_checks")
    return {
        "drift": sinks.write_table(_drift_table(spark, data_dir), f"{out}/drift"),
        "status": sinks.write_table(segment_status(spark, data_dir), f"{out}/segment_status"),
        "silhouette": sinks.write_table(segment_silhouette(spark, data_dir), f"{out}/silhouette"),
        "meta": sinks.write_table(monitoring_batch_metadata(spark, data_dir), f"{out}/batch"),
    }


def metrics_from(parts: dict[str, DataFrame], run_id: str) -> DataFrame:
    drift_t, status, sil = parts["drift"], parts["status"], parts["silhouette"]
    verdict = segments.model_verdict(status)
    return (sinks.as_metrics(drift_t, run_id, "drift", "feature", "kl_divergence", "drift")
            .unionByName(sinks.as_metrics(drift_t, run_id, "drift_p", "feature", "ks_p_value"))
            .unionByName(sinks.as_metrics(sil.withColumn("metric", F.lit("accuracy")), run_id,
                                          "silhouette", "metric", "accuracy"))
            .unionByName(sinks.as_metrics(status, run_id, "segment", "segment", text="status"))
            .unionByName(sinks.as_metrics(verdict.withColumn("metric", F.lit("model_performance")),
                                          run_id, "model", "metric", text="model_performance")))


def monitoring_metrics_log(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           metrics_dir: str | None = None) -> DataFrame:
    """Append this run's metrics to the metrics table and return them."""
    run_id = run_id or sinks.new_run_id()
    out = run_dir(spark, "monitoring_metrics", run_id)
    metrics = metrics_dir or metrics_table(spark, "monitoring")
    sinks.write_metrics(metrics_from(run_parts(spark, data_dir, out), run_id), metrics)
    return spark.read.parquet(metrics).where(F.col("run_id") == run_id)


def report_from(parts: dict[str, DataFrame], run_ts=RUN_TS) -> DataFrame:
    """The one-row report from the stored run tables (each a one-row or
    few-row table, placed side by side with scalar subqueries)."""
    status, drift_t = parts["status"], parts["drift"]
    verdict = segments.model_verdict(status)
    texts = status.agg(*[F.max(F.when(F.col("segment") == s, F.col("characteristics"))).alias(
        f"cluster_{s.lower()}") for s in ["DIGITAL", "NON_DIGITAL", "SELECTIVELY_ENGAGED",
                                          "PRO_KNOWLEDGE", "NOT_ENGAGED"]])
    kls = drift_t.agg(*[F.max(F.when(F.col("feature") == f, F.col("kl_divergence"))).alias(f)
                        for f in FEATURES])
    return parts["meta"].select(
        "month",
        parts["silhouette"].select("accuracy").scalar().alias("accuracy"),
        *[texts.select(c).scalar().alias(c) for c in texts.columns],
        F.lit("KL(P||Q)").alias("drift_test"),
        *[kls.select(f).scalar().alias(f) for f in FEATURES],
        "model_version",
        as_timestamp(run_ts).alias("execution_date"),
        verdict.select("model_performance").scalar().alias("model_performance"))


def monitoring_report(spark: SparkSession, data_dir: str, run_ts=RUN_TS, out_dir: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Write the one-row report as a headed CSV, log the run's metrics, return the report."""
    run_id = run_id or sinks.new_run_id()
    out = out_dir or run_dir(spark, "monitoring_report", run_id)
    parts = run_parts(spark, data_dir, f"{out}/parts")
    report = sinks.write_table(report_from(parts, run_ts), f"{out}/report")
    sinks.write_csv(report, f"{out}/report_csv")
    sinks.write_metrics(metrics_from(parts, run_id), metrics_table(spark, "monitoring"))
    return report
