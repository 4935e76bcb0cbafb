"""Weekly churn jobs: regional invoice feeds -> ledger -> RFM -> BG/NBD scores
-> 32-column customer report routed to each tenant's table.

Every job takes the Spark session and the folder holding the input tables.
``as_of`` is the run date: lines of its (still open) month are left out.
``run_ts`` is the time stamped on the report rows. Jobs that must write
tables write them below ``cadence.session.run_dir`` and return the table
read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.dates import as_timestamp, model_version_label
from cadence.functions.numeric import safe_ratio
from cadence.operators import bgnbd, features, ledger as led, priorities, repair, rfm as rfm_ops, spend, tenants
from cadence.operators.common import broadcast_if_small
from cadence.operators import drift
from cadence.session import metrics_table, run_dir, shared_dir
from cadence.sources import sinks, tables

AS_OF = "2024-07-22"
AS_OF_BEFORE = "2024-06-22"
RUN_TS = "2024-07-22 06:00:00"
CLOSED_AT = "2024-07-01 00:00:00"
HORIZON_WEEKS = 12
ACTIVE_WEEKS = 52

# BG/NBD parameters used by the fixed-parameter scoring jobs (a published
# worked example of the model).
FIXED_PARAMS = bgnbd.BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)

REPORT_COLUMNS = (
    ["country", "customer_id", "source_customer_ids", "frequency_in_weeks", "recency_in_weeks",
     "tenure_in_weeks", "last_purchase_date", "last_seen_since_in_weeks",
     "avg_purchase_pattern_in_weeks", "ratio", "probability_of_churn",
     "expected_number_of_purchases_next_12weeks", "predicted_purchase_in_next_12weeks",
     "value_priority", "risk_priority", "priority_bucket", "avg_monthly_sale"]
    + [f"last_month_{j}_sales" for j in range(12, 0, -1)]
    + ["last_12_month_total_sales", "model_version", "execution_date"])


@dataclass
class ChurnData:
    """The cleaned stages of one run, built lazily from the raw tables."""
    lines: DataFrame
    tokens: DataFrame
    on_list: DataFrame
    closed: DataFrame
    invoices: DataFrame
    ledger: DataFrame
    obs_end: Column
    source_ids: DataFrame | None = None
    persisted: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Free what the run persisted, once its results are written."""
        for kept in self.persisted:
            kept.unpersist()


def churn_data(spark: SparkSession, data_dir: str, as_of=AS_OF) -> ChurnData:
    """Tenant filter -> closed months -> invoices -> ledger (by customer)."""
    lines = tables.invoice_lines(spark, data_dir)
    tokens = tenants.tenant_tokens(tables.tenant_countries(spark, data_dir))
    on_list = tenants.on_own_list(lines, tokens)
    closed = led.closed_months(on_list, as_of)
    invoices = led.invoice_totals(closed)
    ledger = led.by_customer(led.daily_ledger(invoices))
    return ChurnData(lines, tokens, on_list, closed, invoices, ledger, led.observation_end(ledger))


def invoice_line_repair(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the invoice lines with countries, customers and bill dates repaired from their bills.

    ``out_dir`` then holds the table under its usual name, so the churn jobs can
    read it in place of the delivered one.
    """
    out = out_dir or run_dir(spark, "invoice_line_repair")
    repaired = repair.repair_lines(tables.invoice_lines(spark, data_dir), as_of)
    return sinks.write_table(repaired, tables.table_path(out, "invoice_lines"))


# ---------------------------------------------------------------- ledger stages

def invoice_totals(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Invoice totals over closed months, zero and negative totals included."""
    return churn_data(spark, data_dir, as_of).invoices.select(
        "country", "customer_id", "bill_number", "bill_date", "net_sales_amount", "net_sales_units")


def rejected_invoices(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Invoices that leave the churn data because their total is <= 0."""
    return led.rejected_invoices(churn_data(spark, data_dir, as_of).invoices).select(
        "country", "customer_id", "bill_number", "bill_date", "net_sales_amount", "net_sales_units")


def daily_ledger(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the daily ledger of positive invoices and return it."""
    out = out_dir or run_dir(spark, "daily_ledger")
    ledger = churn_data(spark, data_dir, as_of).ledger.select(
        "country", "customer_id", "bill_date", "net_sales_amount", "net_sales_units")
    return sinks.write_table(ledger, f"{out}/ledger")


def ledger_restatement(spark: SparkSession, data_dir: str, as_of=AS_OF, closed_at=CLOSED_AT) -> DataFrame:
    """Ledger days of closed months that changed through lines loaded after the close."""
    return led.restated_days(churn_data(spark, data_dir, as_of).closed, closed_at)


def customer_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct source account ids per country and customer (any date)."""
    lines = tables.invoice_lines(spark, data_dir)
    tokens = tenants.tenant_tokens(tables.tenant_countries(spark, data_dir))
    return led.customer_source_ids(tenants.on_own_list(lines, tokens))


def ledger_stage_counts(spark: SparkSession, data_dir: str, as_of=AS_OF,
                        metrics_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Rows left after each cleaning stage; also appended to the run's metrics."""
    run_id = run_id or sinks.new_run_id()
    out = run_dir(spark, "ledger_stage_counts", run_id)
    d = churn_data(spark, data_dir, as_of)
    return _write_stage_counts(spark, d, *_write_ledger(d, out), as_of, f"{out}/stages", run_id, metrics_dir)


def _write_ledger(d: ChurnData, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the run's invoices, and from them its ledger, so that the raw lines are read once for both."""
    invoices = sinks.write_table(d.invoices, f"{out}/invoices")
    ledger = led.daily_ledger(invoices).select(
        "country", "customer_id", "bill_date", "net_sales_amount", "net_sales_units")
    return invoices, led.by_customer(sinks.write_table(ledger, f"{out}/ledger"))


def _write_stage_counts(spark: SparkSession, d: ChurnData, invoices: DataFrame, ledger: DataFrame, as_of,
                        path: str, run_id: str, metrics_dir: str | None = None) -> DataFrame:
    """Count the stages from one pass over the lines and the stored tables of the later stages."""
    def stages(df: DataFrame, **counts: Column) -> DataFrame:
        return (df.agg(*[count.cast("long").alias(name) for name, count in counts.items()])
                .unpivot([], list(counts), "stage", "row_count"))

    rows = F.count(F.lit(1))
    rfm = rfm_ops.rfm_summary(ledger, led.observation_end(ledger))
    counts = (stages(d.on_list, tenant_filter=rows, cutoff=F.count_if(led.in_closed_month(as_of)))
              .unionByName(stages(invoices, invoices=rows, dropped_invoices=F.count_if(F.col("net_sales_amount") <= 0)))
              .unionByName(stages(ledger, ledger=rows))
              .unionByName(stages(rfm, rfm=rows, repeat=F.count_if(F.col("frequency") > 0),
                                  eligible=F.count_if(rfm_ops.is_eligible()))))
    stored = sinks.write_table(counts, path)
    sinks.write_metrics(sinks.as_metrics(stored, run_id, "ledger_stage", "stage", number="row_count"),
                        metrics_dir or metrics_table(spark, "churn"))
    return stored


# ---------------------------------------------------------------- customer features

def last_seen(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    d = churn_data(spark, data_dir, as_of)
    return features.last_seen(d.ledger, d.obs_end)


def purchase_gaps(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    d = churn_data(spark, data_dir, as_of)
    return features.purchase_gaps(d.ledger).select(
        "country", "customer_id", "bill_date", "previous_bill_date", "gap_days", "gap_weeks")


def purchase_cadence(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return features.purchase_cadence(churn_data(spark, data_dir, as_of).ledger)


def average_monthly_sales(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return features.average_monthly_sales(churn_data(spark, data_dir, as_of).ledger)


def trailing_12_month_sales(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    d = churn_data(spark, data_dir, as_of)
    return features.trailing_sales(d.ledger, d.obs_end)


def monthly_sales_breakup(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    d = churn_data(spark, data_dir, as_of)
    return features.monthly_breakup(d.ledger, d.obs_end)


def model_version_labels(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Model version text per country of the ledger."""
    d = churn_data(spark, data_dir, as_of)
    return (d.ledger.select("country").distinct()
            .select("country", model_version_label(F.col("country"), d.obs_end).alias("model_version")))


def multi_country_customers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return features.multi_country_customers(churn_data(spark, data_dir, as_of).ledger)


def overdue_customers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    d = churn_data(spark, data_dir, as_of)
    return features.overdue_customers(d.ledger, d.obs_end, ACTIVE_WEEKS)


def customer_retention_cohorts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Buyers and sales of every cohort of new customers, month by month."""
    d = churn_data(spark, data_dir, as_of)
    return features.retention_cohorts(d.ledger, d.obs_end)


def approx_active_customers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Approximate distinct buyers per country and month.

    A mergeable HLL sketch per group (DataSketches, 2^14 buckets, about 0.8%
    relative error); small groups stay in the sketch's exact list mode.
    """
    d = churn_data(spark, data_dir, as_of)
    sketch = F.hll_sketch_agg("customer_id", 14)
    return (d.ledger.groupBy("country", F.trunc("bill_date", "month").alias("month"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")))


def approx_invoice_amount_quantiles(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive invoice amounts."""
    d = churn_data(spark, data_dir, as_of)
    q = F.percentile_approx(F.col("net_sales_amount"), [0.5, 0.9, 0.99], 10000)
    return (led.positive_invoices(d.invoices).groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country", "n",
                    *[F.col("q")[i].cast("decimal(28,2)").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


# ---------------------------------------------------------------- RFM and model

def rfm_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    d = churn_data(spark, data_dir, as_of)
    return rfm_ops.rfm_summary(d.ledger, d.obs_end)


def scoring_eligibility(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return rfm_ops.scoring_eligibility(rfm_summary(spark, data_dir, as_of))


def prepare_transactions(spark: SparkSession, data_dir: str, as_of=AS_OF,
                         out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write ledger, customer and RFM tables and the stage counts; return RFM
    rows of repeat buyers."""
    run_id = run_id or sinks.new_run_id()
    out = out_dir or run_dir(spark, "prepare_transactions", run_id)
    # Feed checks first: their counts are stored before the cleaning runs.
    from cadence.plans import audits

    sinks.write_table(audits.invoice_schema_validation(spark, data_dir, as_of), f"{out}/input_checks")
    sinks.write_table(audits.feed_country_audit(spark, data_dir), f"{out}/feed_countries")
    d = churn_data(spark, data_dir, as_of)
    invoices, ledger = _write_ledger(d, out)
    sinks.write_table(led.customer_source_ids(d.on_list), f"{out}/customers")
    rfm = rfm_ops.rfm_summary(ledger, led.observation_end(ledger))
    stored = sinks.write_table(rfm_ops.repeat_buyers(rfm), f"{out}/rfm")
    _write_stage_counts(spark, d, invoices, ledger, as_of, f"{out}/stages", run_id)
    return stored


def _fit(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, bgnbd.BgNbdParams, ChurnData]:
    """Eligible customers, fitted parameters and the run's stages.

    The ledger is persisted: the fit, the scores and every report feature
    read it, and it is far smaller than the raw lines it comes from (lost
    blocks are recomputed from its lineage).
    """
    raw = churn_data(spark, data_dir, as_of)
    kept = raw.ledger.persist(StorageLevel.MEMORY_AND_DISK)
    d = ChurnData(raw.lines, raw.tokens, raw.on_list, raw.closed, raw.invoices, kept,
                  led.observation_end(kept))
    rfm = rfm_ops.rfm_summary(d.ledger, d.obs_end)
    elig = rfm_ops.eligible(rfm).persist()
    d.persisted = [elig, kept]
    return elig, bgnbd.fit_bgnbd(elig), d


def bgnbd_fit(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Fit the four BG/NBD parameters and write the parameter row."""
    _, params, d = _fit(spark, data_dir, as_of)
    d.release()
    out = out_dir or run_dir(spark, "bgnbd_fit")
    return sinks.write_table(bgnbd.params_frame(spark, params), f"{out}/params")


def churn_probability_fixed(spark: SparkSession, data_dir: str, as_of=AS_OF,
                            params: bgnbd.BgNbdParams = FIXED_PARAMS) -> DataFrame:
    elig = rfm_ops.eligible(rfm_summary(spark, data_dir, as_of))
    x, tx, T = (F.col(c).cast("double") for c in ("frequency", "recency", "tenure"))
    return elig.select("customer_id", (F.lit(1.0) - bgnbd.p_alive(x, tx, T, params)).alias("probability_of_churn"))


def expected_purchases_fixed(spark: SparkSession, data_dir: str, as_of=AS_OF,
                             params: bgnbd.BgNbdParams = FIXED_PARAMS,
                             horizon: float = HORIZON_WEEKS) -> DataFrame:
    elig = rfm_ops.eligible(rfm_summary(spark, data_dir, as_of))
    x, tx, T = (F.col(c).cast("double") for c in ("frequency", "recency", "tenure"))
    e = bgnbd.expected_purchases(x, tx, T, horizon, params)
    return (elig.select("customer_id", e.alias("expected_purchases"))
            .withColumn("predicted_purchase", bgnbd.purchase_flag(F.col("expected_purchases"))))


def _scores(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, ChurnData]:
    elig, params, d = _fit(spark, data_dir, as_of)
    return bgnbd.score(elig, params, HORIZON_WEEKS), d


def score_churn(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Fit the model on eligible customers, score them and write the scores table."""
    scores, d = _scores(spark, data_dir, as_of)
    stored = sinks.write_table(scores, f"{out_dir or run_dir(spark, 'score_churn')}/scores")
    d.release()
    return stored


def customer_value_forecast(spark: SparkSession, data_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write and return each scored customer's expected sales over the next 12 weeks.

    Expected purchases come from the churn model, the amount of each from a spend
    model fitted to the same customers.
    """
    elig, params, d = _fit(spark, data_dir, as_of)
    model = spend.fit_spend(elig)
    amount = spend.expected_amount(F.col("frequency"), F.col("monetary_value"), model)
    x, tx, T = (F.col(c).cast("double") for c in ("frequency", "recency", "tenure"))
    forecast = elig.select("customer_id", amount.alias("expected_amount_per_purchase_week"),
                           (amount * bgnbd.expected_purchases(x, tx, T, HORIZON_WEEKS, params)).alias("expected_sales_next_12weeks"))
    stored = sinks.write_table(forecast, f"{out_dir or run_dir(spark, 'customer_value_forecast')}/forecast")
    d.release()
    return stored


def churn_score_changes(spark: SparkSession, data_dir: str, as_of_before=AS_OF_BEFORE, as_of=AS_OF) -> DataFrame:
    """Each customer's churn probability in two runs, and what the later one would be without refitting the model.

    The step from the first to the middle value is the customer's own behaviour,
    the step from there to the last is the new fit.
    """
    before, params_before, d_before = _fit(spark, data_dir, as_of_before)
    now, params_now, d_now = _fit(spark, data_dir, as_of)
    x, tx, T = (F.col(c).cast("double") for c in ("frequency", "recency", "tenure"))

    def probability(params: bgnbd.BgNbdParams) -> Column:
        return F.lit(1.0) - bgnbd.p_alive(x, tx, T, params)

    changes = (before.select("customer_id", probability(params_before).alias("probability_before"))
               .join(now.select("customer_id", probability(params_before).alias("probability_without_refit"),
                                probability(params_now).alias("probability_now")), "customer_id", "full"))
    stored = sinks.write_table(changes, f"{run_dir(spark, 'churn_score_changes')}/changes")
    d_before.release()
    d_now.release()
    return stored


def churn_risk_by_country(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    scores, d = _scores(spark, data_dir, as_of)
    countries = d.ledger.select("customer_id", "country").distinct()
    return (scores.join(countries, "customer_id").groupBy("country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("probability_of_churn").alias("mean_probability_of_churn"),
                 F.sum("expected_number_of_purchases_next_12weeks").alias("expected_purchases"),
                 F.count_if(F.col("predicted_purchase_in_next_12weeks") == 1).alias("predicted_buyers")))


def top_churn_risk(spark: SparkSession, data_dir: str, as_of=AS_OF, k: int = 20) -> DataFrame:
    """The k customers most likely to have churned (a top-k report)."""
    scores, _ = _scores(spark, data_dir, as_of)
    top = scores.orderBy(F.desc("probability_of_churn"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("probability_of_churn"), F.asc("customer_id"))
    # The window runs over the k rows left after the limit, so one task is enough.
    return top.select(F.row_number().over(order).alias("rank"), "customer_id", "probability_of_churn")


def churn_holdout_backtest(spark: SparkSession, data_dir: str, as_of=AS_OF,
                           holdout_days: int = 84) -> DataFrame:
    """Fit on data up to ``holdout_days`` before the observation end and
    compare expected with actual purchase weeks after it."""
    full = churn_data(spark, data_dir, as_of)
    cal_end = F.date_sub(full.obs_end, holdout_days)
    cal_ledger = full.ledger.where(F.col("bill_date") <= cal_end)
    rfm = rfm_ops.rfm_summary(cal_ledger, cal_end)
    elig = rfm_ops.eligible(rfm).persist()
    params = bgnbd.fit_bgnbd(elig)
    x, tx, T = (F.col(c).cast("double") for c in ("frequency", "recency", "tenure"))
    predicted = elig.select("customer_id",
                            bgnbd.expected_purchases(x, tx, T, HORIZON_WEEKS, params).alias("predicted"))
    actual = (full.ledger.where(F.trunc("bill_date", "week") > F.trunc(cal_end, "week"))
              .groupBy("customer_id")
              .agg(F.count_distinct(F.trunc("bill_date", "week")).alias("actual")))
    return (predicted.join(actual, "customer_id", "left")
            .select("customer_id", "predicted", F.coalesce("actual", F.lit(0)).cast("long").alias("actual")))


def rfm_drift_between_runs(spark: SparkSession, data_dir: str, as_of_before=AS_OF_BEFORE,
                           as_of_after=AS_OF) -> DataFrame:
    """KL divergence of each repeat-buyer RFM feature between two runs."""
    def side(as_of, name):
        rfm = rfm_ops.repeat_buyers(rfm_summary(spark, data_dir, as_of))
        return drift.long_values(rfm, ["frequency", "recency", "tenure"], name)

    long = side(as_of_before, drift.BASELINE).unionByName(side(as_of_after, drift.CURRENT))
    return drift.kl_divergence(long).select("feature", "kl_divergence", "n_baseline", "n_current")


# ---------------------------------------------------------------- report and routing

def _report_rows(scores: DataFrame, d: ChurnData) -> DataFrame:
    """(country, customer_id, ids) of scored customers seen within 52 weeks."""
    ids = d.source_ids if d.source_ids is not None else led.customer_source_ids(d.on_list)
    seen = features.active(features.last_seen(d.ledger, d.obs_end), ACTIVE_WEEKS)
    return (ids.join(scores, "customer_id").join(seen, "customer_id"))


def active_scored_customers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    scores, d = _scores(spark, data_dir, as_of)
    return _report_rows(scores, d).select("country", "customer_id", "last_seen_since_in_weeks",
                                          "probability_of_churn")


def customer_priorities(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Which third of its country each active scored customer is in, by monthly sales and by churn probability.

    The rows are stored first: both the limits between the thirds and the
    priorities are taken from them.
    """
    scores, d = _scores(spark, data_dir, as_of)
    rows = _report_rows(scores, d).join(
        features.average_monthly_sales(d.ledger).select("customer_id", "avg_monthly_sale"), "customer_id", "left").select(
        "country", "customer_id", "avg_monthly_sale", "probability_of_churn")
    stored = sinks.write_table(rows, f"{run_dir(spark, 'customer_priorities')}/customers")
    d.release()
    ranked = priorities.with_priorities(
        stored, "country", {"avg_monthly_sale": "value_priority", "probability_of_churn": "risk_priority"})
    return ranked.withColumn("priority_bucket", F.concat_ws("_", "value_priority", "risk_priority"))


def build_report(scores: DataFrame, d: ChurnData, run_ts=RUN_TS) -> DataFrame:
    """Assemble the 32-column report from scores and ledger features."""
    rows = _report_rows(scores, d)
    report = (rows
              .join(features.purchase_cadence(d.ledger), "customer_id", "left")
              .join(features.average_monthly_sales(d.ledger).select("customer_id", "avg_monthly_sale"),
                    "customer_id", "left")
              .join(features.monthly_breakup(d.ledger, d.obs_end), "customer_id", "left"))
    return report.select(
        "country", "customer_id",
        F.array_join("source_customer_ids", ",").alias("source_customer_ids"),
        "frequency_in_weeks", "recency_in_weeks", "tenure_in_weeks",
        "last_purchase_date", "last_seen_since_in_weeks", "avg_purchase_pattern_in_weeks",
        safe_ratio(F.col("last_seen_since_in_weeks"), F.col("avg_purchase_pattern_in_weeks")).alias("ratio"),
        "probability_of_churn", "expected_number_of_purchases_next_12weeks",
        "predicted_purchase_in_next_12weeks",
        F.lit(None).cast("string").alias("value_priority"),
        F.lit(None).cast("string").alias("risk_priority"),
        F.lit(None).cast("string").alias("priority_bucket"),
        "avg_monthly_sale",
        *[f"last_month_{j}_sales" for j in range(12, 0, -1)],
        "last_12_month_total_sales",
        model_version_label(F.col("country"), d.obs_end).alias("model_version"),
        as_timestamp(run_ts).alias("execution_date"))


def churn_report(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                 out_dir: str | None = None) -> DataFrame:
    """Write the weekly 32-column churn report and return it."""
    scores, d = _scores(spark, data_dir, as_of)
    stored = sinks.write_table(build_report(scores, d, run_ts), f"{out_dir or run_dir(spark, 'churn_report')}/report")
    d.release()
    return stored


def tenant_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.invoice_lines(spark, data_dir)
    tokens = tenants.tenant_tokens(tables.tenant_countries(spark, data_dir))
    return tenants.tenant_routing(tenants.on_own_list(lines, tokens), tokens)


def _owners(d: ChurnData) -> DataFrame:
    return broadcast_if_small(tenants.country_owner(d.tokens))


def report_rows_per_tenant(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    d = churn_data(spark, data_dir, as_of)
    customers = rfm_ops.eligible(rfm_ops.rfm_summary(d.ledger, d.obs_end)).select("customer_id")
    return (_report_rows(customers, d).join(_owners(d), "country")
            .groupBy("tenant", "country").agg(F.count(F.lit(1)).alias("rows")))


def routed_report(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS) -> DataFrame:
    """The report rows of countries that have a tenant, with that tenant."""
    scores, d = _scores(spark, data_dir, as_of)
    report = build_report(scores, d, run_ts)
    return report.join(_owners(d), "country").select("tenant", *REPORT_COLUMNS)


def tenant_tables(spark: SparkSession) -> str:
    """The lasting report tables of all tenants; every run appends to them."""
    return f"{shared_dir(spark)}/cadence/tenant_reports"


def churn_report_publish(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                         tables_root: str | None = None) -> DataFrame:
    """Append each country's report rows to its tenant's table; return the
    rows this run appended."""
    from cadence.plans.publish import publish_report

    root = tables_root or tenant_tables(spark)
    routed = routed_report(spark, data_dir, as_of, run_ts)
    appended = publish_report(spark, routed, root)
    return appended.select("tenant", "country", "customer_id", "execution_date")


def weekly_churn_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                         out_dir: str | None = None) -> DataFrame:
    """The full weekly run: prepare, refit, score, report and publish."""
    from cadence.plans.publish import publish_report

    run_id = sinks.new_run_id()
    out = out_dir or run_dir(spark, "weekly_churn_refresh", run_id)
    prepare_transactions(spark, data_dir, as_of, out_dir=f"{out}/prepared", run_id=run_id)
    # Continue from the stored ledger and customer tables instead of the raw lines.
    raw = churn_data(spark, data_dir, as_of)
    ledger = led.by_customer(spark.read.parquet(f"{out}/prepared/ledger"))
    d = ChurnData(raw.lines, raw.tokens, raw.on_list, raw.closed, raw.invoices, ledger,
                  led.observation_end(ledger), spark.read.parquet(f"{out}/prepared/customers"))
    elig = rfm_ops.eligible(rfm_ops.rfm_summary(ledger, d.obs_end)).persist()
    scores = sinks.write_table(bgnbd.score(elig, bgnbd.fit_bgnbd(elig), HORIZON_WEEKS), f"{out}/scores")
    report = build_report(scores, d, run_ts)
    routed = report.join(_owners(d), "country").select("tenant", *REPORT_COLUMNS)
    appended = publish_report(spark, routed, tenant_tables(spark), run_id=run_id)
    return appended.select("tenant", *REPORT_COLUMNS)


def weekly_run_restart(spark: SparkSession, data_dir: str, as_of=AS_OF, run_ts=RUN_TS,
                       tables_root: str | None = None) -> DataFrame:
    """Publish a run that stops after its first tenant, then resume it.

    The resumed run replaces its own rows only, so the tenant tables end with
    each report row exactly once.
    Returns (tenant, country, customer_id, execution_date) of the final
    tables.
    """
    from cadence.plans.publish import publish_report, read_published

    root = tables_root or run_dir(spark, "churn_tables_restart")
    routed = routed_report(spark, data_dir, as_of, run_ts)
    run_id = sinks.new_run_id()
    publish_report(spark, routed, root, run_id=run_id, stop_after=1)
    publish_report(spark, routed, root, run_id=run_id)
    return read_published(spark, root).select("tenant", "country", "customer_id", "execution_date")
