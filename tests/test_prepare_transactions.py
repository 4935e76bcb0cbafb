"""The preparation job as a whole: what it returns and what it stores beside it."""

from cadence.plans import churn


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_prepare_transactions_returns_repeat_buyers_and_stores_the_stages(spark, data_dirs, tmp_path):
    data_dir, out = f"{data_dirs}/sf0.001", f"{tmp_path}/prepared"
    found = churn.prepare_transactions(spark, data_dir, out_dir=out)
    expected = churn.rfm_summary(spark, data_dir).where("frequency > 0")
    assert rows(found) == rows(expected.select(*found.columns)) and found.count() > 0
    stages = {r["stage"]: r["row_count"] for r in spark.read.parquet(f"{out}/stages").collect()}
    assert stages["repeat"] == found.count()
    assert stages["ledger"] == spark.read.parquet(f"{out}/ledger").count()
    assert stages["invoices"] == churn.invoice_totals(spark, data_dir).count()
    assert stages["dropped_invoices"] == churn.rejected_invoices(spark, data_dir).count()
    assert stages["tenant_filter"] >= stages["cutoff"] >= stages["invoices"] > stages["dropped_invoices"]
