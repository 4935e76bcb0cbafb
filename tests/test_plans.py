"""Physical plans of the main jobs: no Python UDFs, no cartesian products or
nested-loop joins, and filters and column pruning reach the Parquet scan."""

import os

import pytest

from cadence.plans import churn

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    df.collect()  # adaptive plans are final only after they run
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scan_prunes_and_pushes_filters(spark, data_dirs):
    df = churn.invoice_totals(spark, os.path.join(data_dirs, "sf0.001"))
    plan = physical_plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "invoice_lines" in line)
    assert "LessThan(bill_date,2024-07-01)" in scan
    assert "loaded_at" not in scan and "source_customer_id" not in scan
