"""Every job that has expected-rows SQL returns the same rows as DuckDB running it,
on the sf0.01 tables and on the small tables with nulls, copies and repeated keys."""

import os

import pytest

from compare import diff, duck, spark_rows, sql_rows
from cadence.plans import audits, churn, churn_sql, fraud_sql, monitoring, monitoring_sql

ORACLES = {**churn_sql.ORACLE_SQL, **monitoring_sql.ORACLE_SQL, **fraud_sql.ORACLE_SQL}
MODULES = [churn, audits, monitoring]


def job_for(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, data_dirs, folder, name):
    data_dir = os.path.join(data_dirs, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = job_for(name)(spark, data_dir)
    got = spark_rows(df)
    want = sql_rows(duck(data_dir), ORACLES[name], df.columns)
    assert got == want, diff(got, want)
