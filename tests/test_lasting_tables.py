"""Tables that grow between runs."""

import os

from cadence.plans import churn
from cadence.plans.publish import read_published
from cadence.session import run_dir
from cadence.sources.tables import read_table


def test_files_that_land_later_are_read(spark):
    folder = run_dir(spark, "test_growing")
    path = f"{folder}/lines.parquet"
    spark.range(10).write.parquet(path)
    assert read_table(spark, folder, "lines").count() == 10
    spark.range(5).write.mode("append").parquet(path)
    assert read_table(spark, folder, "lines").count() == 15


def test_every_publishing_run_adds_to_the_same_tables(spark, data_dirs):
    root = churn.tenant_tables(spark)
    earlier = read_published(spark, root).count() if os.path.isdir(root) else 0  # other tests publish there too
    runs = [churn.churn_report_publish(spark, f"{data_dirs}/sf0.001").count() for _ in range(2)]
    stored = read_published(spark, root)
    assert runs[0] == runs[1] > 0 and stored.count() == earlier + sum(runs)


def test_report_rows_are_counted_without_a_fit(spark, data_dirs):
    counted = churn.report_rows_per_tenant(spark, f"{data_dirs}/sf0.001").collect()
    routed = churn.routed_report(spark, f"{data_dirs}/sf0.001").groupBy("tenant", "country").count().collect()
    assert sorted((r.tenant, r.country, r.rows) for r in counted) == sorted(tuple(r) for r in routed)
