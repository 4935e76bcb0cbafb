"""New contact segments, and the table of alert thresholds."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cadence.functions.engagement import INDICATOR_NAMES
from cadence.operators import clusters
from cadence.plans import monitoring


def spread(rows, by):
    """Summed squared distance to the mean of each group."""
    means = rows.groupBy(by).agg(*[F.sum(c).alias(f"s_{c}") for c in INDICATOR_NAMES], F.count(F.lit(1)).alias("n")).collect()
    squares = rows.agg(F.sum(sum(F.col(c) * F.col(c) for c in INDICATOR_NAMES))).first()[0]
    return squares - sum(r[f"s_{c}"] ** 2 / r["n"] for r in means for c in INDICATOR_NAMES)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_new_segments_are_at_least_as_tight(spark, data_dirs, folder, tmp_path):
    data_dir = os.path.join(data_dirs, folder)
    got = monitoring.segment_model_retrain(spark, data_dir, out_dir=str(tmp_path / "run"))
    indicators = monitoring.segment_indicators(spark, data_dir)
    model = PipelineModel.load(str(tmp_path / "run" / "model"))
    again = clusters.assign_clusters(model, indicators).cache()
    assert got.exceptAll(again.select("contact_id", "segment", "cluster")).count() == 0 and got.count() == indicators.count()
    assert {r.cluster for r in again.select("cluster").distinct().collect()} == {0, 1, 2, 3}
    assert again.groupBy(*INDICATOR_NAMES).agg(F.count_distinct("cluster").alias("n")).where("n > 1").count() == 0
    assert spread(again, "cluster") <= spread(again, "segment") + 1e-6


@pytest.mark.parametrize("distinct", [1, 2, 3, 4])
def test_few_distinct_rows_are_their_own_clusters(spark, distinct):
    rows = spark.range(20).select(*[(F.col("id") % distinct == i).cast("int").alias(f"i{i}") for i in range(5)])
    names = [f"i{i}" for i in range(5)]
    got = clusters.assign_clusters(clusters.train_clusters(rows, names), rows)
    assert got.select(*names, "cluster").distinct().count() == distinct == got.select("cluster").distinct().count()
    with pytest.raises(ValueError, match="no engaged contacts"):
        clusters.train_clusters(rows.limit(0), names)
