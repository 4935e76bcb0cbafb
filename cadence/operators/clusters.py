"""Training of a new contact segmentation on 0/1 indicators with MLlib's k-means.

Rows with the same indicators are one weighted point, of which there are at most
84, whatever the number of contacts. So k-means can start many times and the
tightest result counts. Indicators are taken as they are: min-max scaling only
shifts those that never change, which moves no row nearer to another.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.common import checkpointed

CLUSTERS = 4
STARTS = 12


def train_clusters(rows: DataFrame, indicators: list[str], clusters: int = CLUSTERS, starts: int = STARTS) -> PipelineModel:
    """The tightest of ``starts`` k-means models with rows in all ``clusters``.

    With fewer distinct rows than clusters, each of them is its own cluster.
    Raises ValueError without rows.
    """
    points = checkpointed(rows.groupBy(*indicators).agg(F.count(F.lit(1)).alias("weight")).coalesce(1))
    distinct = points.count()
    if not distinct:
        raise ValueError("cannot train a segmentation: no engaged contacts")
    if distinct == 1:  # k-means needs two points; none of the rows is near the second
        points, distinct = points.union(points.select(*[F.col(c) + 1 for c in indicators], "weight")), 2
    assembler = VectorAssembler(inputCols=indicators, outputCol="indicators")
    data = assembler.transform(points).select("indicators", "weight").cache()
    models = []
    for seed in range(starts if distinct > clusters else 1):
        model = KMeans(featuresCol="indicators", weightCol="weight", predictionCol="cluster", k=min(clusters, distinct),
                       initMode="random", seed=seed, maxIter=100, tol=0.0).fit(data)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(clusters, distinct):
            models.append((model.summary.trainingCost, seed, model))
    data.unpersist()
    if not models:
        raise RuntimeError(f"no k-means start gave {clusters} clusters with rows")
    return PipelineModel([assembler, min(models)[2]])


def assign_clusters(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``cluster``, the number of the nearest cluster; works for later batches too."""
    return model.transform(rows).drop("indicators")
