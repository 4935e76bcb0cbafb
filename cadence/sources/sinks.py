"""Writing results: tables, CSV files, JDBC appends and the metrics log.

Writes go to folders the caller names, normally below the shared folder
(``cadence.session.shared_dir``). Appends never touch earlier files, so a
metrics table or a tenant report table keeps every previous run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("scope", T.StringType(), False),
    T.StructField("metric", T.StringType(), False),
    T.StructField("number", T.DoubleType(), True),
    T.StructField("text", T.StringType(), True),
])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back.

    Reading the written files back cuts the lineage, so later steps start
    from stored data instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to the table at ``path``; of its partitions, only those that ``df`` has rows for are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Join array columns with commas: CSV has no array type."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name), ",").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder."""
    csv_ready(df).write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                connections: int = 8, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table in batches of ``batch_size`` rows.

    ``connections`` caps the number of concurrent writers by coalescing the
    partitions first.
    """
    (df.coalesce(connections).write.mode("append")
       .option("batchsize", str(batch_size))
       .jdbc(url, table, properties=properties or {}))


def metrics_rows(spark: SparkSession, run_id: str, rows: list[tuple]) -> DataFrame:
    """Small metrics frame from ``(scope, metric, number, text)`` tuples."""
    data = [(run_id, s, m, None if n is None else float(n), t) for s, m, n, t in rows]
    return spark.createDataFrame(data, METRICS_SCHEMA)


def as_metrics(df: DataFrame, run_id: str, scope: str, metric: str,
               number: str | None = None, text: str | None = None) -> DataFrame:
    """Reshape a result frame into metrics rows (one per input row)."""
    return df.select(
        F.lit(run_id).alias("run_id"),
        F.lit(scope).alias("scope"),
        F.col(metric).cast("string").alias("metric"),
        (F.col(number).cast("double") if number else F.lit(None).cast("double")).alias("number"),
        (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"),
    )


def write_metrics(df: DataFrame, path: str) -> None:
    """Append metrics rows to the run log at ``path``; earlier runs stay."""
    append_table(df.select([f.name for f in METRICS_SCHEMA.fields]), path)


def new_run_id() -> str:
    return uuid.uuid4().hex
