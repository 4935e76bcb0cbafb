"""A keyed table maintained by micro-batches: upsert by key, restart-safe.

Each micro-batch writes the new absolute values of the keys it touched to a
partition of its own. A batch replayed after a failure replaces that partition
(Spark's dynamic partition overwrite), so nothing is counted twice. Readers take,
per key, the row of the latest batch; in a ``SummedTable``, whose batches hold what
they add to each key, they take the sums. ``compact`` writes the current table as a
snapshot, from which later reads start, so that they stay proportional to the
table, not to its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.sinks import replace_partitions

CHANGES, SNAPSHOT = "changes", "snapshot"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], live: str | None = None, schema: str | None = None):
        """``live``: optional boolean column; rows whose latest value is false are deleted.

        With a ``schema``, a table that has no rows yet can be read too.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.live = live
        self.schema = schema

    def upsert_batch(self, rows: DataFrame, batch_id: int, part: str = CHANGES) -> None:
        """Record the absolute values of the keys in ``rows`` as of ``batch_id``."""
        replace_partitions(rows.withColumns({"part": F.lit(part), "batch_id": F.lit(int(batch_id))}), self.root, ["part", "batch_id"])

    def maybe_compact(self, batch_id: int, every: int = 50) -> None:
        """Write a snapshot after every ``every`` batches."""
        if (batch_id + 1) % every == 0:
            self.compact(batch_id)

    def current(self, before: int | None = None) -> DataFrame:
        """Latest row per key (deleted keys left out), as it was ``before`` a batch if one is given."""
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(f"{self.schema}, part string, batch_id int")
        data = reader.parquet(self.root)
        if before is not None:
            data = data.where(F.col("batch_id") < before)
        last = data.where(F.col("part") == SNAPSHOT).agg(F.max("batch_id")).first()[0]
        if last is not None:
            data = data.where(((F.col("part") == SNAPSHOT) & (F.col("batch_id") == last))
                              | ((F.col("part") == CHANGES) & (F.col("batch_id") > last)))
        return self.merged(data, [c for c in data.columns if c not in [*self.keys, "part", "batch_id"]])

    def merged(self, data: DataFrame, values: list[str]) -> DataFrame:
        """One row per key from the rows of all batches since the last snapshot."""
        latest = (data.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
                  .select(*self.keys, "v.*"))
        return latest.where(F.col(self.live)).drop(self.live) if self.live else latest

    def compact(self, batch_id: int) -> None:
        """Write the current table as a snapshot at ``batch_id``, the latest batch."""
        self.upsert_batch(self.snapshot(), batch_id, SNAPSHOT)

    def snapshot(self) -> DataFrame:
        """The current table with all stored columns."""
        return self.current().withColumn(self.live, F.lit(True)) if self.live else self.current()


class SummedTable(KeyedTable):
    """A keyed table whose batches hold what they add to the numbers of each key.

    A batch is written without reading the table, so its cost doesn't depend on the
    table's size. ``live`` names a number: keys for which it sums to 0 are deleted.
    """

    def merged(self, data: DataFrame, values: list[str]) -> DataFrame:
        sums = data.groupBy(*self.keys).agg(*[F.sum(name).cast(data.schema[name].dataType).alias(name) for name in values])
        return sums.where(F.col(self.live) != 0) if self.live else sums

    def snapshot(self) -> DataFrame:
        return self.current()
