"""Incremental churn inputs and monitoring counts with Structured Streaming.

Invoice lines arrive as files of the regional extracts, in load order, and
may be late (months after their bill date) or delivered twice. All state
lives in Spark's checkpointed state stores and in ``KeyedTable`` change
logs, so a stopped job resumes from its checkpoint without losing or
double-counting lines.

* Invoice totals: a streaming aggregation per (country, customer, bill) in
  update mode; each micro-batch upserts the new totals by key.
* Daily ledger: an invoice can move in and out of the ledger (its total
  turns positive or not, a late line changes its date). Each micro-batch adds up
  its lines per invoice and records the touched invoices with their values before
  and after. A second stream takes the old values off their days and adds the new
  ones, partly before the shuffle, so that a customer with a large share of all
  lines is no bottleneck. It stores what each day gains or loses, without looking
  up the days so far; readers add it up (a day without invoices is deleted).
  Customers' last purchase dates follow from the ledger.
* Segment counts: a streaming count per (execution date, segment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.dates import as_date
from cadence.operators import tenants
from cadence.operators.common import broadcast_if_small
from cadence.operators.segments import with_segment
from cadence.streaming.upsert import CHANGES, KeyedTable, SummedTable

INVOICE_KEY = ["country", "customer_id", "bill_number"]
LEDGER_KEY = ["country", "customer_id", "bill_date"]


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 100) -> DataFrame:
    """Parquet files landed in the extract folders below ``folder`` as a
    stream, oldest first, at most ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder}/*/*.parquet"))


def clean_lines(lines: DataFrame, tokens: DataFrame, as_of) -> DataFrame:
    """Tenant filter (a stream-static semi join), closed months, invoice keys present."""
    allowed = broadcast_if_small(tokens.select(F.col("tenant").alias("feed"), "country").distinct())
    return (lines.join(allowed, ["feed", "country"], "left_semi")
            .where(F.col("bill_date") < F.trunc(as_date(as_of), "month"))
            .where(F.col("customer_id").isNotNull() & F.col("bill_number").isNotNull()))


def _run(writer, checkpoint: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- invoice totals

def invoice_totals_stream(spark: SparkSession, source: str, schema: T.StructType, tenant_table: DataFrame,
                          as_of, root: str) -> KeyedTable:
    """Run (or resume) the invoice totals stream; returns the invoice table."""
    lines = clean_lines(file_stream(spark, source, schema), tenants.tenant_tokens(tenant_table), as_of)
    totals = lines.groupBy(*INVOICE_KEY).agg(
        F.max("bill_date").alias("bill_date"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
        F.sum("net_sales_units").alias("net_sales_units"))
    table = KeyedTable(spark, f"{root}/invoices", INVOICE_KEY)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch.select(
            *INVOICE_KEY, "bill_date",
            F.coalesce("net_sales_amount", F.lit(0)).cast("decimal(28,2)").alias("net_sales_amount"),
            F.coalesce("net_sales_units", F.lit(0)).cast("long").alias("net_sales_units")), batch_id)
        table.maybe_compact(batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_checkpoints/invoices")
    return table


# ---------------------------------------------------------------- daily ledger

INVOICE_CHANGE = ("country string, customer_id long, bill_number long, bill_date date, cents long, units long, "
                  "old_date date, old_cents long, old_units long")


def invoice_changes(lines: DataFrame, invoices: KeyedTable, batch_id: int) -> DataFrame:
    """The invoices that ``lines`` add to: latest date, cents and units, with and without these lines."""
    new = lines.groupBy(*INVOICE_KEY).agg(
        F.max("bill_date").alias("bill_date"), F.coalesce(F.sum((F.col("net_sales_amount") * 100).cast("long")), F.lit(0)).alias("cents"),
        F.coalesce(F.sum("net_sales_units"), F.lit(0)).alias("units"), F.lit(True).alias("new"))
    if batch_id == 0:
        both = new
    else:
        both = new.unionByName(invoices.current(before=batch_id).select(*new.columns[:-1], F.lit(False).alias("new")))
    earlier = F.when(~F.col("new"), F.struct("bill_date", "cents", "units"))
    return (both.groupBy(*INVOICE_KEY)
            .agg(F.max("bill_date").alias("bill_date"), F.sum("cents").alias("cents"), F.sum("units").alias("units"),
                 F.max(earlier).alias("old"), F.max("new").alias("new"))
            .where("new").select(*INVOICE_KEY, "bill_date", "cents", "units", F.col("old.bill_date").alias("old_date"),
                                 F.col("old.cents").alias("old_cents"), F.col("old.units").alias("old_units")))


def ledger_stream(spark: SparkSession, source: str, schema: T.StructType, tenant_table: DataFrame,
                  as_of, root: str) -> KeyedTable:
    """Run (or resume) both ledger stages; returns the ledger table."""
    # Each micro-batch reads the invoices so far, so it takes many files at once.
    lines = clean_lines(file_stream(spark, source, schema, files_per_batch=1000), tenants.tenant_tokens(tenant_table), as_of)
    invoices = KeyedTable(spark, f"{root}/ledger_invoices", INVOICE_KEY, schema=INVOICE_CHANGE)

    def fold(batch: DataFrame, batch_id: int) -> None:
        invoices.upsert_batch(invoice_changes(batch, invoices, batch_id), batch_id)
        invoices.maybe_compact(batch_id)

    _run(lines.writeStream.foreachBatch(fold), f"{root}/_checkpoints/ledger_invoices")

    ledger = SummedTable(spark, f"{root}/ledger", LEDGER_KEY, live="invoices")
    changes = spark.readStream.schema(INVOICE_CHANGE).parquet(f"{root}/ledger_invoices/part={CHANGES}/*/*.parquet")

    def add(batch: DataFrame, batch_id: int) -> None:
        ledger.upsert_batch(day_changes(batch), batch_id)
        ledger.maybe_compact(batch_id)

    _run(changes.writeStream.foreachBatch(add), f"{root}/_checkpoints/ledger")
    return ledger


def day_changes(invoices: DataFrame) -> DataFrame:
    """What changed invoices add to the ledger's days and take off them; only positive invoices count."""
    before = F.struct(F.col("old_date").alias("bill_date"), (-F.col("old_cents")).alias("cents"), (-F.col("old_units")).alias("units"),
                      F.lit(-1).cast("long").alias("invoices"))
    after = F.struct("bill_date", "cents", "units", F.lit(1).cast("long").alias("invoices"))
    return (invoices.select("country", "customer_id", F.inline(F.array(before, after))).where(F.col("cents") * F.col("invoices") > 0)
            .groupBy(*LEDGER_KEY).agg((F.sum("cents").cast("decimal(38,0)") / 100).cast("decimal(28,2)").alias("net_sales_amount"),
                                      F.sum("units").alias("net_sales_units"), F.sum("invoices").alias("invoices")))


def last_purchases(ledger: KeyedTable) -> DataFrame:
    """Every customer's last purchase date, from the ledger as it stands."""
    return ledger.current().groupBy("customer_id").agg(F.max("bill_date").alias("last_purchase_date"))


# ---------------------------------------------------------------- segment counts

def segment_counts_stream(spark: SparkSession, source: str, schema: T.StructType, root: str) -> KeyedTable:
    rows = with_segment(file_stream(spark, source, schema))
    counts = rows.groupBy("execution_date", "segment").agg(F.count(F.lit(1)).alias("rows"))
    table = KeyedTable(spark, f"{root}/segment_counts", ["execution_date", "segment"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch, batch_id)
        table.maybe_compact(batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_checkpoints/segments")
    return table


# ---------------------------------------------------------------- fraud scoring

def fraud_scoring_stream(spark: SparkSession, source: str, schema: T.StructType, model, root: str) -> DataFrame:
    """Score arriving transactions once per txn_id into an exactly-once file sink."""
    from cadence.operators.classify import predictions

    arriving = file_stream(spark, source, schema).dropDuplicates(["txn_id"])
    scored = predictions(model, arriving).select("txn_id", "prediction", "probability")
    _run(scored.writeStream.format("parquet").outputMode("append").option("path", f"{root}/scores"),
         f"{root}/_checkpoints/scores")
    return spark.read.parquet(f"{root}/scores")
