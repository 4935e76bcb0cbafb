"""Reading the input tables.

Every table is one Parquet dataset below a data folder. Readers select only
the columns a job needs, so that Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = [
    "feed", "country", "customer_id", "source_customer_id", "bill_number",
    "bill_date", "net_sales_amount", "net_sales_units", "loaded_at",
]
TENANT_COLUMNS = ["tenant", "countries", "route_order", "updated_at"]
ENGAGEMENT_COUNTS = [
    "email_sent", "email_opened", "meeting_invited", "meeting_attended",
    "webinar_invited", "webinar_attended", "module_started", "remote_calls",
    "face_to_face_app",
]
ENGAGEMENT_RATES = [
    "email_engagement", "meeting_engagement", "event_engagement",
    "learning_engagement",
]
CARD_FEATURES = [f"v{i}" for i in range(1, 29)] + ["amount"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Load table ``name`` from ``data_dir``; check and keep ``columns``.

    Files are listed anew on every call, so extracts that landed since the
    last read of the same session are included.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines", INVOICE_COLUMNS)


def tenant_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tenant_countries", TENANT_COLUMNS)


def engagement_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engagement_train")


def engagement_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engagement_scored")


def card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")
