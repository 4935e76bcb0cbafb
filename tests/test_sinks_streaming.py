"""Round trips of the sinks, restartable publishing and the streaming jobs
on small rows built here."""

import datetime as dt
import uuid
from decimal import Decimal

from cadence.plans.publish import publish_report, read_published
from cadence.session import run_dir
from cadence.sources import sinks
from cadence.streaming import ledger_stream
from cadence.streaming.upsert import KeyedTable, SummedTable

D = dt.date
LINE = ("feed string, country string, customer_id bigint, source_customer_id string, bill_number bigint, "
        "bill_date date, net_sales_amount decimal(18,2), net_sales_units bigint, loaded_at timestamp")


def test_csv_round_trip_joins_arrays(spark):
    folder = run_dir(spark, "test_csv")
    df = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "k bigint, ids array<string>")
    sinks.write_csv(df, folder)
    back = sorted(tuple(r) for r in sinks.read_csv(spark, folder, schema=None).collect())
    assert back == [(1, "a,b"), (2, None)]


def test_metrics_append_keeps_earlier_runs(spark):
    folder = f"{run_dir(spark, 'test_metrics')}/metrics"
    sinks.write_metrics(sinks.metrics_rows(spark, "r1", [("drift", "x", 1.5, "DETECTED")]), folder)
    sinks.write_metrics(sinks.metrics_rows(spark, "r2", [("model", "verdict", None, "Stable")]), folder)
    assert sorted(r["run_id"] for r in spark.read.parquet(folder).collect()) == ["r1", "r2"]


def routed_rows(spark):
    return spark.createDataFrame(
        [("EU", "DE", 1), ("EU", "FR", 2), ("APAC", "AU", 3), ("LA", "MX", 1), ("LA", "BR", 4)],
        "tenant string, country string, customer_id bigint")


def test_publish_appends_per_tenant_and_reruns_duplicate(spark):
    root = run_dir(spark, "test_publish")
    first = publish_report(spark, routed_rows(spark), root)
    assert first.count() == 5
    publish_report(spark, routed_rows(spark), root)
    assert read_published(spark, root).count() == 10
    per_tenant = {r["tenant"]: r["count"] for r in read_published(spark, root).groupBy("tenant").count().collect()}
    assert per_tenant == {"EU": 4, "APAC": 2, "LA": 4}


def test_interrupted_publish_resumes_without_duplicates(spark):
    root = run_dir(spark, "test_restart")
    run_id = uuid.uuid4().hex
    partial = publish_report(spark, routed_rows(spark), root, run_id=run_id, stop_after=1)
    assert 0 < partial.count() < 5
    done = publish_report(spark, routed_rows(spark), root, run_id=run_id)
    assert sorted(tuple(r) for r in done.collect()) == sorted(tuple(r) for r in routed_rows(spark).collect())
    assert read_published(spark, root).count() == 5


def test_keyed_table_upsert_delete_and_compact(spark):
    table = KeyedTable(spark, run_dir(spark, "test_keyed"), ["k"], live="live")
    schema = "k string, v bigint, live boolean"
    table.upsert_batch(spark.createDataFrame([("a", 1, True), ("b", 2, True)], schema), 0)
    batch_one = [("a", 5, True), ("b", 0, False)]
    table.upsert_batch(spark.createDataFrame(batch_one, schema), 1)
    # A replayed micro-batch carries the same rows under the same batch id.
    table.upsert_batch(spark.createDataFrame(batch_one, schema), 1)
    assert sorted(tuple(r) for r in table.current().collect()) == [("a", 5)]
    table.compact(2)
    table.upsert_batch(spark.createDataFrame([("c", 7, True)], schema), 3)
    assert sorted(tuple(r) for r in table.current().collect()) == [("a", 5), ("c", 7)]


def land(spark, rows, folder, i):
    spark.createDataFrame(rows, LINE).coalesce(1).write.parquet(f"{folder}/extract_{i:05d}")


def test_streaming_ledger_handles_late_and_repeated_lines(spark):
    root = run_dir(spark, "test_stream")
    source = f"{root}/landing"
    tenants = spark.createDataFrame([("EU", "DE FR", 1, dt.datetime(2024, 1, 1))],
                                    "tenant string, countries string, route_order int, updated_at timestamp")
    t0 = dt.datetime(2024, 1, 10)
    # Made-up billing lines: bill 1 is positive, then a late credit note turns it
    # negative; bill 2 arrives twice (both copies count); bill 3 gets a later line.
    land(spark, [("EU", "DE", 7, "S7", 1, D(2024, 1, 5), Decimal("50.00"), 1, t0),
                 ("EU", "DE", 7, "S7", 2, D(2024, 1, 6), Decimal("10.00"), 1, t0),
                 ("EU", "DE", 8, "S8", 3, D(2024, 1, 2), Decimal("20.00"), 2, t0),
                 ("EU", "MX", 9, "S9", 4, D(2024, 1, 2), Decimal("20.00"), 2, t0)], source, 0)
    schema = spark.read.parquet(f"{source}/*/*.parquet").schema
    ledger_stream.ledger_stream(spark, source, schema, tenants, "2024-07-22", root)
    land(spark, [("EU", "DE", 7, "S7", 1, D(2024, 1, 5), Decimal("-80.00"), -1, t0),
                 ("EU", "DE", 7, "S7", 2, D(2024, 1, 6), Decimal("10.00"), 1, t0),
                 ("EU", "DE", 8, "S8", 3, D(2024, 2, 9), Decimal("5.00"), None, t0)], source, 1)
    ledger = ledger_stream.ledger_stream(spark, source, schema, tenants, "2024-07-22", root)
    rows = sorted(tuple(r) for r in ledger.current().select(
        "country", "customer_id", "bill_date", "net_sales_amount", "net_sales_units").collect())
    assert rows == [("DE", 7, D(2024, 1, 6), Decimal("20.00"), 2), ("DE", 8, D(2024, 2, 9), Decimal("25.00"), 2)]
    last = {r["customer_id"]: r["last_purchase_date"] for r in ledger_stream.last_purchases(ledger).collect()}
    assert last == {7: D(2024, 1, 6), 8: D(2024, 2, 9)}
    totals = ledger_stream.invoice_totals_stream(spark, source, schema, tenants, "2024-07-22", root)
    got = {r["bill_number"]: r["net_sales_amount"] for r in totals.current().collect()}
    assert got == {1: Decimal("-30.00"), 2: Decimal("20.00"), 3: Decimal("25.00")}


def test_compaction_at_a_regular_batch_keeps_every_key(spark):
    table = KeyedTable(spark, run_dir(spark, "test_keyed_same"), ["k"], live="live")
    schema = "k string, v bigint, live boolean"
    table.upsert_batch(spark.createDataFrame([("a", 1, True), ("b", 2, True)], schema), 0)
    table.upsert_batch(spark.createDataFrame([("b", 3, True)], schema), 1)
    table.compact(1)
    table.upsert_batch(spark.createDataFrame([("c", 4, True), ("a", 0, False)], schema), 2)
    assert sorted(tuple(r) for r in table.current().collect()) == [("b", 3), ("c", 4)]


def test_a_replayed_batch_sees_the_invoices_as_they_were_before_it(spark):
    invoices = KeyedTable(spark, run_dir(spark, "test_replay"), ledger_stream.INVOICE_KEY, schema=ledger_stream.INVOICE_CHANGE)
    schema = "country string, customer_id long, bill_number long, bill_date date, net_sales_amount decimal(18,2), net_sales_units long"
    # Made-up lines: the second batch is stored, fails before it is committed and runs again.
    for batch_id, amount in ((0, "5.00"), (1, "-7.00"), (1, "-7.00")):
        lines = spark.createDataFrame([("DE", 1, 1, D(2024, 1, 5 + batch_id), Decimal(amount), None)], schema)
        invoices.upsert_batch(ledger_stream.invoice_changes(lines, invoices, batch_id), batch_id)
    assert [tuple(r) for r in invoices.current().collect()] == [("DE", 1, 1, D(2024, 1, 6), -200, 0, D(2024, 1, 5), 500, 0)]


def test_summed_table_adds_batches_up_and_counts_a_replayed_one_once(spark):
    table = SummedTable(spark, run_dir(spark, "test_summed"), ["k"], live="n")
    schema = "k string, amount decimal(28,2), n long"
    table.upsert_batch(spark.createDataFrame([("a", Decimal("1.50"), 1), ("b", Decimal("2.00"), 1)], schema), 0)
    for _ in range(2):  # the second batch is stored, fails before it is committed and runs again
        table.upsert_batch(spark.createDataFrame([("a", Decimal("3.00"), 1), ("b", Decimal("-2.00"), -1)], schema), 1)
    assert [tuple(r) for r in table.current().collect()] == [("a", Decimal("4.50"), 2)]
    table.compact(1)
    table.upsert_batch(spark.createDataFrame([("a", Decimal("-1.50"), -1), ("b", Decimal("5.00"), 1)], schema), 2)
    assert sorted(tuple(r) for r in table.current().collect()) == [("a", Decimal("3.00"), 1), ("b", Decimal("5.00"), 1)]
    assert table.current().schema["amount"].dataType.simpleString() == "decimal(28,2)"
