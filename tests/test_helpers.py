"""The small table helpers: column conformance, feed union, preview, filter
audit, label encoding and segment filters."""

import pytest
from pyspark.sql import functions as F

from cadence.operators import common, segments


def test_conform_renames_drops_and_orders(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a bigint, b string, c double")
    out = common.conform(df, rename={"a": "id"}, drop=["c"], order=["b", "id"])
    assert out.columns == ["b", "id"] and out.first()["id"] == 1
    with pytest.raises(ValueError):
        common.conform(df, order=["missing"])


def test_union_feeds_fills_missing_columns(spark):
    eu = spark.createDataFrame([("EU", 1)], "feed string, n bigint")
    la = spark.createDataFrame([("LA", 2, "x")], "feed string, n bigint, extra string")
    rows = sorted(tuple(r) for r in common.union_feeds(eu, la).collect())
    assert rows == [("EU", 1, None), ("LA", 2, "x")]


def test_preview_orders_with_nulls_last(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "v bigint")
    assert [r["v"] for r in common.preview(df, ["v"], n=3).collect()] == [1, 2, 3]


def test_filter_audit_counts(spark):
    df = spark.createDataFrame([(1,), (5,), (None,), (7,)], "v bigint")
    row = common.filter_audit(df, F.col("v") > 2).first()
    assert (row["rows_before"], row["rows_kept"], row["rows_dropped"]) == (4, 2, 2)


def test_encode_labels_sorted_and_segment_filters(spark):
    df = spark.createDataFrame([("NON_DIGITAL",), ("DIGITAL",), ("NOT_ENGAGED",), (None,)], "segment string")
    idx = {r["segment"]: r["label_index"] for r in segments.encode_labels(df).collect()}
    assert idx["DIGITAL"] == 0.0 and idx["NON_DIGITAL"] == 1.0 and idx["NOT_ENGAGED"] == 2.0
    kept = [r["segment"] for r in segments.filter_segments(df, exclude=["NOT_ENGAGED"]).collect()]
    assert sorted(kept, key=str) == ["DIGITAL", "NON_DIGITAL", None]
    only = [r["segment"] for r in segments.filter_segments(df, include=["DIGITAL"]).collect()]
    assert only == ["DIGITAL"]
