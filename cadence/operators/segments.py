"""Segment quality of the engagement segmentation: profiles, business rules,
the silhouette of the bucket indicators and their principal components.

The silhouette is exact at any row count: the ten scaled 0/1 indicators
take at most 3 * 7 * 2 * 2 = 84 distinct vectors (learning: zero, positive
or neither; email: six buckets or none; meeting and event: positive or
not), so rows are first grouped by (vector, segment) with counts, and the
pairwise distances are taken between those at most 336 groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.engagement import (
    ENGAGED_SEGMENTS, EXPECTED_SEGMENTS, INDICATOR_NAMES, decode_segment,
    with_buckets, with_engagement_rates, with_indicators)
from cadence.functions.numeric import round_half_even

MAX_GROUPS = 10_000


def with_segment(df: DataFrame) -> DataFrame:
    return df.withColumn("segment", decode_segment(F.col("labels")))


def prepared(scored: DataFrame) -> DataFrame:
    """Rates, buckets and decoded segment on the scored rows."""
    return with_segment(with_buckets(with_engagement_rates(scored)))


def segment_counts(df: DataFrame) -> DataFrame:
    """Rows per decoded segment (null for unknown codes), share and rank."""
    counts = df.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))
    # The grouped table has at most six rows, so a global window is cheap.
    everything = Window.partitionBy()
    order = Window.orderBy(F.desc("rows"), F.asc_nulls_last("segment"))
    return counts.select("segment", "rows",
                         (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
                         F.row_number().over(order).cast("int").alias("rank"))


def _pct(cond):
    return round_half_even(F.count_if(cond).cast("double") / F.count(F.lit(1)) * F.lit(100.0), 2)


def segment_profile(df: DataFrame) -> DataFrame:
    """Per segment: size, fewest emails sent and the five percentages the rules test."""
    email = F.col("email_engagement")
    learn = F.col("learning_engagement")
    return (df.where(F.col("segment").isNotNull()).groupBy("segment")
            .agg(F.count(F.lit(1)).alias("size"),
                 F.min("email_sent").alias("min_email_sent"),
                 _pct(email.isNotNull() & (email != 0) & (email != 1)).alias("email_pct"),
                 _pct(email == 1).alias("email_full_pct"),
                 _pct(learn.isNotNull() & (learn != 0)).alias("learn_pct"),
                 _pct(F.col("remote_calls") > 0).alias("remote_pct"),
                 _pct(F.col("face_to_face_app") > 0).alias("f2f_pct")))


# Business rules per segment: (fields of the characteristics text after
# ClusterSize, as (label, profile column, is a percentage)), and the
# condition under which the segment counts as misclassified.
RULES = {
    "NON_DIGITAL": ([("REMOTE_CALLS", "remote_pct", True), ("F2F_APP", "f2f_pct", True),
                     ("EMAIL_ENG", "email_pct", True), ("LEARNING_ENG", "learn_pct", True)],
                    lambda c: (c("email_pct") > 10) | (c("learn_pct") > 10)),
    "DIGITAL": ([("EMAIL_ENG", "email_full_pct", True), ("LEARNING_ENG", "learn_pct", True)],
                lambda c: (c("email_full_pct") < 90) | (c("learn_pct") > 10)),
    "SELECTIVELY_ENGAGED": ([("MIN_EMAIL_SENT", "min_email_sent", False),
                             ("EMAIL_ENG between 0 to 1", "email_pct", True),
                             ("LEARNING_ENG", "learn_pct", True)],
                            lambda c: (F.coalesce(c("min_email_sent") < 2, F.lit(False)))
                            | (c("email_pct") < 90) | (c("learn_pct") > 10)),
    "PRO_KNOWLEDGE": ([("LEARNING_ENG", "learn_pct", True)],
                      lambda c: c("learn_pct") < 90),
    "NOT_ENGAGED": ([("LEARNING_ENG", "learn_pct", True), ("EMAIL_ENG", "email_pct", True),
                     ("REMOTE_CALLS", "remote_pct", True), ("F2F_APP", "f2f_pct", True)],
                    lambda c: (c("email_pct") > 10) | (c("learn_pct") > 10)),
}


def segment_status(profile: DataFrame) -> DataFrame:
    """Status and characteristics text of each of the five expected segments.

    Segments with no rows are 'not formed' with null characteristics.
    """
    spark = profile.sparkSession
    expected = spark.createDataFrame([(s,) for s in EXPECTED_SEGMENTS], "segment string")
    joined = expected.join(F.broadcast(profile), "segment", "left")
    text = None
    status = None
    for seg, (fields, rule) in RULES.items():
        parts = [F.concat(F.lit("ClusterSize="), F.col("size").cast("string"))]
        for label, col, pct in fields:
            value = (F.col(col).cast("double").cast("string") if pct
                     else F.coalesce(F.col(col).cast("string"), F.lit("nan")))
            parts.append(F.concat(F.lit(f"{label}="), value, F.lit("%" if pct else "")))
        seg_text = F.concat_ws(",\n", *parts)
        seg_status = F.when(rule(F.col), F.lit("misclassified")).otherwise(F.lit("aligned with train results"))
        is_seg = F.col("segment") == seg
        text = F.when(is_seg, seg_text) if text is None else text.when(is_seg, seg_text)
        status = F.when(is_seg, seg_status) if status is None else status.when(is_seg, seg_status)
    formed = F.col("size").isNotNull()
    return joined.select("segment",
                         F.when(formed, text).alias("characteristics"),
                         F.when(formed, status).otherwise(F.lit("not formed")).alias("status"))


def model_verdict(status: DataFrame) -> DataFrame:
    """'Dropped' if any segment is misclassified, else 'Stable'."""
    return status.agg(F.count_if(F.col("status") == "misclassified").cast("int").alias("misclassified")) \
        .select(F.when(F.col("misclassified") > 0, F.lit("Dropped")).otherwise(F.lit("Stable"))
                .alias("model_performance"), "misclassified")


def encode_labels(df: DataFrame, col: str = "segment", out: str = "label_index") -> DataFrame:
    """Segment names to 0..k-1 in sorted order (MLlib StringIndexer, alphabetical)."""
    from pyspark.ml.feature import StringIndexer

    indexer = StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc", handleInvalid="keep")
    return indexer.fit(df).transform(df)


def filter_segments(df: DataFrame, include: list[str] | None = None,
                    exclude: list[str] | None = None) -> DataFrame:
    """Keep the listed segments, or leave the listed ones out."""
    if include is not None:
        df = df.where(F.col("segment").isin(include))
    if exclude is not None:
        df = df.where(~F.col("segment").isin(exclude) | F.col("segment").isNull())
    return df


def engaged_rows(scored_prepared: DataFrame) -> DataFrame:
    return with_indicators(scored_prepared.where(F.col("segment").isin(ENGAGED_SEGMENTS)))


def min_max_scaled(df: DataFrame, cols: list[str]) -> DataFrame:
    """(v - min) / (max - min) per column over all rows; 0 for a constant column.

    The minima and maxima come from one aggregation (two numbers per column).
    """
    stats = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                   *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None or hi == lo:
            out[c] = F.lit(0.0)
        else:
            out[c] = (F.col(c) - F.lit(lo)).cast("double") / F.lit(float(hi - lo))
    return df.withColumns(out)


def segment_indicators(scored_prepared: DataFrame) -> DataFrame:
    rows = engaged_rows(scored_prepared)
    return min_max_scaled(rows, INDICATOR_NAMES).select(
        "contact_id", "segment", *[F.col(c).cast("double").alias(c) for c in INDICATOR_NAMES])


def missing_indicators(scored_prepared: DataFrame) -> DataFrame:
    """Indicators that are 0 on every engaged row (all ten when there are none)."""
    rows = engaged_rows(scored_prepared)
    seen = rows.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in INDICATOR_NAMES])
    stacked = seen.unpivot([], INDICATOR_NAMES, "indicator", "seen")
    return stacked.where(F.col("seen") == 0).select("indicator")


def silhouette(df: DataFrame, cols: list[str], label: str = "segment", places: int = 3) -> DataFrame:
    """Mean Euclidean silhouette, rounded half-even; null with fewer than two labels.

    Rows are grouped by (vector, label) first; the groups (bounded for
    indicator data, checked against MAX_GROUPS otherwise) are shipped to
    every group row through one scalar subquery, and each row's mean
    distance to every label is a weighted sum over them.
    """
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    grouped = df.groupBy(vec.alias("v"), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("c"))
    n_groups = grouped.count()
    if n_groups > MAX_GROUPS:
        raise ValueError(f"silhouette needs few distinct vectors; found {n_groups} (limit {MAX_GROUPS})")
    # One row holding every group (bounded above), joined to each group row.
    everything = (grouped.agg(F.collect_list(F.struct("v", "label", "c")).alias("g"),
                              F.collect_set("label").alias("labels"))
                  .withColumn("key", F.lit(0)))
    allg, labels = F.col("g"), F.col("labels")

    def dist(u):
        return F.sqrt(F.aggregate(F.zip_with(F.col("v"), u, lambda p, q: (p - q) * (p - q)),
                                  F.lit(0.0), lambda acc, d: acc + d))

    per_label = F.transform(labels, lambda lab: F.struct(
        lab.alias("label"),
        F.aggregate(F.filter(allg, lambda e: e["label"] == lab), F.lit(0.0),
                    lambda acc, e: acc + e["c"].cast("double") * dist(e["v"])).alias("s"),
        F.aggregate(F.filter(allg, lambda e: e["label"] == lab), F.lit(0).cast("long"),
                    lambda acc, e: acc + e["c"]).alias("n")))
    scored = (grouped.withColumn("key", F.lit(0)).join(F.broadcast(everything), "key")
              .withColumn("pl", per_label))
    own = F.filter("pl", lambda e: e["label"] == F.col("label"))[0]
    others = F.filter("pl", lambda e: (e["label"] != F.col("label")) & (e["n"] > 0))
    a = own["s"] / (own["n"] - 1)
    b = F.array_min(F.transform(others, lambda e: e["s"] / e["n"]))
    s = (F.when(own["n"] <= 1, F.lit(0.0))
          .when((a == 0) & (b == 0), F.lit(0.0))
          .otherwise((b - a) / F.greatest(a, b)))
    per = scored.select("c", "label", s.alias("s"))
    return per.agg(
        F.sum(F.col("c") * F.col("s")).alias("ws"), F.sum("c").alias("rows"),
        F.count_distinct("label").cast("int").alias("segments")
    ).select(F.when(F.col("segments") >= 2, round_half_even(F.col("ws") / F.col("rows"), places))
             .alias("accuracy"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "segments")


def pca_components(df: DataFrame, cols: list[str], k: int = 2):
    """Means and the top-k principal axes of the population covariance.

    One aggregation of sums and cross-products; the d x d eigenproblem is
    solved on the driver. Each axis is unit length, signed so that its
    largest-magnitude loading is positive (the first such on ties).
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    n = row["n"] or 0
    if n == 0:
        return np.zeros(d), np.zeros((k, d))
    mean = np.array([row[f"s{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        big = int(np.argmax(np.abs(v) >= np.max(np.abs(v)) - 1e-12))
        comps.append(v if v[big] > 0 else -v)
    return mean, np.array(comps)


def pca_project(df: DataFrame, cols: list[str], k: int = 2) -> DataFrame:
    mean, comps = pca_components(df, cols, k)
    proj = {}
    for m in range(k):
        expr = F.lit(0.0)
        for i, c in enumerate(cols):
            expr = expr + (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(comps[m, i]))
        proj[f"pc{m + 1}"] = expr
    return df.withColumns(proj)


def label_check(baseline: DataFrame, scored: DataFrame) -> DataFrame:
    """Each scored contact's segment beside the one that most baseline contacts with the same ten indicators have.

    Both tables hold buckets and segments; only engaged rows count, and copies of
    a scored row count once. Ties go to the first segment by name. The baseline is
    counted per combination of indicators first, of which there are at most 84.
    """
    counts = (with_indicators(baseline.where(F.col("segment").isin(ENGAGED_SEGMENTS)))
              .groupBy(*INDICATOR_NAMES, "segment").agg(F.count(F.lit(1)).alias("n")))
    alike = counts.groupBy(*INDICATOR_NAMES).agg(
        F.sum("n").alias("alike_contacts"),
        F.min(F.struct((-F.col("n")).alias("order"), "segment"))["segment"].alias("expected_segment"),
        F.map_from_entries(F.collect_list(F.struct("segment", "n"))).alias("by_segment"))
    rows = with_indicators(scored.where(F.col("segment").isin(ENGAGED_SEGMENTS)).dropDuplicates(["contact_id", "execution_date"]))
    return rows.join(F.broadcast(alike), INDICATOR_NAMES, "left").select(
        "contact_id", "execution_date", "segment", "expected_segment",
        F.coalesce("alike_contacts", F.lit(0)).cast("long").alias("alike_contacts"),
        F.coalesce(F.try_element_at("by_segment", F.col("segment")), F.lit(0)).cast("long").alias("alike_in_segment"))
