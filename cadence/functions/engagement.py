"""Engagement rates, buckets and segment codes of the segmentation model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment code -> name, as the segmentation model writes its labels.
# A null label means "not engaged" and is read as code 9999.
SEGMENT_CODES = {
    0: "DIGITAL",
    1: "NON_DIGITAL",
    2: "PRO_KNOWLEDGE",
    3: "SELECTIVELY_ENGAGED",
    9999: "NOT_ENGAGED",
}
# The five segments every report shows, in report order.
EXPECTED_SEGMENTS = ["DIGITAL", "NON_DIGITAL", "SELECTIVELY_ENGAGED", "PRO_KNOWLEDGE", "NOT_ENGAGED"]
# Segments that take part in the silhouette (everything but not engaged).
ENGAGED_SEGMENTS = ["DIGITAL", "NON_DIGITAL", "PRO_KNOWLEDGE", "SELECTIVELY_ENGAGED"]

# Email bucket labels, from "no engagement" to "every email opened".
EMAIL_BUCKETS = ["No", "Low", "Medium", "AboveAverage", "High", "100_prcnt"]
# Two-way bucket labels for learning, meeting and event rates.
ZERO_BUCKET = "0.0"
POSITIVE_BUCKET = ">0.0 - 1.0"

# (rate column, offered count, taken count) for the three ratio rates.
RATE_SOURCES = [
    ("email_engagement", "email_sent", "email_opened"),
    ("meeting_engagement", "meeting_invited", "meeting_attended"),
    ("event_engagement", "webinar_invited", "webinar_attended"),
]
LEARNING_CAP = 20


def engagement_rate(offered: Column, taken: Column) -> Column:
    """taken / offered; 0 when nothing was offered; never clamped.

    Null when ``offered`` is null, or when ``taken`` is null beside a
    non-zero ``offered``.
    """
    return (F.when(offered.isNull(), F.lit(None).cast("double"))
             .when(offered == 0, F.lit(0.0))
             .otherwise(taken.cast("double") / offered.cast("double")))


def capped_rate(n: Column, cap: int = LEARNING_CAP) -> Column:
    """1 above ``cap``, else n / cap; null stays null."""
    return (F.when(n.isNull(), F.lit(None).cast("double"))
             .when(n > cap, F.lit(1.0))
             .otherwise(n.cast("double") / F.lit(float(cap))))


def with_engagement_rates(df):
    """Add the four engagement rates from the nine counts."""
    cols = {rate: engagement_rate(F.col(offered), F.col(taken))
            for rate, offered, taken in RATE_SOURCES}
    cols["learning_engagement"] = capped_rate(F.col("module_started"))
    return df.withColumns(cols)


def bucket_six(v: Column) -> Column:
    """Email bucket: 0 No; (0, .25] Low; (.25, .5] Medium; (.5, .75]
    AboveAverage; (.75, 1) High; 1 100_prcnt; anything else null."""
    return (F.when(v == 0, F.lit("No"))
             .when((v > 0) & (v <= 0.25), F.lit("Low"))
             .when((v > 0.25) & (v <= 0.5), F.lit("Medium"))
             .when((v > 0.5) & (v <= 0.75), F.lit("AboveAverage"))
             .when((v > 0.75) & (v < 1), F.lit("High"))
             .when(v == 1, F.lit("100_prcnt")))


def bucket_two(v: Column) -> Column:
    """0 -> '0.0'; (0, 1] -> '>0.0 - 1.0'; anything else null."""
    return (F.when(v == 0, F.lit(ZERO_BUCKET))
             .when((v > 0) & (v <= 1), F.lit(POSITIVE_BUCKET)))


def decode_segment(label: Column) -> Column:
    """Segment name of a label code; null label -> NOT_ENGAGED; unknown -> null."""
    code = F.coalesce(label.cast("long"), F.lit(9999))
    expr = None
    for k, name in SEGMENT_CODES.items():
        expr = (F.when(code == k, F.lit(name)) if expr is None
                else expr.when(code == k, F.lit(name)))
    return expr


def with_buckets(df):
    """Add email, learning, meeting and event buckets from the rates."""
    return df.withColumns({
        "email_bucket": bucket_six(F.col("email_engagement")),
        "learning_bucket": bucket_two(F.col("learning_engagement")),
        "meeting_bucket": bucket_two(F.col("meeting_engagement")),
        "event_bucket": bucket_two(F.col("event_engagement")),
    })


# The ten 0/1 indicators the silhouette uses: (name, bucket column, bucket).
INDICATORS = [
    ("learn_zero", "learning_bucket", ZERO_BUCKET),
    ("learn_pos", "learning_bucket", POSITIVE_BUCKET),
    ("email_no", "email_bucket", "No"),
    ("email_low", "email_bucket", "Low"),
    ("email_medium", "email_bucket", "Medium"),
    ("email_above_average", "email_bucket", "AboveAverage"),
    ("email_high", "email_bucket", "High"),
    ("email_full", "email_bucket", "100_prcnt"),
    ("meeting_pos", "meeting_bucket", POSITIVE_BUCKET),
    ("event_pos", "event_bucket", POSITIVE_BUCKET),
]
INDICATOR_NAMES = [name for name, _, _ in INDICATORS]


def with_indicators(df):
    """One-hot the buckets into the ten indicators; a null bucket sets none."""
    return df.withColumns({
        name: F.col(col).eqNullSafe(F.lit(value)).cast("int")
        for name, col, value in INDICATORS
    })
