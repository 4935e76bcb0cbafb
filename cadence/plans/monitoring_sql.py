"""Expected-rows SQL (DuckDB dialect) for the monitoring jobs, over the raw
engagement tables registered as views under their own names."""

# Scored rows with rates, buckets and decoded segment.
SCORED = """
WITH r AS (
  SELECT *,
    CASE WHEN email_sent IS NULL THEN NULL WHEN email_sent = 0 THEN 0.0 ELSE email_opened / email_sent END
      AS email_engagement,
    CASE WHEN meeting_invited IS NULL THEN NULL WHEN meeting_invited = 0 THEN 0.0
         ELSE meeting_attended / meeting_invited END AS meeting_engagement,
    CASE WHEN webinar_invited IS NULL THEN NULL WHEN webinar_invited = 0 THEN 0.0
         ELSE webinar_attended / webinar_invited END AS event_engagement,
    CASE WHEN module_started IS NULL THEN NULL WHEN module_started > 20 THEN 1.0
         ELSE module_started / 20 END AS learning_engagement,
    CASE coalesce(labels, 9999) WHEN 0 THEN 'DIGITAL' WHEN 1 THEN 'NON_DIGITAL' WHEN 2 THEN 'PRO_KNOWLEDGE'
         WHEN 3 THEN 'SELECTIVELY_ENGAGED' WHEN 9999 THEN 'NOT_ENGAGED' END AS segment
  FROM engagement_scored
),
s AS (
  SELECT *,
    CASE WHEN email_engagement = 0 THEN 'No' WHEN email_engagement > 0 AND email_engagement <= 0.25 THEN 'Low'
         WHEN email_engagement > 0.25 AND email_engagement <= 0.5 THEN 'Medium'
         WHEN email_engagement > 0.5 AND email_engagement <= 0.75 THEN 'AboveAverage'
         WHEN email_engagement > 0.75 AND email_engagement < 1 THEN 'High'
         WHEN email_engagement = 1 THEN '100_prcnt' END AS email_bucket,
    CASE WHEN learning_engagement = 0 THEN '0.0' WHEN learning_engagement > 0 AND learning_engagement <= 1
         THEN '>0.0 - 1.0' END AS learning_bucket,
    CASE WHEN meeting_engagement = 0 THEN '0.0' WHEN meeting_engagement > 0 AND meeting_engagement <= 1
         THEN '>0.0 - 1.0' END AS meeting_bucket,
    CASE WHEN event_engagement = 0 THEN '0.0' WHEN event_engagement > 0 AND event_engagement <= 1
         THEN '>0.0 - 1.0' END AS event_bucket
  FROM r
),
profile AS (
  SELECT segment, count(*) AS size, min(email_sent) AS min_email_sent,
    round_even(count(*) FILTER (WHERE email_engagement IS NOT NULL AND email_engagement <> 0
                                AND email_engagement <> 1)::DOUBLE / count(*) * 100.0 * 100, 0) / 100 AS email_pct,
    round_even(count(*) FILTER (WHERE email_engagement = 1)::DOUBLE / count(*) * 100.0 * 100, 0) / 100
      AS email_full_pct,
    round_even(count(*) FILTER (WHERE learning_engagement IS NOT NULL AND learning_engagement <> 0)::DOUBLE
               / count(*) * 100.0 * 100, 0) / 100 AS learn_pct,
    round_even(count(*) FILTER (WHERE remote_calls > 0)::DOUBLE / count(*) * 100.0 * 100, 0) / 100 AS remote_pct,
    round_even(count(*) FILTER (WHERE face_to_face_app > 0)::DOUBLE / count(*) * 100.0 * 100, 0) / 100 AS f2f_pct
  FROM s WHERE segment IS NOT NULL GROUP BY segment
),
expected AS (
  SELECT * FROM (VALUES ('DIGITAL'), ('NON_DIGITAL'), ('SELECTIVELY_ENGAGED'), ('PRO_KNOWLEDGE'),
                        ('NOT_ENGAGED')) t(segment)
),
status AS (
  SELECT e.segment,
    CASE WHEN p.size IS NULL THEN NULL
         WHEN e.segment = 'NON_DIGITAL' THEN 'ClusterSize=' || p.size || ',\nREMOTE_CALLS=' || p.remote_pct
              || '%,\nF2F_APP=' || p.f2f_pct || '%,\nEMAIL_ENG=' || p.email_pct || '%,\nLEARNING_ENG='
              || p.learn_pct || '%'
         WHEN e.segment = 'DIGITAL' THEN 'ClusterSize=' || p.size || ',\nEMAIL_ENG=' || p.email_full_pct
              || '%,\nLEARNING_ENG=' || p.learn_pct || '%'
         WHEN e.segment = 'SELECTIVELY_ENGAGED' THEN 'ClusterSize=' || p.size || ',\nMIN_EMAIL_SENT='
              || coalesce(CAST(p.min_email_sent AS VARCHAR), 'nan') || ',\nEMAIL_ENG between 0 to 1='
              || p.email_pct || '%,\nLEARNING_ENG=' || p.learn_pct || '%'
         WHEN e.segment = 'PRO_KNOWLEDGE' THEN 'ClusterSize=' || p.size || ',\nLEARNING_ENG=' || p.learn_pct || '%'
         ELSE 'ClusterSize=' || p.size || ',\nLEARNING_ENG=' || p.learn_pct || '%,\nEMAIL_ENG=' || p.email_pct
              || '%,\nREMOTE_CALLS=' || p.remote_pct || '%,\nF2F_APP=' || p.f2f_pct || '%' END AS characteristics,
    CASE WHEN p.size IS NULL THEN 'not formed'
         WHEN (e.segment IN ('NON_DIGITAL', 'NOT_ENGAGED') AND (p.email_pct > 10 OR p.learn_pct > 10))
           OR (e.segment = 'DIGITAL' AND (p.email_full_pct < 90 OR p.learn_pct > 10))
           OR (e.segment = 'SELECTIVELY_ENGAGED' AND (coalesce(p.min_email_sent < 2, false) OR p.email_pct < 90
                                                      OR p.learn_pct > 10))
           OR (e.segment = 'PRO_KNOWLEDGE' AND p.learn_pct < 90) THEN 'misclassified'
         ELSE 'aligned with train results' END AS status
  FROM expected e LEFT JOIN profile p USING (segment)
),
ind AS (
  SELECT contact_id, segment,
    CAST(learning_bucket IS NOT DISTINCT FROM '0.0' AS INTEGER) AS learn_zero,
    CAST(learning_bucket IS NOT DISTINCT FROM '>0.0 - 1.0' AS INTEGER) AS learn_pos,
    CAST(email_bucket IS NOT DISTINCT FROM 'No' AS INTEGER) AS email_no,
    CAST(email_bucket IS NOT DISTINCT FROM 'Low' AS INTEGER) AS email_low,
    CAST(email_bucket IS NOT DISTINCT FROM 'Medium' AS INTEGER) AS email_medium,
    CAST(email_bucket IS NOT DISTINCT FROM 'AboveAverage' AS INTEGER) AS email_above_average,
    CAST(email_bucket IS NOT DISTINCT FROM 'High' AS INTEGER) AS email_high,
    CAST(email_bucket IS NOT DISTINCT FROM '100_prcnt' AS INTEGER) AS email_full,
    CAST(meeting_bucket IS NOT DISTINCT FROM '>0.0 - 1.0' AS INTEGER) AS meeting_pos,
    CAST(event_bucket IS NOT DISTINCT FROM '>0.0 - 1.0' AS INTEGER) AS event_pos
  FROM s WHERE segment IN ('DIGITAL', 'NON_DIGITAL', 'PRO_KNOWLEDGE', 'SELECTIVELY_ENGAGED')
)
"""

_INDICATORS = ["learn_zero", "learn_pos", "email_no", "email_low", "email_medium", "email_above_average",
               "email_high", "email_full", "meeting_pos", "event_pos"]

ENGAGEMENT_RATES_SQL = SCORED + """
SELECT contact_id, execution_date, email_engagement, meeting_engagement, event_engagement, learning_engagement
FROM s
"""

ENGAGEMENT_BUCKETS_SQL = SCORED + """
SELECT contact_id, execution_date, email_bucket, learning_bucket, meeting_bucket, event_bucket FROM s
"""

SEGMENT_COUNTS_SQL = SCORED + """
SELECT segment, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, segment ASC NULLS LAST) AS INTEGER) AS rank
FROM s GROUP BY segment
"""

SEGMENT_PROFILE_SQL = SCORED + "SELECT * FROM profile"

SEGMENT_STATUS_SQL = SCORED + "SELECT * FROM status"

MODEL_VERDICT_SQL = SCORED + """
SELECT CASE WHEN count(*) FILTER (WHERE status = 'misclassified') > 0 THEN 'Dropped' ELSE 'Stable' END
         AS model_performance,
       CAST(count(*) FILTER (WHERE status = 'misclassified') AS INTEGER) AS misclassified
FROM status
"""

MISSING_INDICATORS_SQL = SCORED + """
SELECT indicator FROM (
  SELECT """ + ", ".join(f"coalesce(max({c}), 0) AS {c}" for c in _INDICATORS) + """ FROM ind
) UNPIVOT (seen FOR indicator IN (""" + ", ".join(_INDICATORS) + """))
WHERE seen = 0
"""

SEGMENT_INDICATORS_SQL = SCORED + """
SELECT contact_id, segment, """ + ",\n".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - min({c}) OVER ())::DOUBLE / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in _INDICATORS) + """
FROM ind
"""

# Silhouette over distinct (vector, segment) groups, weighted by their counts.
SEGMENT_SILHOUETTE_SQL = SCORED + """,
g AS (
  SELECT """ + ", ".join(_INDICATORS) + """, segment, count(*) AS c FROM ind
  GROUP BY """ + ", ".join(_INDICATORS) + """, segment
),
gi AS (SELECT row_number() OVER () AS id, * FROM g),
pair AS (
  SELECT a.id, a.segment, a.c, b.segment AS other, sum(b.c * sqrt(""" + " + ".join(
    f"power(a.{c} - b.{c}, 2)" for c in _INDICATORS) + """)) AS s, sum(b.c) AS n
  FROM gi a, gi b GROUP BY a.id, a.segment, a.c, b.segment
),
per AS (
  SELECT id, c,
    max(CASE WHEN other = segment THEN n END) AS own_n,
    max(CASE WHEN other = segment THEN s / nullif(n - 1, 0) END) AS a,
    min(CASE WHEN other <> segment THEN s / n END) AS b
  FROM pair GROUP BY id, c
),
sc AS (
  SELECT c, CASE WHEN own_n <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                 ELSE (b - a) / greatest(a, b) END AS s FROM per
)
SELECT CASE WHEN (SELECT count(DISTINCT segment) FROM ind) >= 2
            THEN round_even(sum(c * s) / sum(c) * 1000, 0) / 1000 END AS accuracy,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT segment) FROM ind) AS INTEGER) AS segments
FROM sc
"""

MONITORING_BATCH_METADATA_SQL = """
WITH m AS (SELECT max(execution_date) AS d FROM engagement_scored)
SELECT m.d AS execution_date,
       (SELECT max(model_version) FROM engagement_scored WHERE execution_date = m.d) AS model_version,
       strftime(m.d - INTERVAL 180 DAY, '%Y-%m-%d') || ' to ' || strftime(m.d, '%Y-%m-%d') AS month,
       (SELECT CAST(count(*) AS BIGINT) FROM engagement_scored) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM engagement_scored WHERE execution_date < m.d) AS stale_rows
FROM m
"""


def _validation(table: str) -> str:
    counts = ["email_sent", "email_opened", "meeting_invited", "meeting_attended", "webinar_invited",
              "webinar_attended", "module_started", "remote_calls", "face_to_face_app"]
    any_null = " OR ".join(f"{c} IS NULL" for c in counts)
    any_neg = " OR ".join(f"coalesce({c} < 0, false)" for c in counts)
    return f"""
SELECT '{table}' AS table_name, "check", CAST(rows AS BIGINT) AS rows FROM (
  SELECT count(*) FILTER (WHERE {any_null}) AS null_counts,
         count(*) FILTER (WHERE {any_neg}) AS negative_counts,
         count(*) FILTER (WHERE coalesce(email_opened > email_sent, false)
                          OR coalesce(meeting_attended > meeting_invited, false)
                          OR coalesce(webinar_attended > webinar_invited, false)) AS taken_exceeds_offered,
         count(*) FILTER (WHERE labels IS NOT NULL AND labels NOT IN (0, 1, 2, 3, 9999)) AS unknown_label,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
  FROM {table}
) UNPIVOT (rows FOR "check" IN (null_counts, negative_counts, taken_exceeds_offered, unknown_label,
                                repeated_rows))
"""


ENGAGEMENT_INPUT_VALIDATION_SQL = (_validation("engagement_train") + " UNION ALL "
                                   + _validation("engagement_scored"))

SEGMENT_TRANSITIONS_SQL = """
WITH b AS (
  SELECT contact_id, CASE coalesce(labels, 9999) WHEN 0 THEN 'DIGITAL' WHEN 1 THEN 'NON_DIGITAL'
         WHEN 2 THEN 'PRO_KNOWLEDGE' WHEN 3 THEN 'SELECTIVELY_ENGAGED' WHEN 9999 THEN 'NOT_ENGAGED' END AS seg
  FROM engagement_train
),
c AS (
  SELECT contact_id, CASE coalesce(labels, 9999) WHEN 0 THEN 'DIGITAL' WHEN 1 THEN 'NON_DIGITAL'
         WHEN 2 THEN 'PRO_KNOWLEDGE' WHEN 3 THEN 'SELECTIVELY_ENGAGED' WHEN 9999 THEN 'NOT_ENGAGED' END AS seg
  FROM (SELECT DISTINCT * FROM engagement_scored)
)
SELECT b.seg AS baseline_segment, c.seg AS current_segment, CAST(count(*) AS BIGINT) AS contacts
FROM b JOIN c USING (contact_id) GROUP BY b.seg, c.seg
"""

_FEATURES = ["remote_calls", "face_to_face_app", "email_sent", "webinar_invited", "module_started",
             "meeting_invited", "email_engagement", "learning_engagement", "event_engagement",
             "meeting_engagement"]

# Long (feature, side, value) table of both sides, nulls dropped.
LONG_VALUES = SCORED + """,
long AS (
  SELECT feature, 'baseline' AS side, value FROM (
    SELECT """ + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in _FEATURES) + """ FROM engagement_train
  ) UNPIVOT (value FOR feature IN (""" + ", ".join(_FEATURES) + """))
  UNION ALL
  SELECT feature, 'current' AS side, value FROM (
    SELECT """ + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in _FEATURES) + """ FROM r
  ) UNPIVOT (value FOR feature IN (""" + ", ".join(_FEATURES) + """))
),
stats AS (
  SELECT feature, count(*) FILTER (WHERE side = 'baseline') AS nb, count(*) FILTER (WHERE side = 'current') AS nc,
         CASE WHEN min(value) = max(value) THEN 1 ELSE CAST(ceil(log2(count(*)) + 1) AS INTEGER) END AS k,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long GROUP BY feature
),
edges AS (
  SELECT feature, nb, nc, k, bin,
         CASE WHEN bin - 1 >= k THEN hi ELSE (bin - 1) * ((hi - lo) / k) + lo END AS lower,
         CASE WHEN bin >= k THEN hi ELSE bin * ((hi - lo) / k) + lo END AS upper
  FROM stats, range(1, 1000) t(bin) WHERE bin <= k
),
hist AS (
  SELECT e.feature, e.bin, e.lower, e.upper, e.nb, e.nc,
         count(l.value) FILTER (WHERE l.side = 'baseline') AS baseline_count,
         count(l.value) FILTER (WHERE l.side = 'current') AS current_count
  FROM edges e LEFT JOIN long l
    ON l.feature = e.feature AND l.value >= e.lower AND (l.value < e.upper OR (e.bin = e.k AND l.value <= e.upper))
  GROUP BY e.feature, e.bin, e.lower, e.upper, e.nb, e.nc
),
shares AS (
  SELECT feature, bin, baseline_count / nb AS p0, current_count / nc AS q0 FROM hist
),
floored AS (
  SELECT feature, bin,
    CASE WHEN p0 = 0 THEN (CASE WHEN min(p0) FILTER (WHERE p0 > 0) OVER w <= 0.0001
                                THEN min(p0) FILTER (WHERE p0 > 0) OVER w / 1e6 ELSE 0.0001 END) ELSE p0 END AS p1,
    CASE WHEN q0 = 0 THEN (CASE WHEN min(q0) FILTER (WHERE q0 > 0) OVER w <= 0.0001
                                THEN min(q0) FILTER (WHERE q0 > 0) OVER w / 1e6 ELSE 0.0001 END) ELSE q0 END AS q1
  FROM shares WINDOW w AS (PARTITION BY feature)
),
kl AS (
  SELECT feature, sum(p * ln(p / q)) AS kl FROM (
    SELECT feature, p1 / sum(p1) OVER (PARTITION BY feature) AS p, q1 / sum(q1) OVER (PARTITION BY feature) AS q
    FROM floored) GROUP BY feature
),
vc AS (
  SELECT feature, value, count(*) FILTER (WHERE side = 'baseline') AS cb,
         count(*) FILTER (WHERE side = 'current') AS cc
  FROM long GROUP BY feature, value
),
cum AS (
  SELECT v.feature, s.nb, s.nc,
         abs(sum(cb) OVER w / s.nb - sum(cc) OVER w / s.nc) AS gap
  FROM vc v JOIN stats s USING (feature)
  WINDOW w AS (PARTITION BY v.feature ORDER BY v.value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ks AS (SELECT feature, max(gap) AS d, any_value(nb) AS nb, any_value(nc) AS nc FROM cum GROUP BY feature),
ksp AS (
  SELECT feature, d, nb, nc, d * sqrt(nb * nc / (nb + nc)) AS lam FROM ks
),
ksv AS (
  SELECT feature, d, nb, nc,
         CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
           SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)) FROM range(1, 101) t(k)
         ), 0.0), 1.0) END AS p
  FROM ksp
)
"""

FEATURE_HISTOGRAMS_SQL = LONG_VALUES + """
SELECT feature, CAST(bin AS INTEGER) AS bin, lower, upper, CAST(baseline_count AS BIGINT) AS baseline_count,
       CAST(current_count AS BIGINT) AS current_count
FROM hist
"""

KL_DRIFT_SQL = LONG_VALUES + """
SELECT feature, round_even(kl * 10000, 0) / 10000 AS kl_divergence FROM kl
"""

KS_DRIFT_SQL = LONG_VALUES + """
SELECT feature, d, round_even(p * 10000, 0) / 10000 AS ks_p_value, CAST(nb AS BIGINT) AS n_baseline,
       CAST(nc AS BIGINT) AS n_current
FROM ksv
"""

DRIFT_REPORT_SQL = LONG_VALUES + """
SELECT feature, round_even(kl * 10000, 0) / 10000 AS kl_divergence, round_even(p * 10000, 0) / 10000 AS ks_p_value,
       CASE WHEN round_even(p * 10000, 0) / 10000 < 0.05 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS drift
FROM kl JOIN ksv USING (feature)
"""

# Contacts with the same combination of buckets: those without a bucket and those whose bucket has no indicator are alike.
_ALIKE = """
  coalesce(CASE WHEN {e} = 0 THEN 0 WHEN {e} > 0 AND {e} <= 0.25 THEN 1 WHEN {e} > 0.25 AND {e} <= 0.5 THEN 2
                WHEN {e} > 0.5 AND {e} <= 0.75 THEN 3 WHEN {e} > 0.75 AND {e} < 1 THEN 4 WHEN {e} = 1 THEN 5 END, -1) AS email,
  coalesce(CASE WHEN learning_engagement = 0 THEN 0 WHEN learning_engagement > 0 AND learning_engagement <= 1 THEN 1 END, -1) AS learning,
  coalesce(meeting_engagement > 0 AND meeting_engagement <= 1, false) AS meeting,
  coalesce(event_engagement > 0 AND event_engagement <= 1, false) AS event
""".format(e="email_engagement")

SEGMENT_LABEL_CHECK_SQL = SCORED + """,
trained AS (
  SELECT CASE labels WHEN 0 THEN 'DIGITAL' WHEN 1 THEN 'NON_DIGITAL' WHEN 2 THEN 'PRO_KNOWLEDGE' WHEN 3 THEN 'SELECTIVELY_ENGAGED' END
           AS segment, """ + _ALIKE + """ FROM engagement_train WHERE labels IN (0, 1, 2, 3)
),
counts AS (SELECT email, learning, meeting, event, segment, count(*) AS n FROM trained GROUP BY ALL),
best AS (
  SELECT email, learning, meeting, event, segment AS expected_segment, sum(n) OVER vector AS alike
  FROM counts WINDOW vector AS (PARTITION BY email, learning, meeting, event)
  QUALIFY row_number() OVER (PARTITION BY email, learning, meeting, event ORDER BY n DESC, segment) = 1
),
contacts AS (
  SELECT DISTINCT contact_id, execution_date, segment, """ + _ALIKE + """ FROM s
  WHERE segment IN ('DIGITAL', 'NON_DIGITAL', 'PRO_KNOWLEDGE', 'SELECTIVELY_ENGAGED')
)
SELECT c.contact_id, c.execution_date, c.segment, b.expected_segment, CAST(coalesce(b.alike, 0) AS BIGINT) AS alike_contacts,
       CAST(coalesce(o.n, 0) AS BIGINT) AS alike_in_segment
FROM contacts c LEFT JOIN best b USING (email, learning, meeting, event)
LEFT JOIN counts o ON (o.email, o.learning, o.meeting, o.event, o.segment) = (c.email, c.learning, c.meeting, c.event, c.segment)
"""

ORACLE_SQL = {
    "segment_label_check": SEGMENT_LABEL_CHECK_SQL,
    "engagement_rates": ENGAGEMENT_RATES_SQL,
    "engagement_buckets": ENGAGEMENT_BUCKETS_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
    "segment_profile": SEGMENT_PROFILE_SQL,
    "segment_status": SEGMENT_STATUS_SQL,
    "model_verdict": MODEL_VERDICT_SQL,
    "missing_indicators": MISSING_INDICATORS_SQL,
    "segment_indicators": SEGMENT_INDICATORS_SQL,
    "segment_silhouette": SEGMENT_SILHOUETTE_SQL,
    "monitoring_batch_metadata": MONITORING_BATCH_METADATA_SQL,
    "engagement_input_validation": ENGAGEMENT_INPUT_VALIDATION_SQL,
    "segment_transitions": SEGMENT_TRANSITIONS_SQL,
    "feature_histograms": FEATURE_HISTOGRAMS_SQL,
    "kl_drift": KL_DRIFT_SQL,
    "ks_drift": KS_DRIFT_SQL,
    "drift_report": DRIFT_REPORT_SQL,
}
