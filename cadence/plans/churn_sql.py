"""Expected-rows SQL (DuckDB dialect) for the churn and feed-audit jobs.

Each constant states, over the raw tables registered as views under their
own names, what the Spark job of the same name returns for the default run
date (2024-07-22, so lines before 2024-07-01 count). Tests run both and
compare the rows.
"""

# Shared stages: tenant tokens, tenant-filtered lines, closed months,
# invoices, ledger and observation end.
LEDGER_STAGES = """
WITH tok AS (
  SELECT tenant, route_order, t AS country
  FROM (SELECT tenant, route_order, unnest(string_split(countries, ' ')) AS t FROM tenant_countries)
  WHERE t <> ''
),
on_list AS (
  SELECT l.* FROM invoice_lines l
  WHERE EXISTS (SELECT 1 FROM tok WHERE tok.tenant = l.feed AND tok.country = l.country)
),
closed AS (SELECT * FROM on_list WHERE bill_date < DATE '2024-07-01'),
invoices AS (
  SELECT country, customer_id, bill_number, max(bill_date) AS bill_date,
         CAST(coalesce(sum(net_sales_amount), 0) AS DECIMAL(28,2)) AS net_sales_amount,
         CAST(coalesce(sum(net_sales_units), 0) AS BIGINT) AS net_sales_units
  FROM closed WHERE customer_id IS NOT NULL AND bill_number IS NOT NULL
  GROUP BY country, customer_id, bill_number
),
ledger AS (
  SELECT country, customer_id, bill_date,
         CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS net_sales_amount,
         CAST(sum(net_sales_units) AS BIGINT) AS net_sales_units
  FROM invoices WHERE net_sales_amount > 0 GROUP BY country, customer_id, bill_date
),
obs AS (SELECT max(bill_date) AS obs_end FROM ledger),
gaps AS (
  SELECT country, customer_id, bill_date,
         lag(bill_date) OVER w AS previous_bill_date,
         date_diff('day', lag(bill_date) OVER w, bill_date) AS gap_days
  FROM ledger WINDOW w AS (PARTITION BY customer_id ORDER BY bill_date, country)
),
weekly AS (
  SELECT customer_id, date_trunc('week', bill_date) AS week, sum(net_sales_amount) AS amount
  FROM ledger GROUP BY customer_id, date_trunc('week', bill_date)
),
rfm AS (
  SELECT customer_id,
         CAST(count(*) - 1 AS BIGINT) AS frequency,
         CAST(date_diff('day', min(week), max(week)) // 7 AS BIGINT) AS recency,
         CAST(date_diff('day', min(week), (SELECT date_trunc('week', obs_end) FROM obs)) // 7 AS BIGINT) AS tenure,
         CAST(sum(amount) - arg_min(amount, week) AS DECIMAL(38,2)) AS rest
  FROM weekly GROUP BY customer_id
)
"""

INVOICE_TOTALS_SQL = LEDGER_STAGES + "SELECT * FROM invoices"

REJECTED_INVOICES_SQL = LEDGER_STAGES + "SELECT * FROM invoices WHERE net_sales_amount <= 0"

DAILY_LEDGER_SQL = LEDGER_STAGES + "SELECT * FROM ledger"

# Ledger days before and after the lines loaded since 1 July 2024.
LEDGER_RESTATEMENT_SQL = LEDGER_STAGES + """,
old_invoices AS (
  SELECT country, customer_id, max(bill_date) AS bill_date, sum(net_sales_amount) AS amount, coalesce(sum(net_sales_units), 0) AS units
  FROM closed WHERE customer_id IS NOT NULL AND bill_number IS NOT NULL AND loaded_at < TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY country, customer_id, bill_number HAVING sum(net_sales_amount) > 0
),
old_ledger AS (
  SELECT country, customer_id, bill_date, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_before, CAST(sum(units) AS BIGINT) AS units_before
  FROM old_invoices GROUP BY country, customer_id, bill_date
)
SELECT country, customer_id, bill_date, amount_before, units_before, net_sales_amount AS amount_after, net_sales_units AS units_after
FROM old_ledger FULL JOIN ledger USING (country, customer_id, bill_date)
WHERE amount_before IS DISTINCT FROM net_sales_amount OR units_before IS DISTINCT FROM net_sales_units
"""

CUSTOMER_RETENTION_COHORTS_SQL = LEDGER_STAGES + """,
cohorts AS (SELECT customer_id, date_trunc('month', min(bill_date)) AS cohort_month FROM ledger GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
calendar AS (
  SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, (SELECT obs_end FROM obs)) + 1)) AS months_since FROM sizes
),
bought AS (
  SELECT cohort_month, date_diff('month', cohort_month, bill_date) AS months_since,
         count(DISTINCT customer_id) AS customers, sum(net_sales_amount) AS amount
  FROM ledger JOIN cohorts USING (customer_id) GROUP BY ALL
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, months_since, cohort_size, coalesce(customers, 0) AS customers,
       coalesce(customers, 0) / cohort_size AS retention, CAST(coalesce(amount, 0) AS DECIMAL(28,2)) AS amount
FROM calendar LEFT JOIN bought USING (cohort_month, months_since)
"""

CUSTOMER_SOURCE_IDS_SQL = LEDGER_STAGES + """
SELECT country, customer_id,
       coalesce(list_sort(list(DISTINCT source_customer_id) FILTER (WHERE source_customer_id IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS source_customer_ids
FROM on_list WHERE customer_id IS NOT NULL GROUP BY country, customer_id
"""

LEDGER_STAGE_COUNTS_SQL = LEDGER_STAGES + """
SELECT 'tenant_filter' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM on_list
UNION ALL SELECT 'cutoff', count(*) FROM closed
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'dropped_invoices', count(*) FROM invoices WHERE net_sales_amount <= 0
UNION ALL SELECT 'ledger', count(*) FROM ledger
UNION ALL SELECT 'rfm', count(*) FROM rfm
UNION ALL SELECT 'repeat', count(*) FROM rfm WHERE frequency > 0
UNION ALL SELECT 'eligible', count(*) FROM rfm WHERE frequency > 2 AND recency >= 12
"""

LAST_SEEN_SQL = LEDGER_STAGES + """
SELECT customer_id, max(bill_date) AS last_purchase_date,
       date_diff('day', max(bill_date), (SELECT obs_end FROM obs)) / 7.0 AS last_seen_since_in_weeks
FROM ledger GROUP BY customer_id
"""

PURCHASE_GAPS_SQL = LEDGER_STAGES + """
SELECT country, customer_id, bill_date, previous_bill_date, CAST(gap_days AS INTEGER) AS gap_days,
       round_even(gap_days * 1000.0 / 7, 0) / 1000 AS gap_weeks
FROM gaps
"""

PURCHASE_CADENCE_SQL = LEDGER_STAGES + """
SELECT customer_id,
       CASE WHEN count(gap_days) > 0 THEN
         round_even(sum(round_even(gap_days * 1000.0 / 7, 0)) / (10.0 * count(gap_days)), 0) / 100 END
         AS avg_purchase_pattern_in_weeks
FROM gaps GROUP BY customer_id
"""

AVERAGE_MONTHLY_SALES_SQL = LEDGER_STAGES + """
SELECT customer_id, CAST(count(DISTINCT date_trunc('month', bill_date)) AS BIGINT) AS no_of_months,
       CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(net_sales_units) AS BIGINT) AS total_units,
       CAST(sum(net_sales_amount) AS DOUBLE) / count(DISTINCT date_trunc('month', bill_date)) AS avg_monthly_sale
FROM ledger GROUP BY customer_id
"""

TRAILING_12_MONTH_SALES_SQL = LEDGER_STAGES + """
SELECT customer_id, CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS last_12_month_total_sales
FROM ledger, obs
WHERE bill_date > last_day(obs_end - INTERVAL 12 MONTH) AND bill_date <= obs_end
GROUP BY customer_id
"""

MONTHLY_SALES_BREAKUP_SQL = LEDGER_STAGES + """,
m AS (
  SELECT customer_id, net_sales_amount,
         12 * (year(obs_end) - year(bill_date)) + month(obs_end) - month(bill_date) + 1 AS k
  FROM ledger, obs
)
SELECT customer_id,
""" + ",\n".join(
    f"  CAST(sum(net_sales_amount) FILTER (WHERE k = {j}) AS DECIMAL(28,2)) AS last_month_{j}_sales"
    for j in range(12, 0, -1)) + """,
  CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS last_12_month_total_sales
FROM m WHERE k BETWEEN 1 AND 12 GROUP BY customer_id
"""

MODEL_VERSION_LABELS_SQL = LEDGER_STAGES + """
SELECT DISTINCT country,
       'ML_' || country || '_v2.0_01JAN2019_' || CAST(day(obs_end) AS VARCHAR)
       || upper(strftime(obs_end, '%b')) || CAST(year(obs_end) AS VARCHAR) || '_PP_12Weeks' AS model_version
FROM ledger, obs
"""

MULTI_COUNTRY_CUSTOMERS_SQL = LEDGER_STAGES + """
SELECT customer_id, list_sort(list(DISTINCT country)) AS countries, CAST(count(*) AS BIGINT) AS ledger_rows,
       CAST(sum(net_sales_amount) AS DECIMAL(28,2)) AS amount
FROM ledger GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""

OVERDUE_CUSTOMERS_SQL = LEDGER_STAGES + """,
seen AS (
  SELECT customer_id, max(bill_date) AS last_purchase_date,
         date_diff('day', max(bill_date), (SELECT obs_end FROM obs)) / 7.0 AS last_seen_since_in_weeks
  FROM ledger GROUP BY customer_id
),
cad AS (
  SELECT customer_id,
         CASE WHEN count(gap_days) > 0 THEN
           round_even(sum(round_even(gap_days * 1000.0 / 7, 0)) / (10.0 * count(gap_days)), 0) / 100 END AS p
  FROM gaps GROUP BY customer_id
)
SELECT customer_id, last_purchase_date, last_seen_since_in_weeks, p AS avg_purchase_pattern_in_weeks,
       last_seen_since_in_weeks / p AS ratio
FROM seen JOIN cad USING (customer_id)
WHERE last_seen_since_in_weeks <= 52 AND p IS NOT NULL AND p <> 0 AND last_seen_since_in_weeks / p > 1
"""

# monetary_value: the decimal mean rounded half up to 6 places, in integer
# micro-units (amounts are positive, so floor division rounds correctly).
RFM_SUMMARY_SQL = LEDGER_STAGES + """
SELECT customer_id, frequency, recency, tenure,
       CASE WHEN frequency = 0 THEN CAST(0 AS DECIMAL(38,6))
            ELSE CAST(CAST((CAST(rest * 100 AS HUGEINT) * 20000 + frequency) // (2 * frequency) AS DECIMAL(38,0))
                      / 1000000 AS DECIMAL(38,6)) END AS monetary_value
FROM rfm
"""

SCORING_ELIGIBILITY_SQL = LEDGER_STAGES + """
SELECT customer_id, frequency, recency, frequency > 2 AND recency >= 12 AS eligible,
       CASE WHEN frequency > 2 AND recency >= 12 THEN 'eligible'
            WHEN frequency <= 2 THEN 'few_purchases' ELSE 'short_history' END AS reason
FROM rfm WHERE frequency > 0
"""

# Fixed parameters r = 0.243, alpha = 4.414, a = 0.793, b = 2.426.
CHURN_PROBABILITY_FIXED_SQL = LEDGER_STAGES + """
SELECT customer_id,
       1 - 1 / (1 + 0.793 / (2.426 + frequency - 1)
                * exp((0.243 + frequency) * (ln(4.414 + tenure) - ln(4.414 + recency)))) AS probability_of_churn
FROM rfm WHERE frequency > 2 AND recency >= 12
"""

TENANT_ROUTING_SQL = LEDGER_STAGES + """
SELECT o.country, (SELECT arg_min(tenant, route_order) FROM tok WHERE tok.country = o.country) AS tenant,
       CAST(count(*) AS BIGINT) AS rows
FROM on_list o GROUP BY o.country
"""

FEED_PROFILE_SQL = """
SELECT feed, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT country) AS BIGINT) AS countries,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       min(bill_date) AS min_bill_date, max(bill_date) AS max_bill_date,
       CAST(count(*) FILTER (WHERE bill_date IS NULL) AS BIGINT) AS null_dates
FROM invoice_lines GROUP BY feed
"""

INVOICE_SCHEMA_VALIDATION_SQL = """
WITH c AS (
  SELECT feed,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE bill_date IS NULL) AS null_date,
    count(*) FILTER (WHERE net_sales_amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE net_sales_units IS NULL) AS null_units,
    count(*) FILTER (WHERE bill_date > DATE '2024-07-22') AS future_date,
    count(*) FILTER (WHERE country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}')) AS bad_country,
    count(*) FILTER (WHERE length(source_customer_id) > 40) AS long_source_id
  FROM invoice_lines GROUP BY feed
)
SELECT feed, "check", CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR "check" IN (null_customer, null_date, null_amount, null_units, future_date,
                              bad_country, long_source_id))
"""

DUPLICATE_LINE_AUDIT_SQL = """
WITH full_rows AS (
  SELECT feed, count(*) AS n FROM invoice_lines
  GROUP BY feed, country, customer_id, source_customer_id, bill_number, bill_date, net_sales_amount,
           net_sales_units, loaded_at
),
rep AS (SELECT feed, sum(n) AS lines, sum(n) - count(*) AS repeated_lines FROM full_rows GROUP BY feed),
per_feed AS (
  SELECT feed, count(*) AS n,
         count(*) OVER (PARTITION BY country, customer_id, source_customer_id, bill_number, bill_date,
                                     net_sales_amount, net_sales_units) AS feeds
  FROM invoice_lines
  GROUP BY feed, country, customer_id, source_customer_id, bill_number, bill_date, net_sales_amount,
           net_sales_units
),
cross_feed AS (SELECT feed, sum(CASE WHEN feeds > 1 THEN n ELSE 0 END) AS cross_feed_lines
               FROM per_feed GROUP BY feed)
SELECT feed, CAST(lines AS BIGINT) AS lines, CAST(repeated_lines AS BIGINT) AS repeated_lines,
       CAST(cross_feed_lines AS BIGINT) AS cross_feed_lines
FROM rep JOIN cross_feed USING (feed)
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT feed, date_trunc('month', bill_date) AS month, net_sales_amount,
         date_diff('day', bill_date, CAST(loaded_at AS DATE)) AS lag
  FROM invoice_lines WHERE bill_date IS NOT NULL
)
SELECT feed, CAST(month AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(net_sales_amount) FILTER (WHERE lag > 30), 0) AS DECIMAL(28,2)) AS late_amount,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY feed, month
"""

FEED_COUNTRY_AUDIT_SQL = LEDGER_STAGES + """
SELECT l.feed, l.country, CAST(count(*) AS BIGINT) AS rows,
       coalesce(bool_or(EXISTS (SELECT 1 FROM tok WHERE tok.tenant = l.feed AND tok.country = l.country)),
                false) AS kept,
       (SELECT arg_min(tenant, route_order) FROM tok WHERE tok.country = l.country) AS owner
FROM invoice_lines l GROUP BY l.feed, l.country
"""

INVOICE_LINE_REPAIR_SQL = """
WITH cleaned AS (
  SELECT *, nullif(translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS clean,
         coalesce(bill_date <= DATE '2024-07-22', false) AS date_fits
  FROM invoice_lines
),
filled AS (
  SELECT *,
    coalesce(clean, CASE WHEN min(clean) OVER bill = max(clean) OVER bill THEN min(clean) OVER bill END) AS new_country,
    coalesce(customer_id, CASE WHEN min(customer_id) OVER bill = max(customer_id) OVER bill THEN min(customer_id) OVER bill END)
      AS new_customer,
    CASE WHEN date_fits THEN bill_date
         ELSE coalesce(max(CASE WHEN date_fits THEN bill_date END) OVER bill, bill_date) END AS new_date
  FROM cleaned WINDOW bill AS (PARTITION BY bill_number)
)
SELECT feed, new_country AS country, new_customer AS customer_id, source_customer_id, bill_number, new_date AS bill_date,
       net_sales_amount, net_sales_units, loaded_at,
       concat_ws(',', CASE WHEN new_country IS DISTINCT FROM country THEN 'country' END,
                 CASE WHEN new_customer IS DISTINCT FROM customer_id THEN 'customer_id' END,
                 CASE WHEN new_date IS DISTINCT FROM bill_date THEN 'bill_date' END) AS repaired
FROM filled
"""

ORACLE_SQL = {
    "invoice_line_repair": INVOICE_LINE_REPAIR_SQL,
    "invoice_totals": INVOICE_TOTALS_SQL,
    "rejected_invoices": REJECTED_INVOICES_SQL,
    "daily_ledger": DAILY_LEDGER_SQL,
    "ledger_restatement": LEDGER_RESTATEMENT_SQL,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
    "customer_source_ids": CUSTOMER_SOURCE_IDS_SQL,
    "ledger_stage_counts": LEDGER_STAGE_COUNTS_SQL,
    "last_seen": LAST_SEEN_SQL,
    "purchase_gaps": PURCHASE_GAPS_SQL,
    "purchase_cadence": PURCHASE_CADENCE_SQL,
    "average_monthly_sales": AVERAGE_MONTHLY_SALES_SQL,
    "trailing_12_month_sales": TRAILING_12_MONTH_SALES_SQL,
    "monthly_sales_breakup": MONTHLY_SALES_BREAKUP_SQL,
    "model_version_labels": MODEL_VERSION_LABELS_SQL,
    "multi_country_customers": MULTI_COUNTRY_CUSTOMERS_SQL,
    "overdue_customers": OVERDUE_CUSTOMERS_SQL,
    "rfm_summary": RFM_SUMMARY_SQL,
    "scoring_eligibility": SCORING_ELIGIBILITY_SQL,
    "churn_probability_fixed": CHURN_PROBABILITY_FIXED_SQL,
    "tenant_routing": TENANT_ROUTING_SQL,
    "feed_profile": FEED_PROFILE_SQL,
    "invoice_schema_validation": INVOICE_SCHEMA_VALIDATION_SQL,
    "duplicate_line_audit": DUPLICATE_LINE_AUDIT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "feed_country_audit": FEED_COUNTRY_AUDIT_SQL,
}
