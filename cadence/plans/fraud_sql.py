"""Expected-rows SQL (DuckDB dialect) for the fraud data jobs (split ratio 0.25,
seed 42), over ``card_transactions`` registered as a view."""

FRAUD_SPLIT = """
WITH c AS (SELECT label, count(*) AS n FROM card_transactions GROUP BY label),
q AS (SELECT label, n, floor(0.25 * n) AS base, 0.25 * n - floor(0.25 * n) AS frac FROM c),
quota AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY frac DESC, label)
                                 <= (SELECT ceil(0.25 * sum(n)) FROM c) - (SELECT sum(base) FROM q)
                            THEN 1 ELSE 0 END AS quota
  FROM q
),
ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(txn_id AS VARCHAR))) AS rn
  FROM card_transactions t
),
parts AS (
  SELECT ranked.*, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split
  FROM ranked JOIN quota USING (label)
)
"""

FRAUD_STRATIFIED_SPLIT_SQL = FRAUD_SPLIT + "SELECT txn_id, label, split FROM parts"

FRAUD_CLASS_WEIGHTS_SQL = FRAUD_SPLIT + """
SELECT label, CAST(count(*) AS BIGINT) AS train_rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM parts WHERE split = 'train' GROUP BY label
"""

FRAUD_CLASS_BALANCE_SQL = """
SELECT label, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT txn_id) AS BIGINT) AS distinct_txn,
       count(*) / (SELECT count(*) FROM card_transactions) AS share
FROM card_transactions GROUP BY label
"""

FRAUD_DATA_PREP_SQL = """
SELECT txn_id, """ + ", ".join(f"v{i}" for i in range(1, 29)) + """, amount, label FROM card_transactions
"""

ORACLE_SQL = {
}
