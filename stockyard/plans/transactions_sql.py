"""Reference SQL for the transaction jobs, run by the tests in DuckDB."""

_SURVIVOR = (
    "ORDER BY landing_date DESC, amount_usd DESC NULLS LAST, user_id ASC, "
    "country ASC NULLS LAST, event_date DESC NULLS LAST"
)

TRANSACTIONS_DEDUP_SQL = f"""
SELECT transaction_id, event_date, user_id, country, amount_usd, landing_date FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id {_SURVIVOR}) AS rn FROM txn_raw
) WHERE rn = 1
"""

TRANSACTIONS_CLEAN_SQL = f"""
SELECT transaction_id, event_date, user_id, country, amount_usd, landing_date,
       CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       amount_usd * CAST(0.92 AS DOUBLE) AS amount_eur
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id {_SURVIVOR}) AS rn
  FROM txn_raw WHERE event_date IS NOT NULL
) WHERE rn = 1
"""

MONTHLY_TRANSACTIONS_SQL = f"""
SELECT year, month, country, SUM(amount_eur) AS total_eur, COUNT(DISTINCT user_id) AS unique_users
FROM ({TRANSACTIONS_CLEAN_SQL}) GROUP BY year, month, country
"""

LATE_TRANSACTIONS_BY_MONTH_SQL = f"""
SELECT year, month, COUNT(*) AS n_transactions,
       COUNT(*) FILTER (WHERE year(landing_date) * 12 + month(landing_date) > year * 12 + month) AS n_late,
       CAST(MAX(landing_date - event_date) AS INTEGER) AS max_delay_days
FROM ({TRANSACTIONS_CLEAN_SQL}) GROUP BY year, month ORDER BY year, month
"""

RAW_TRANSACTIONS_INGEST_SQL = """
SELECT transaction_id, event_date, user_id, country, amount_usd, landing_date,
       event_date IS NOT NULL AS accepted
FROM txn_raw
"""

LOAD_METRICS_SQL = """
SELECT COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE event_date IS NULL) AS rows_rejected,
       COUNT(DISTINCT transaction_id) FILTER (WHERE event_date IS NOT NULL) AS rows_written,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE ROUND(COUNT(*) FILTER (WHERE event_date IS NULL) * 100.0 / COUNT(*), 1) END AS reject_pct,
       CAST(1 AS BIGINT) AS files_opened
FROM txn_raw
"""

MONTHLY_PARTITION_OVERWRITE_SQL = f"""
WITH r AS ({MONTHLY_TRANSACTIONS_SQL})
SELECT year, month, country, total_eur, unique_users FROM r
UNION ALL
SELECT t.year, t.month, t.country, t.total_eur, t.unique_users FROM txn_monthly t
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.year = t.year AND r.month = t.month)
"""

MONTHLY_UPSERT_SQL = f"""
WITH r AS ({MONTHLY_TRANSACTIONS_SQL})
SELECT t.year, t.month, t.country,
       CASE WHEN r.year IS NULL THEN t.total_eur ELSE r.total_eur END AS total_eur,
       CASE WHEN r.year IS NULL THEN t.unique_users ELSE r.unique_users END AS unique_users
FROM txn_monthly t LEFT JOIN r
  ON t.year = r.year AND t.month = r.month AND t.country IS NOT DISTINCT FROM r.country
UNION ALL
SELECT r.year, r.month, r.country, r.total_eur, r.unique_users FROM r
WHERE NOT EXISTS (SELECT 1 FROM txn_monthly t
                  WHERE t.year = r.year AND t.month = r.month AND t.country IS NOT DISTINCT FROM r.country)
"""

MONTHLY_CREATE_OR_APPEND_SQL = f"""
SELECT year, month, country, total_eur, unique_users FROM txn_monthly
UNION ALL
SELECT year, month, country, total_eur, unique_users FROM ({MONTHLY_TRANSACTIONS_SQL})
"""

FILTER_COUNTED_SQL = """
WITH n AS (
  SELECT COUNT(*) AS a, COUNT(event_date) AS b, COUNT(*) FILTER (WHERE event_date IS NOT NULL AND amount_usd > 0) AS c FROM txn_raw
)
SELECT 1, 'event_date present', a, b, a - b FROM n
UNION ALL
SELECT 2, 'amount positive', b, c, b - c FROM n
"""

MONTHLY_RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT year, month, country, COUNT(*) AS n, SUM(total_eur) AS eur, MAX(unique_users) AS users FROM txn_monthly GROUP BY ALL
), r AS ({MONTHLY_TRANSACTIONS_SQL})
SELECT COALESCE(t.year, r.year), COALESCE(t.month, r.month), COALESCE(t.country, r.country), COALESCE(t.n, 0), t.eur, r.total_eur, r.unique_users,
       CASE WHEN t.n IS NULL THEN 'missing' WHEN r.year IS NULL THEN 'extra' WHEN t.n > 1 THEN 'repeated'
            WHEN ABS(t.eur - r.total_eur) > 0.01 OR (t.eur IS NULL) <> (r.total_eur IS NULL) OR t.users <> r.unique_users THEN 'differs'
            ELSE 'equal' END
FROM t FULL JOIN r ON t.year = r.year AND t.month = r.month AND t.country IS NOT DISTINCT FROM r.country
"""

MONTHLY_RESTATEMENTS_SQL = """
WITH c AS (SELECT DISTINCT date_trunc('month', landing_date) AS closing FROM txn_raw),
k AS (
  SELECT closing, t.*, ROW_NUMBER() OVER (
    PARTITION BY closing, transaction_id
    ORDER BY landing_date DESC, amount_usd DESC NULLS LAST, user_id, country NULLS LAST, event_date DESC) AS r
  FROM c JOIN txn_raw t ON date_trunc('month', t.landing_date) <= closing
  WHERE event_date IS NOT NULL
)
SELECT year(event_date), month(event_date), year(closing), month(closing), COUNT(*), SUM(amount_usd * 0.92)
FROM k WHERE r = 1 GROUP BY ALL
"""
