"""Reference SQL for the erasure report."""

CUSTOMER_ERASURE_SQL = """
WITH r AS (
  SELECT 'buyers' AS table_name, NULL::INT AS year, NULL::INT AS month, customer_id AS id FROM buyers
  UNION ALL SELECT 'purchases', year, month, customer_id FROM purchases
  UNION ALL SELECT 'txn_raw', year(landing_date), month(landing_date), user_id FROM txn_raw
)
SELECT table_name, year, month, COUNT(*), COUNT(*) FILTER (WHERE id IN (11, 23, 42)),
       COUNT(*) FILTER (WHERE id IS NULL OR id NOT IN (11, 23, 42))
FROM r GROUP BY ALL
"""
