"""Reference SQL for the shop reports, run by the tests in DuckDB.

Each constant states in plain SQL what the report of the same name returns,
over views named after the tables.
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT b.country, COUNT(DISTINCT p.order_id) AS n_orders,
       ROUND(SUM(p.total_amount), 2) AS revenue, ROUND(AVG(p.total_amount), 2) AS avg_basket
FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id
WHERE p.status = 'COMPLETED'
GROUP BY b.country
ORDER BY revenue DESC, b.country ASC NULLS LAST
LIMIT 10
"""

TOP_CATEGORIES_SQL = """
SELECT pr.category, COUNT(*) AS n_orders, ROUND(SUM(p.total_amount), 2) AS revenue
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
WHERE p.status <> 'CANCELLED'
GROUP BY pr.category
ORDER BY revenue DESC, pr.category ASC NULLS LAST
LIMIT 5
"""

MONTHLY_SALES_SQL = """
SELECT year, month, COUNT(*) AS n_orders, ROUND(SUM(total_amount), 2) AS revenue,
       ROUND(AVG(total_amount), 2) AS avg_basket
FROM purchases
WHERE year = 2024 AND status = 'COMPLETED'
GROUP BY year, month
ORDER BY month
"""

TOP_CUSTOMERS_SQL = """
SELECT b.customer_id, b.first_name || ' ' || b.last_name AS full_name, b.country,
       COUNT(*) AS n_orders, ROUND(SUM(p.total_amount), 2) AS spend
FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id
WHERE p.status = 'COMPLETED'
GROUP BY b.customer_id, b.first_name, b.last_name, b.country
ORDER BY spend DESC, b.customer_id
LIMIT 5
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT pr.category, COUNT(*) AS n_orders, ROUND(SUM(p.total_amount), 2) AS revenue,
       ROUND(AVG(p.total_amount), 2) AS avg_basket
FROM purchases p JOIN products pr ON p.product_id = pr.product_id
WHERE p.status = 'COMPLETED'
GROUP BY pr.category
ORDER BY revenue DESC, pr.category ASC NULLS LAST
"""

CANCELLATION_RATE_SQL = """
SELECT b.country, COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE p.status = 'CANCELLED') AS n_cancelled,
       ROUND(COUNT(*) FILTER (WHERE p.status = 'CANCELLED') * 100.0 / COUNT(*), 1) AS cancel_pct
FROM purchases p JOIN buyers b ON p.customer_id = b.customer_id
GROUP BY b.country
HAVING COUNT(*) > 10
ORDER BY cancel_pct DESC, b.country ASC NULLS LAST
"""

CUMULATIVE_REVENUE_SQL = """
WITH m AS (
  SELECT year, month, ROUND(SUM(total_amount), 2) AS monthly_revenue
  FROM purchases WHERE status = 'COMPLETED' GROUP BY year, month
)
SELECT year, month, monthly_revenue,
       ROUND(SUM(monthly_revenue) OVER (ORDER BY year, month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS cumulative_revenue
FROM m ORDER BY year, month
"""

ORDERS_PARTITION_LIST_SQL = """
SELECT year, month, COUNT(*) AS n_rows FROM purchases GROUP BY year, month ORDER BY year, month
"""

CUSTOMER_COHORTS_SQL = """
WITH a AS (
  SELECT customer_id, date_trunc('month', order_date) AS m, SUM(total_amount) AS spent
  FROM purchases WHERE status = 'COMPLETED' GROUP BY ALL
), f AS (SELECT *, MIN(m) OVER (PARTITION BY customer_id) AS c FROM a),
s AS (SELECT c, COUNT(DISTINCT customer_id) AS size FROM f GROUP BY c)
SELECT year(c), month(c), datediff('month', c, m), size, COUNT(*), COUNT(*) / size, SUM(spent)
FROM f JOIN s USING (c) GROUP BY c, m, size
"""
