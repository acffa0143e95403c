import pytest

from stockyard.plans import shop, shop_sql

from conftest import assert_rows_equal, duck

CASES = [
    ("revenue_by_country", shop.revenue_by_country_query, shop_sql.REVENUE_BY_COUNTRY_SQL, True),
    ("top_categories", shop.top_categories_query, shop_sql.TOP_CATEGORIES_SQL, True),
    ("monthly_sales", shop.monthly_sales_query, shop_sql.MONTHLY_SALES_SQL, True),
    ("top_customers", shop.top_customers_query, shop_sql.TOP_CUSTOMERS_SQL, True),
    ("revenue_by_category", shop.revenue_by_category_query, shop_sql.REVENUE_BY_CATEGORY_SQL, True),
    ("cancellation_rate", shop.cancellation_rate_query, shop_sql.CANCELLATION_RATE_SQL, True),
    ("cumulative_revenue", shop.cumulative_revenue_query, shop_sql.CUMULATIVE_REVENUE_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, folder, name, query, sql, ordered):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_rows_equal(query(spark, root).collect(), duck(root, sql), ordered=ordered)


def test_approx_distinct_within_bounds(spark, odd):
    approx = {r[0]: r[1] for r in shop.distinct_orders_by_country_approx_query(spark, odd).collect()}
    exact = dict(
        duck(
            odd,
            "SELECT b.country, COUNT(DISTINCT p.order_id) FROM purchases p JOIN buyers b "
            "ON p.customer_id = b.customer_id WHERE p.status = 'COMPLETED' GROUP BY b.country",
        )
    )
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        tol = 0.02 if n < 1000 else 0.05
        assert abs(approx[k] - n) <= tol * n, (k, approx[k], n)


def test_monthly_sales_prunes_to_one_year(spark, tmp_path):
    """On a year/month partitioned table the year predicate is a partition filter."""
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "purchases")
    spark.read.parquet(f"{root}/purchases.parquet").write.partitionBy("year", "month").parquet(out)
    plan = shop.monthly_sales(spark.read.parquet(out), 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
