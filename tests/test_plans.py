"""Plan shapes that matter at scale: pushdown, pruning, no cross products, no Python in the hot path."""
from stockyard.plans import shop, star, transactions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_columns_reach_the_scan(spark, sf0001):
    p = plan(shop.revenue_by_country_query(spark, sf0001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETED)" in p
    scan = [line for line in p.splitlines() if "purchases.parquet" in line or "ReadSchema: struct<order_id" in line]
    assert scan and all("unit_price" not in line for line in scan)


def test_reports_aggregate_before_joining_the_dimension(spark, sf0001):
    p = shop.revenue_by_category_query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = p.index("Join Inner")
    assert "Aggregate [product_id" in p[join_at:]


def test_no_python_in_relational_plans(spark, sf0001):
    for df in [
        shop.cancellation_rate_query(spark, sf0001),
        transactions.monthly_transactions_query(spark, sf0001),
        star.dq_value_diff_query(spark, sf0001),
    ]:
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p
