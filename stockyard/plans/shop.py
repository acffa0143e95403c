"""Shop reports over buyers, products and purchases.

Each report is one lazy plan.  Where a report does not need distinct counts,
purchases are first aggregated by the join key (a partial aggregate that
shrinks the fact side to one row per key) and only then joined with the
dimension, so the join and the final shuffle see one row per buyer or
product instead of one per order line.  A heavy buyer therefore cannot skew
the join.  The dimension joins are plain equi-joins: adaptive execution
turns them into broadcast joins only when the measured dimension side is
under ``spark.sql.autoBroadcastJoinThreshold`` and keeps a sort-merge join
beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import approx_distinct, round_half_up
from stockyard.sources.tables import read_table

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"


def shop_tables(spark: SparkSession, root: str):
    """(buyers, products, purchases) read from ``root``."""
    return (
        read_table(spark, root, "buyers"),
        read_table(spark, root, "products"),
        read_table(spark, root, "purchases"),
    )


def revenue_by_country(purchases: DataFrame, buyers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` buyer countries by revenue of completed orders.

    Distinct order count, revenue and mean amount (2 decimals, halves away
    from zero); ties broken by country, NULL last.
    """
    joined = (
        purchases.where(F.col("status") == COMPLETED)
        .select("order_id", "customer_id", "total_amount")
        .join(buyers.select("customer_id", "country"), "customer_id")
    )
    report = joined.groupBy("country").agg(
        F.count_distinct("order_id").alias("n_orders"),
        round_half_up(F.sum("total_amount"), 2).alias("revenue"),
        round_half_up(F.avg("total_amount"), 2).alias("avg_basket"),
    )
    return report.orderBy(F.desc("revenue"), F.asc_nulls_last("country")).limit(k)


def top_categories(
    purchases: DataFrame, products: DataFrame, k: int = 5, exclude_status: str = CANCELLED
) -> DataFrame:
    """Top ``k`` categories by revenue over orders whose status is not ``exclude_status``."""
    per_product = (
        purchases.where(F.col("status") != exclude_status)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    )
    report = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("n").alias("n_orders"), round_half_up(F.sum("s"), 2).alias("revenue"))
    )
    return report.orderBy(F.desc("revenue"), F.asc_nulls_last("category")).limit(k)


def top_categories_by_status(purchases: DataFrame, products: DataFrame, status: str, k: int = 5) -> DataFrame:
    """Variant that keeps only one status (the completed-orders reading)."""
    per_product = (
        purchases.where(F.col("status") == status)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    )
    report = (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("n").alias("n_orders"), round_half_up(F.sum("s"), 2).alias("revenue"))
    )
    return report.orderBy(F.desc("revenue"), F.asc_nulls_last("category")).limit(k)


def monthly_sales(purchases: DataFrame, year: int = 2024) -> DataFrame:
    """Completed orders of one year by month.

    The year predicate is the first operator on the scan, so it becomes a
    partition filter on a year/month partitioned table (only that year's
    folders are listed and read) and a pushed Parquet filter otherwise.
    """
    return (
        purchases.where((F.col("year") == F.lit(year)) & (F.col("status") == COMPLETED))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            round_half_up(F.sum("total_amount"), 2).alias("revenue"),
            round_half_up(F.avg("total_amount"), 2).alias("avg_basket"),
        )
        .orderBy("month")
    )


def top_customers(purchases: DataFrame, buyers: DataFrame, k: int = 5) -> DataFrame:
    """Five buyers with the highest completed spend, with full name and country."""
    per_buyer = (
        purchases.where(F.col("status") == COMPLETED)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("s"))
    )
    report = per_buyer.join(buyers.select("customer_id", "first_name", "last_name", "country"), "customer_id").select(
        "customer_id",
        # concat is NULL when either part is NULL, unlike concat_ws.
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "country",
        "n_orders",
        round_half_up(F.col("s"), 2).alias("spend"),
    )
    return report.orderBy(F.desc("spend"), F.asc("customer_id")).limit(k)


def revenue_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Completed orders by category: count, revenue and mean, all categories."""
    per_product = (
        purchases.where(F.col("status") == COMPLETED)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    )
    return (
        per_product.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("n").alias("n_orders"), F.sum("s").alias("s"))
        .select(
            "category",
            "n_orders",
            round_half_up(F.col("s"), 2).alias("revenue"),
            round_half_up(F.col("s") / F.col("n_orders"), 2).alias("avg_basket"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("category"))
    )


def cancellation_rate(purchases: DataFrame, buyers: DataFrame, min_orders: int = 10) -> DataFrame:
    """Share of cancelled orders per buyer country with more than ``min_orders`` orders."""
    per_buyer = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == CANCELLED).alias("c"),
    )
    per_country = (
        per_buyer.join(buyers.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(F.sum("n").alias("n_orders"), F.sum("c").alias("n_cancelled"))
        .where(F.col("n_orders") > min_orders)
    )
    return per_country.select(
        "country",
        "n_orders",
        "n_cancelled",
        round_half_up(F.col("n_cancelled") * 100.0 / F.col("n_orders"), 1).alias("cancel_pct"),
    ).orderBy(F.desc("cancel_pct"), F.asc_nulls_last("country"))


def cumulative_revenue(purchases: DataFrame) -> DataFrame:
    """Monthly completed revenue with a running total that never resets.

    The running total is a window over the monthly rows only (one row per
    month after the aggregate), so its single unpartitioned window partition
    stays tiny whatever the size of the fact table.
    """
    monthly = (
        purchases.where(F.col("status") == COMPLETED)
        .groupBy("year", "month")
        .agg(round_half_up(F.sum("total_amount"), 2).alias("monthly_revenue"))
    )
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year",
        "month",
        "monthly_revenue",
        round_half_up(F.sum("monthly_revenue").over(w), 2).alias("cumulative_revenue"),
    ).orderBy("year", "month")


def distinct_orders_by_country_approx(purchases: DataFrame, buyers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct completed orders per buyer country.

    Uses the DataSketches HLL sketch aggregate (see ``approx_distinct``).
    """
    return (
        purchases.where(F.col("status") == COMPLETED)
        .select("order_id", "customer_id")
        .join(buyers.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(approx_distinct("order_id", lg_k).alias("n_orders_approx"))
    )


def orders_partition_list(purchases: DataFrame) -> DataFrame:
    """Distinct (year, month) partitions with their row counts."""
    return purchases.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("year", "month")


def shop_reports(buyers: DataFrame, products: DataFrame, purchases: DataFrame, year: int = 2024) -> dict:
    """The seven shop reports as lazy DataFrames, by name."""
    return {
        "revenue_by_country": revenue_by_country(purchases, buyers),
        "top_categories": top_categories(purchases, products),
        "monthly_sales": monthly_sales(purchases, year),
        "top_customers": top_customers(purchases, buyers),
        "revenue_by_category": revenue_by_category(purchases, products),
        "cancellation_rate": cancellation_rate(purchases, buyers),
        "cumulative_revenue": cumulative_revenue(purchases),
    }


# Entry points over a folder of tables: (spark, root) -> DataFrame.


def revenue_by_country_query(spark: SparkSession, root: str) -> DataFrame:
    buyers, _, purchases = shop_tables(spark, root)
    return revenue_by_country(purchases, buyers)


def top_categories_query(spark: SparkSession, root: str) -> DataFrame:
    _, products, purchases = shop_tables(spark, root)
    return top_categories(purchases, products)


def monthly_sales_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales(read_table(spark, root, "purchases"), 2024)


def top_customers_query(spark: SparkSession, root: str) -> DataFrame:
    buyers, _, purchases = shop_tables(spark, root)
    return top_customers(purchases, buyers)


def revenue_by_category_query(spark: SparkSession, root: str) -> DataFrame:
    _, products, purchases = shop_tables(spark, root)
    return revenue_by_category(purchases, products)


def cancellation_rate_query(spark: SparkSession, root: str) -> DataFrame:
    buyers, _, purchases = shop_tables(spark, root)
    return cancellation_rate(purchases, buyers)


def cumulative_revenue_query(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_revenue(read_table(spark, root, "purchases"))


def distinct_orders_by_country_approx_query(spark: SparkSession, root: str) -> DataFrame:
    buyers, _, purchases = shop_tables(spark, root)
    return distinct_orders_by_country_approx(purchases, buyers)


def customer_cohorts(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again later, and what they spend.

    Purchases shrink to one row per customer and month before cohorts are formed.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("at")
    active = purchases.where(F.col("status") == "COMPLETED").groupBy("customer_id", month).agg(F.sum("total_amount").alias("spent"))
    first = active.withColumn("first", F.min("at").over(Window.partitionBy("customer_id")))
    months = first.groupBy("first", "at").agg(F.count(F.lit(1)).alias("n_active"), F.sum("spent").alias("revenue"))
    size = F.max(F.when(F.col("at") == F.col("first"), F.col("n_active"))).over(Window.partitionBy("first"))
    return months.withColumn("cohort_size", size).select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"), (F.col("first") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("at") - F.col("first")).cast("int").alias("months_later"), "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def customer_cohorts_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_cohorts(read_table(spark, root, "purchases"))
