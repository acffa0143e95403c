"""Shop load: write the three shop tables, register them, report.

Buyers and products are written as Parquet tables, purchases partitioned by
year and month.  The tables are registered as external tables under one
schema (idempotently), every partition present in storage is registered, and
the seven shop reports are produced from the registered tables.  Rerunning
the job replaces the data in place, so row counts never double.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.plans.shop import orders_partition_list, shop_reports, shop_tables
from stockyard.session import new_run_dir
from stockyard.sources import catalog
from stockyard.sources.files import file_inventory, write_parquet, write_partitioned
from stockyard.sources.tables import read_table

ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "status", "order_date", "year", "month",
]


def load_shop(spark: SparkSession, buyers: DataFrame, products: DataFrame, purchases: DataFrame, warehouse: str, schema: str) -> dict:
    """Write, register and report; returns the registered orders table and the reports."""
    write_parquet(buyers, f"{warehouse}/customers")
    write_parquet(products, f"{warehouse}/products")
    write_partitioned(purchases, f"{warehouse}/orders", ["year", "month"])
    catalog.create_schema(spark, schema)
    catalog.register_table(spark, f"{schema}.customers", buyers.schema, f"{warehouse}/customers")
    catalog.register_table(spark, f"{schema}.products", products.schema, f"{warehouse}/products")
    catalog.register_table(spark, f"{schema}.orders", purchases.select(*ORDER_COLUMNS).schema, f"{warehouse}/orders", ["year", "month"])
    catalog.sync_partitions(spark, f"{schema}.orders")
    for t in ("customers", "products", "orders"):
        spark.catalog.refreshTable(f"{schema}.{t}")
    orders = spark.table(f"{schema}.orders")
    reports = shop_reports(spark.table(f"{schema}.customers"), spark.table(f"{schema}.products"), orders)
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{warehouse}/reports/{name}")
    return {"orders": orders, "reports": reports}


def shop_load_and_report_query(spark: SparkSession, root: str) -> DataFrame:
    buyers, products, purchases = shop_tables(spark, root)
    warehouse = new_run_dir(spark, "shop")
    schema = f"shop_{uuid.uuid4().hex[:8]}"
    out = load_shop(spark, buyers, products, purchases, warehouse, schema)
    return out["orders"].select(*ORDER_COLUMNS)


def orders_partition_list_query(spark: SparkSession, root: str) -> DataFrame:
    """Partitions of the orders table with row counts, each registered in the catalog."""
    purchases = read_table(spark, root, "purchases")
    warehouse = new_run_dir(spark, "orders_partitions")
    schema = f"shop_{uuid.uuid4().hex[:8]}"
    write_partitioned(purchases, f"{warehouse}/orders", ["year", "month"])
    catalog.create_schema(spark, schema)
    catalog.register_table(spark, f"{schema}.orders", purchases.select(*ORDER_COLUMNS).schema, f"{warehouse}/orders", ["year", "month"])
    listing = orders_partition_list(spark.read.parquet(f"{warehouse}/orders"))
    catalog.add_partitions(spark, f"{schema}.orders", listing.select("year", "month"))
    catalog.add_partitions(spark, f"{schema}.orders", listing.select("year", "month"))
    return listing


def table_preview_query(spark: SparkSession, root: str) -> DataFrame:
    summary, sample, _schema = catalog.table_preview(read_table(spark, root, "purchases"), 5, ["year", "month"])
    return summary


def file_inventory_query(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'inventory')}/orders"
    write_partitioned(read_table(spark, root, "purchases"), path, ["year", "month"])
    return file_inventory(spark, path)
