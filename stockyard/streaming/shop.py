"""Completed revenue per buyer country, maintained while purchases stream in.

Distinct counts are not available on a stream, so the stream keeps one
aggregate per (country, order_id) in Spark's state store.  In update mode
each micro-batch emits the current totals of the orders it touched; they are
written to a folder named after the batch (overwritten if the batch is
replayed).  The report takes the latest totals per order and sums them per
country, which counts every order once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import round_half_up
from stockyard.operators.dedup import keep_first
from stockyard.plans.shop import COMPLETED
from stockyard.session import new_run_dir
from stockyard.sources.tables import read_table
from stockyard.streaming.common import file_stream, run_available


def stream_order_totals(spark: SparkSession, purchases_pattern: str, buyers: DataFrame, out: str, checkpoint: str, files_per_batch=None) -> None:
    from pyspark.sql.types import _parse_datatype_string

    purchases_schema = _parse_datatype_string(
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price double, "
        "total_amount double, status string, order_date timestamp_ntz, year int, month int"
    )
    stream = file_stream(spark, purchases_pattern, purchases_schema, files_per_batch=files_per_batch)
    completed = stream.where(F.col("status") == COMPLETED).select("order_id", "customer_id", "total_amount")
    joined = completed.join(buyers.select("customer_id", "country"), "customer_id")
    totals = joined.groupBy("country", "order_id").agg(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id:010d}")

    run_available(totals.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def revenue_by_country_from_totals(spark: SparkSession, out: str) -> DataFrame:
    totals = spark.read.parquet(out)
    latest = keep_first(totals, ["country", "order_id"], [F.desc("batch_id")])
    per_country = latest.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    return per_country.select(
        "country", "n_orders", round_half_up(F.col("s"), 2).alias("revenue"), round_half_up(F.col("s") / F.col("n"), 2).alias("avg_basket")
    )


def revenue_by_country_stream_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "revenue_stream")
    stream_order_totals(spark, f"{root}/purchases*.parquet", read_table(spark, root, "buyers"), f"{work}/totals", f"{work}/checkpoint")
    return revenue_by_country_from_totals(spark, f"{work}/totals")
