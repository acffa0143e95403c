"""Monthly euro roll-up maintained while landed transactions stream in.

The stream keeps, per transaction id, the survivor under the cleaning order
(latest landing, then largest amount...) in Spark's state store, as one
``min_by`` aggregate; a later correction therefore replaces the earlier row.
Each micro-batch emits the survivors it changed to a folder named after the
batch.  Because the survivor order is total, the survivor over all emitted
rows is the survivor over all input rows, so the roll-up is the batch
roll-up of the emitted rows: late rows count whenever they land, and a
replayed batch only rewrites its own folder.  State grows with the number of
distinct transactions; where corrections have a known maximum delay, a
watermark on the landing date would bound it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.plans.transactions import RAW_COLUMNS, RAW_SCHEMA, clean_transactions, monthly_rollup
from stockyard.session import new_run_dir
from stockyard.streaming.common import file_stream, run_available


def survivor_key():
    """Ascending key whose minimum is the survivor row of a transaction."""
    return F.struct(
        (-F.unix_date("landing_date")).alias("landing"),
        F.col("amount_usd").isNull().alias("amount_missing"),
        (-F.col("amount_usd")).alias("amount"),
        F.col("user_id").alias("user_id"),
        F.col("country").isNull().alias("country_missing"),
        F.col("country").alias("country"),
        F.col("event_date").isNull().alias("event_missing"),
        (-F.unix_date("event_date")).alias("event"),
    )


def stream_survivors(spark: SparkSession, pattern: str, out: str, checkpoint: str, files_per_batch=None) -> None:
    raw = file_stream(spark, pattern, RAW_SCHEMA, files_per_batch=files_per_batch)
    dated = raw.where(F.col("event_date").isNotNull())
    best = dated.groupBy("transaction_id").agg(
        F.min_by(F.struct(*[c for c in RAW_COLUMNS if c != "transaction_id"]), survivor_key()).alias("r")
    )
    rows = best.select("transaction_id", "r.*")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:010d}")

    run_available(rows.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def rollup_from_survivors(spark: SparkSession, out: str) -> DataFrame:
    emitted = spark.read.parquet(out).select(*RAW_COLUMNS)
    return monthly_rollup(clean_transactions(emitted))


def transactions_stream_monthly_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "txn_stream")
    stream_survivors(spark, f"{root}/txn_raw*.parquet", f"{work}/survivors", f"{work}/checkpoint")
    return rollup_from_survivors(spark, f"{work}/survivors")
