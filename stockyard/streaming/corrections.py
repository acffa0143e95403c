"""Monthly euro roll-up from a stream that forgets each transaction after a stated delay.

A transaction opens with its first landed row.  Rows of the same id that land
within the correction delay after it are corrections of it; the next one opens
a new transaction.  Each micro-batch writes one date for every transaction that
is still open, and reads those of the batch before it.  Transactions whose delay
has passed are left out, so what is remembered grows with the transactions of one
delay and not with the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators.dedup import keep_first
from stockyard.plans.transactions import RAW_COLUMNS, RAW_SCHEMA, monthly_rollup, survivor_order, with_month_and_euros
from stockyard.session import new_run_dir
from stockyard.streaming.common import file_stream, run_available

CORRECTION_DAYS = 30
#: Files may arrive this many days out of order.
DISORDER_DAYS = 1


def _openings(opened: Column, days: Column, delay: int) -> Column:
    """The days on which a transaction opens anew, after the one that is open; ``days`` are its landing days in order."""
    known = F.when(opened.isNull(), F.array().cast("array<int>")).otherwise(F.array(opened))
    later = lambda found, day: F.when((F.size(found) == 0) | (day > F.element_at(found, -1) + delay), F.concat(found, F.array(day))).otherwise(found)
    return F.aggregate(days, known, later)


def _with_openings(rows: DataFrame, still_open: DataFrame | None, delay: int) -> DataFrame:
    """Landed rows with ``opened``, the day on which the transaction of each one opened."""
    r = F.struct(*(c for c in RAW_COLUMNS if c != "transaction_id"))
    landed = rows.select("transaction_id", F.lit(None).cast("int").alias("opened"), r.alias("r"))
    if still_open is not None:
        landed = landed.unionByName(still_open, allowMissingColumns=True)
    groups = landed.groupBy("transaction_id").agg(F.max("opened").alias("opened"), F.collect_list("r").alias("rows")).where(F.size("rows") > 0)
    days = F.array_sort(F.array_distinct(F.transform("rows", lambda row: F.unix_date(row["landing_date"]))))
    dated = groups.select("transaction_id", "rows", _openings(F.col("opened"), days, delay).alias("openings"))
    each = dated.select("transaction_id", "openings", F.explode("rows").alias("r"))
    last = F.array_max(F.filter("openings", lambda day: day <= F.unix_date("r.landing_date")))
    return each.select(F.coalesce(last, F.array_min("openings")).alias("opened"), "transaction_id", "r.*")


def stream_openings(spark: SparkSession, pattern: str, out: str, checkpoint: str, delay: int = CORRECTION_DAYS, files_per_batch: int | None = None) -> None:
    """Write the landed rows with the day their transaction opened (``opened``, days since 1970).

    Files must arrive in the order of landing dates, give or take a day.  A
    restart goes on from the checkpoint; a repeated batch replaces its own folder.
    """
    dated = file_stream(spark, pattern, RAW_SCHEMA, files_per_batch=files_per_batch).where(F.col("event_date").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema("transaction_id bigint, opened int").parquet(f"{out}/open={batch_id - 1:010d}") if batch_id else None
        rows = f"{out}/batch={batch_id:010d}"
        _with_openings(batch, before, delay).write.mode("overwrite").parquet(rows)
        written = session.read.parquet(rows)
        latest = written.agg(F.max(F.unix_date("landing_date"))).first()[0]
        seen = written.select("transaction_id", "opened")
        known = (seen if before is None else seen.unionByName(before)).groupBy("transaction_id").agg(F.max("opened").alias("opened"))
        still_open = known if latest is None else known.where(F.col("opened") + delay >= latest - DISORDER_DAYS)
        still_open.write.mode("overwrite").parquet(f"{out}/open={batch_id:010d}")

    run_available(dated.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def rollup_from_openings(spark: SparkSession, out: str) -> DataFrame:
    """The monthly roll-up, in which the last correction of each transaction counts."""
    rows = spark.read.schema(f"opened int, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RAW_SCHEMA)}").parquet(f"{out}/batch=*")
    return monthly_rollup(with_month_and_euros(keep_first(rows, ["transaction_id", "opened"], survivor_order())))


def transactions_stream_watermark_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "txn_corrections")
    stream_openings(spark, f"{root}/txn_raw*.parquet", f"{work}/rows", f"{work}/checkpoint")
    return rollup_from_openings(spark, f"{work}/rows")
