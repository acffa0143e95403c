"""Transaction ETL: landed raw rows to a monthly euro roll-up, upserted load by load.

Raw rows arrive with repeats (exact copies and later corrections) and late
landings.  Cleaning drops rows without an event date, keeps one row per
transaction by a fixed order (latest landing first), and converts to euros.
The roll-up is a hash aggregate per (year, month, country); its distinct user
count is planned as a two-level aggregate whose first level groups by user
as well, so a user holding a large share of all rows is collapsed map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.functions.columns import approx_distinct, round_half_up
from stockyard.operators.dedup import keep_first
from stockyard.operators.merge import upsert
from stockyard.session import new_run_dir
from stockyard.sources.files import create_or_append, overwrite_partitions, scan_raw, write_partitioned
from stockyard.sources.tables import read_table, table_path
from stockyard.sources.versions import VersionedTable

# Declared schema of the landed transaction files.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("landing_date", T.DateType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
MONTHLY_COLUMNS = ["year", "month", "country", "total_eur", "unique_users"]
MONTHLY_KEYS = ["year", "month", "country"]
MONTHLY_MEASURES = ["total_eur", "unique_users"]
USD_TO_EUR = 0.92



def survivor_order():
    """Survivor order for repeated transaction ids."""
    return [
        F.desc("landing_date"),
        F.desc_nulls_last("amount_usd"),
        F.asc("user_id"),
        F.asc_nulls_last("country"),
        F.desc_nulls_last("event_date"),
    ]


def read_landed(spark: SparkSession, path_pattern: str, fmt: str = "parquet") -> DataFrame:
    """Landed transaction files matching ``path_pattern``, read with the declared schema."""
    return scan_raw(spark, path_pattern, fmt, schema=RAW_SCHEMA)


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction_id: latest landing, then largest amount, smallest user..."""
    return keep_first(raw, ["transaction_id"], survivor_order())


def clean_transactions(raw: DataFrame, rate: float = USD_TO_EUR) -> DataFrame:
    """Drop rows without event date, de-duplicate, add year, month and amount_eur."""
    return with_month_and_euros(dedup_transactions(raw.where(F.col("event_date").isNotNull())), rate)


def with_month_and_euros(kept: DataFrame, rate: float = USD_TO_EUR) -> DataFrame:
    """Transactions with the year and month of their event, and amount_eur."""
    return kept.select(
        *RAW_COLUMNS,
        F.year("event_date").alias("year"),
        F.month("event_date").alias("month"),
        (F.col("amount_usd") * F.lit(rate)).alias("amount_eur"),
    )


def monthly_rollup(clean: DataFrame) -> DataFrame:
    """Per (year, month, country): unrounded euro total and distinct users."""
    return clean.groupBy("year", "month", "country").agg(
        F.sum("amount_eur").alias("total_eur"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def split_accepted(raw: DataFrame) -> DataFrame:
    """Every raw row with ``accepted`` = event_date is not NULL."""
    return raw.select(*RAW_COLUMNS, F.col("event_date").isNotNull().alias("accepted"))


def late_transactions_by_month(raw: DataFrame) -> DataFrame:
    """Per event month: transactions, those landed in a later month, and the largest delay."""
    clean = clean_transactions(raw)
    landing_month = F.year("landing_date") * 12 + F.month("landing_date")
    event_month = F.col("year") * 12 + F.col("month")
    return (
        clean.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_if(landing_month > event_month).alias("n_late"),
            F.max(F.datediff("landing_date", "event_date")).alias("max_delay_days"),
        )
        .orderBy("year", "month")
    )


def monthly_restatements(raw: DataFrame) -> DataFrame:
    """Each event month's total as it was known at the end of every closing month.

    A month closes if any row landed in it.  The best row of a transaction among
    those of one landing month holds until the next month that brought another.
    These spans are summed per event month before they are spread over the closing
    months they cover, so only sums are repeated, and none is made by subtraction.
    """
    month_of = lambda date: F.year(date) * 12 + F.month(date) - 1
    landed = raw.withColumn("landed", month_of("landing_date"))
    closings = landed.groupBy("landed").count().agg(F.sort_array(F.collect_list("landed")).alias("closings"))

    versions = keep_first(landed.where("event_date is not null and landed is not null"), ["transaction_id", "landed"], survivor_order())
    until = F.lead("landed").over(Window.partitionBy("transaction_id").orderBy("landed"))
    spans = versions.select(month_of("event_date").alias("at"), "landed", until.alias("until"), (F.col("amount_usd") * USD_TO_EUR).alias("eur"))
    spans = spans.groupBy("at", "landed", "until").agg(F.count(F.lit(1)).alias("n"), F.sum("eur").alias("eur"))

    covered = F.filter("closings", lambda c: (c >= F.col("landed")) & (F.col("until").isNull() | (c < F.col("until"))))
    known = spans.crossJoin(closings).select("at", F.explode(covered).alias("closing"), "n", "eur")
    known = known.groupBy("at", "closing").agg(F.sum("n").alias("n_transactions"), F.sum("eur").alias("total_eur"))
    parts = lambda c, name: (F.floor(F.col(c) / 12).cast("int").alias(f"{name}year"), (F.col(c) % 12 + 1).cast("int").alias(f"{name}month"))
    return known.select(*parts("at", ""), *parts("closing", "closing_"), "n_transactions", "total_eur")


def monthly_unique_users_approx(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (year, month, country) with HLL sketches."""
    return (
        raw.where(F.col("event_date").isNotNull())
        .groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month"), "country")
        .agg(approx_distinct("user_id", lg_k).alias("unique_users_approx"))
    )


class LoadResult:
    def __init__(self, table: DataFrame, metrics: dict, load_id: int | None = None):
        self.table = table
        self.metrics = metrics
        self.load_id = load_id


def ingest(raw: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Land every row once, under ``accepted=true`` or, without an event date, in the quarantine ``accepted=false``.

    One write splits and counts the rows, so the input is read a single time.
    Returns the landed rows with ``accepted``, and the counts of rows read,
    accepted and rejected and of files opened, which ``path`` keeps as ``_counts``.
    """
    obs = Observation("ingest")
    flagged = split_accepted(raw)
    counted = flagged.observe(obs, F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("accepted")).alias("rows_rejected"))
    counted.write.mode("overwrite").partitionBy("accepted").parquet(f"{path}/rows")
    found = obs.get
    counts = {**found, "rows_accepted": found["rows_read"] - found["rows_rejected"], "files_opened": len(raw.inputFiles())}
    spark = raw.sparkSession
    spark.createDataFrame([counts]).write.mode("overwrite").parquet(f"{path}/_counts")
    return spark.read.schema(flagged.schema).parquet(f"{path}/rows"), counts


def load_metrics_row(spark: SparkSession, rows_read: int, rows_rejected: int, rows_written: int, files_opened: int) -> DataFrame:
    pct = 0.0 if rows_read == 0 else rows_rejected * 100.0 / rows_read
    schema = "rows_read bigint, rows_rejected bigint, rows_written bigint, reject_pct double, files_opened bigint"
    df = spark.createDataFrame([(rows_read, rows_rejected, rows_written, pct, files_opened)], schema)
    return df.withColumn("reject_pct", round_half_up("reject_pct", 1))


def run_monthly_load(
    spark: SparkSession,
    landing_pattern: str,
    table: VersionedTable,
    work_dir: str,
    rate: float = USD_TO_EUR,
    null_safe_keys: bool = True,
) -> LoadResult:
    """One load of the monthly table from the landed files.

    Reads the files with the declared schema, quarantines rows without event
    date, cleans, rolls up, upserts into the latest published load of
    ``table`` and publishes the result as the next load with an audit row.
    Rows read, rejected and written are observed during the single write.
    """
    landed, found = ingest(read_landed(spark, landing_pattern), f"{work_dir}/landed")
    clean = clean_transactions(landed.where("accepted"), rate)
    wobs = Observation("written")
    clean = clean.observe(wobs, F.count(F.lit(1)).alias("rows_written"))
    rollup = monthly_rollup(clean)
    target = table.read() if table.exists() else spark.createDataFrame([], monthly_schema())
    merged = upsert(target, rollup, MONTHLY_KEYS, MONTHLY_MEASURES, null_safe=null_safe_keys)
    staged = f"{work_dir}/merged"
    # The merge reads the current load; materialise it before publishing so the
    # published folder is written from a finished result in one pass.
    merged.write.mode("overwrite").parquet(staged)
    merged = spark.read.parquet(staged)
    counts = merged.groupBy().agg(
        F.count_if(F.col("action") == "insert").alias("ins"),
        F.count_if(F.col("action") == "update").alias("upd"),
    ).first()
    metrics = {
        "rows_read": found["rows_read"],
        "rows_rejected": found["rows_rejected"],
        "rows_written": int(wobs.get.get("rows_written", 0)),
        "files_opened": found["files_opened"],
        "added-records": int(counts["ins"] or 0),
        "updated-records": int(counts["upd"] or 0),
    }
    load_id = table.publish(merged.select(*MONTHLY_COLUMNS), "upsert", metrics)
    return LoadResult(table.read(load_id), metrics, load_id)


def monthly_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("country", T.StringType()),
            T.StructField("total_eur", T.DoubleType()),
            T.StructField("unique_users", T.LongType()),
        ]
    )


def create_monthly_table(spark: SparkSession, root: str, initial: DataFrame | None = None) -> VersionedTable:
    """Open the monthly table at ``root``, creating it (partitioned by year and month) if absent."""
    table = VersionedTable(spark, root, ["year", "month"], monthly_schema())
    if not table.exists():
        start = initial if initial is not None else spark.createDataFrame([], monthly_schema())
        table.publish(start.select(*MONTHLY_COLUMNS), "create")
    return table


# Entry points over a folder of tables.


def transactions_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    return dedup_transactions(read_landed(spark, table_path(root, "txn_raw")))


def transactions_clean_query(spark: SparkSession, root: str) -> DataFrame:
    return clean_transactions(read_landed(spark, table_path(root, "txn_raw")))


def monthly_transactions_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rollup(clean_transactions(read_landed(spark, table_path(root, "txn_raw"))))


def late_transactions_by_month_query(spark: SparkSession, root: str) -> DataFrame:
    return late_transactions_by_month(read_landed(spark, table_path(root, "txn_raw")))


def monthly_unique_users_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_unique_users_approx(read_landed(spark, table_path(root, "txn_raw")))


def raw_transactions_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row flagged accepted or not; rejects lie in a quarantine folder, counts beside them."""
    return ingest(read_landed(spark, table_path(root, "txn_raw")), new_run_dir(spark, "ingest"))[0]


def load_metrics(raw: DataFrame, path: str) -> DataFrame:
    """Audit row of one load of ``raw``, landed under ``path``.

    The landed rows are cleaned only to be counted: one per transaction id.
    """
    landed, found = ingest(raw, path)
    written = landed.where("accepted").select("transaction_id").distinct().count()
    return load_metrics_row(raw.sparkSession, found["rows_read"], found["rows_rejected"], written, found["files_opened"])


def load_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Audit row of one load of all landed transactions."""
    return load_metrics(read_landed(spark, table_path(root, "txn_raw")), new_run_dir(spark, "load_metrics"))


def monthly_partition_overwrite_query(spark: SparkSession, root: str) -> DataFrame:
    """Replace the roll-up's months in a partitioned copy of the monthly table."""
    work = new_run_dir(spark, "monthly_overwrite")
    path = f"{work}/txn_monthly"
    write_partitioned(read_table(spark, root, "txn_monthly"), path, ["year", "month"])
    rollup = monthly_rollup(clean_transactions(read_landed(spark, table_path(root, "txn_raw"))))
    overwrite_partitions(rollup.select(*MONTHLY_COLUMNS), path, ["year", "month"])
    return spark.read.parquet(path).select(*MONTHLY_COLUMNS)


def transactions_monthly_job_query(spark: SparkSession, root: str) -> DataFrame:
    """One monthly load into a table that starts as the given monthly table."""
    work = new_run_dir(spark, "monthly_job")
    table = create_monthly_table(spark, f"{work}/txn_monthly", read_table(spark, root, "txn_monthly"))
    result = run_monthly_load(spark, table_path(root, "txn_raw"), table, f"{work}/run1")
    return result.table.select(*MONTHLY_COLUMNS)


def transactions_monthly_restart_query(spark: SparkSession, root: str) -> DataFrame:
    """A completed load, a second load stopped before it published, then a rerun.

    The stopped load leaves an unpublished data folder behind; the rerun
    resumes from the last published load and overwrites that folder, so the
    table equals the table after one clean run.
    """
    work = new_run_dir(spark, "monthly_restart")
    table = create_monthly_table(spark, f"{work}/txn_monthly", read_table(spark, root, "txn_monthly"))
    run_monthly_load(spark, table_path(root, "txn_raw"), table, f"{work}/run1")
    # Second run stopped after writing its data folder and before its audit row.
    stopped_id = table.latest_load() + 1
    table.read().limit(3).write.mode("overwrite").parquet(table.load_path(stopped_id))
    result = run_monthly_load(spark, table_path(root, "txn_raw"), table, f"{work}/run2")
    return result.table.select(*MONTHLY_COLUMNS)


def versioned_table_read_query(spark: SparkSession, root: str) -> DataFrame:
    """The monthly table as published by load 0, read after a later load."""
    work = new_run_dir(spark, "versioned")
    table = create_monthly_table(spark, f"{work}/txn_monthly", read_table(spark, root, "txn_monthly"))
    run_monthly_load(spark, table_path(root, "txn_raw"), table, f"{work}/run1")
    return table.read(0).select(F.lit(0).cast("long").alias("load_id"), *MONTHLY_COLUMNS)


def load_history_query(spark: SparkSession, root: str) -> DataFrame:
    """History of a monthly table after its creation and two loads."""
    work = new_run_dir(spark, "history")
    table = create_monthly_table(spark, f"{work}/txn_monthly", read_table(spark, root, "txn_monthly"))
    run_monthly_load(spark, table_path(root, "txn_raw"), table, f"{work}/run1")
    run_monthly_load(spark, table_path(root, "txn_raw"), table, f"{work}/run2")
    return table.history(5)


def filter_counted(rows: DataFrame, conditions: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Apply named conditions in turn: the rows that all of them keep, and the counts of each.

    A condition that is NULL for a row rejects it.  All counts come from one pass.
    """
    kept, counts = F.lit(True), [F.count(F.lit(1)).alias("n0")]
    for i, (_, condition) in enumerate(conditions, 1):
        kept = kept & F.coalesce(condition, F.lit(False))
        counts.append(F.count_if(kept).alias(f"n{i}"))
    steps = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("condition"), F.col(f"n{i - 1}").alias("rows_read"), F.col(f"n{i}").alias("rows_kept"), (F.col(f"n{i - 1}") - F.col(f"n{i}")).alias("rows_rejected")) for i, (name, _) in enumerate(conditions, 1)]
    return rows.where(kept), rows.agg(*counts).select(F.inline(F.array(*steps)))


def filter_counted_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts of transactions with an event date, and of those with a positive amount."""
    conditions = [("event_date present", F.col("event_date").isNotNull()), ("amount positive", F.col("amount_usd") > 0)]
    return filter_counted(read_table(spark, root, "txn_raw"), conditions)[1]


def monthly_create_or_append_query(spark: SparkSession, root: str) -> DataFrame:
    """The monthly table after two appended loads: earlier months, then a fresh roll-up."""
    path = f"{new_run_dir(spark, 'monthly_append')}/txn_monthly"
    create_or_append(read_table(spark, root, "txn_monthly").select(*MONTHLY_COLUMNS), path, ["year", "month"])
    rollup = monthly_rollup(clean_transactions(read_landed(spark, table_path(root, "txn_raw"))))
    create_or_append(rollup.select(*MONTHLY_COLUMNS), path, ["year", "month"])
    return spark.read.parquet(path).select(*MONTHLY_COLUMNS)


def reconcile_months(table: DataFrame, rollup: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare the monthly table with a fresh roll-up, month by month and country by country."""
    keys = ["year", "month", "country"]
    held = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("table_rows"), F.sum("total_eur").alias("table_eur"), F.max("unique_users").alias("users")).alias("t")
    new = rollup.select(*keys, F.col("total_eur").alias("new_eur"), F.col("unique_users").alias("new_users")).alias("n")
    both = held.join(new, reduce(lambda a, b: a & b, (F.col(f"t.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys)), "full")
    rows = F.coalesce("table_rows", F.lit(0)).cast("long")
    apart = (F.abs(F.col("table_eur") - F.col("new_eur")) > tolerance) | (F.col("table_eur").isNull() != F.col("new_eur").isNull()) | ~F.col("users").eqNullSafe(F.col("new_users"))
    status = F.when(rows == 0, "missing").when(F.col("new_users").isNull(), "extra").when(rows > 1, "repeated").when(apart, "differs").otherwise("equal")
    return both.select(*(F.coalesce(f"t.{k}", f"n.{k}").alias(k) for k in keys), rows.alias("table_rows"), "table_eur", "new_eur", "new_users", status.alias("status"))


def monthly_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Months of the monthly table that drifted, are missing or are held twice."""
    rollup = monthly_rollup(clean_transactions(read_landed(spark, table_path(root, "txn_raw"))))
    return reconcile_months(read_table(spark, root, "txn_monthly"), rollup)


def monthly_restatements_query(spark: SparkSession, root: str) -> DataFrame:
    """What each month's total was known to be at every month end since."""
    return monthly_restatements(read_table(spark, root, "txn_raw"))
