import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import transactions as tx
from stockyard.plans import transactions_sql as sql

from conftest import assert_rows_equal, duck

CASES = [
    ("transactions_dedup", tx.transactions_dedup_query, sql.TRANSACTIONS_DEDUP_SQL),
    ("transactions_clean", tx.transactions_clean_query, sql.TRANSACTIONS_CLEAN_SQL),
    ("monthly_transactions", tx.monthly_transactions_query, sql.MONTHLY_TRANSACTIONS_SQL),
    ("late_transactions_by_month", tx.late_transactions_by_month_query, sql.LATE_TRANSACTIONS_BY_MONTH_SQL),
    ("raw_transactions_ingest", tx.raw_transactions_ingest_query, sql.RAW_TRANSACTIONS_INGEST_SQL),
    ("load_metrics", tx.load_metrics_query, sql.LOAD_METRICS_SQL),
    ("monthly_partition_overwrite", tx.monthly_partition_overwrite_query, sql.MONTHLY_PARTITION_OVERWRITE_SQL),
    ("transactions_monthly_job", tx.transactions_monthly_job_query, sql.MONTHLY_UPSERT_SQL),
    ("transactions_monthly_restart", tx.transactions_monthly_restart_query, sql.MONTHLY_UPSERT_SQL),
]


@pytest.mark.parametrize("name,query,ref", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder, name, query, ref):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_rows_equal(query(spark, root).collect(), duck(root, ref), abs_tol=1e-6, rel_tol=1e-9)


def test_approx_users_within_bounds(spark, odd):
    approx = {(r[0], r[1], r[2]): r[3] for r in tx.monthly_unique_users_approx_query(spark, odd).collect()}
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in duck(
            odd,
            "SELECT CAST(year(event_date) AS INT), CAST(month(event_date) AS INT), country, "
            "COUNT(DISTINCT user_id) FROM txn_raw WHERE event_date IS NOT NULL GROUP BY ALL",
        )
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (0.02 if n < 1000 else 0.05) * n


def test_dedup_plan_limits_before_shuffle(spark, sf0001):
    plan = tx.transactions_dedup_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_upsert_replay_changes_nothing(spark, tmp_path, odd):
    """Two loads of the same files leave the table of one load; history has 3 loads."""
    table = tx.create_monthly_table(spark, str(tmp_path / "t"), spark.read.parquet(f"{odd}/txn_monthly.parquet"))
    first = tx.run_monthly_load(spark, f"{odd}/txn_raw.parquet", table, str(tmp_path / "w1"))
    once = sorted(map(tuple, first.table.collect()), key=str)
    second = tx.run_monthly_load(spark, f"{odd}/txn_raw.parquet", table, str(tmp_path / "w2"))
    assert sorted(map(tuple, second.table.collect()), key=str) == once
    assert second.metrics["added-records"] == 0
    hist = table.history(5).collect()
    assert [r["load_id"] for r in hist] == [2, 1, 0]
    assert hist[0]["records_added"] == 0 and hist[1]["records_added"] > 0


def test_plain_equality_reinserts_null_country(spark, tmp_path, odd):
    table = tx.create_monthly_table(spark, str(tmp_path / "t"))
    tx.run_monthly_load(spark, f"{odd}/txn_raw.parquet", table, str(tmp_path / "w1"), null_safe_keys=False)
    r = tx.run_monthly_load(spark, f"{odd}/txn_raw.parquet", table, str(tmp_path / "w2"), null_safe_keys=False)
    nulls = r.table.where(F.col("country").isNull()).groupBy("year", "month").count()
    assert nulls.where("count > 1").count() > 0


def test_file_inventory_counts_partitions(spark, tmp_path, sf0001):
    from stockyard.sources.files import file_inventory, write_partitioned

    path = str(tmp_path / "p")
    write_partitioned(spark.read.parquet(f"{sf0001}/purchases.parquet"), path, ["year", "month"])
    inv = file_inventory(spark, path).collect()
    assert {r["content_kind"] for r in inv} == {"data"}
    assert len(inv) == spark.read.parquet(path).select("year", "month").distinct().count()


def test_load_over_several_files_reports_metrics(spark, tmp_path, odd):
    raw = spark.read.parquet(f"{odd}/txn_raw.parquet")
    landing = str(tmp_path / "landing")
    raw.repartition(3).write.parquet(landing)
    table = tx.create_monthly_table(spark, str(tmp_path / "t"))
    result = tx.run_monthly_load(spark, f"{landing}/*.parquet", table, str(tmp_path / "w"))
    m = result.metrics
    n_files = len(spark.read.parquet(landing).inputFiles())
    assert m["files_opened"] == n_files == 3
    assert m["rows_read"] == raw.count()
    assert m["rows_rejected"] == raw.where("event_date IS NULL").count()
    assert m["rows_written"] == raw.where("event_date IS NOT NULL").select("transaction_id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "w/landed/rows/accepted=false")).count() == m["rows_rejected"]


def test_restart_after_stop_equals_one_run(spark, odd):
    once = tx.transactions_monthly_job_query(spark, odd).collect()
    restarted = tx.transactions_monthly_restart_query(spark, odd).collect()
    assert_rows_equal(restarted, once, abs_tol=1e-9)


def test_ingest_reads_the_input_once(spark, tmp_path, odd):
    """One job scans the landing files; the quarantine and the counts lie beside the accepted rows."""
    raw = tx.read_landed(spark, f"{odd}/txn_raw.parquet")
    landed, counts = tx.ingest(raw, str(tmp_path / "load"))
    assert "txn_raw" not in landed._jdf.queryExecution().executedPlan().toString()
    assert counts["rows_read"] == raw.count() == counts["rows_accepted"] + counts["rows_rejected"] and counts["rows_rejected"] > 0
    assert spark.read.parquet(str(tmp_path / "load/rows/accepted=false")).count() == counts["rows_rejected"]
    assert spark.read.parquet(str(tmp_path / "load/_counts")).first()["rows_accepted"] == counts["rows_accepted"]
    none, counts = tx.ingest(raw.limit(0), str(tmp_path / "none"))
    assert none.count() == 0 == counts["rows_read"]


def test_a_first_load_without_rows_creates_the_table(spark, tmp_path):
    from stockyard.sources.files import create_or_append

    path = str(tmp_path / "monthly")
    rows = spark.createDataFrame([(2024, 5, "FR", 1.5, 2)], tx.monthly_schema())
    for load, count in ((rows.limit(0), 0), (rows.limit(0), 0), (rows, 1), (rows.limit(0), 1), (rows, 2)):
        create_or_append(load, path, ["year", "month"])
        table = spark.read.parquet(path)
        assert table.count() == count and set(table.columns) == set(rows.columns)
    assert dict(table.dtypes)["year"] == "int"
