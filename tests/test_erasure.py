import os

import pytest
from conftest import assert_rows_equal, duck

from stockyard.plans import erasure, erasure_sql, transactions, transactions_sql


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_report(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_rows_equal(erasure.customer_erasure_query(spark, root).collect(), duck(root, erasure_sql.CUSTOMER_ERASURE_SQL))


def test_erasure_touches_only_partitions_with_the_customer(spark, tmp_path):
    path = str(tmp_path / "orders")
    rows = [(1, "a", 2024, 1), (2, "b", 2024, 1), (2, "b", 2024, 1), (None, "c", 2024, 1), (2, "d", 2024, 2), (1, "e", 2024, 3), (1, "f", None, 4)]
    spark.createDataFrame(rows, "id int, v string, year int, month int").write.partitionBy("year", "month").parquet(path)
    before = _files(path)
    report = {r[:2]: r[2:] for r in map(tuple, erasure.erase_rows(spark, path, "id", [1, 99], ["year", "month"]).collect())}
    assert report == {(2024, 1): (4, 1, 3), (2024, 2): (1, 0, 1), (2024, 3): (1, 1, 0), (None, 4): (1, 1, 0)}
    after = _files(path)
    assert {f for f in before if before[f] == after.get(f)} == {f for f in before if "year=2024/month=2" in f}
    left = spark.read.parquet(path).collect()
    assert sorted(r["v"] for r in left) == ["b", "b", "c", "d"]
    again = erasure.erase_rows(spark, path, "id", [1, 99], ["year", "month"]).collect()
    assert sum(r["rows_erased"] for r in again) == 0 and _files(path) == after


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_rows_equal(transactions.monthly_restatements_query(spark, root).collect(), duck(root, transactions_sql.MONTHLY_RESTATEMENTS_SQL))
