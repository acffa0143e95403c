import datetime
import os

import pytest
from pyspark.sql import functions as F

from stockyard.plans import shop, shop_load, star, transactions
from stockyard.plans.transactions import RAW_SCHEMA
from stockyard.sources import catalog
from stockyard.sources.versions import VersionedTable
from stockyard.streaming import corrections, dimensions, points as points_stream, shop as shop_stream, transactions as txn_stream

from conftest import assert_rows_equal


def _split(spark, root, name, out, parts, order):
    """Write a table as several landing files, oldest first, for a multi-batch stream."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(out)
    return f"{out}/*.parquet"


def test_revenue_stream_equals_batch_and_restart_adds_nothing(spark, sf001, tmp_path):
    pattern = _split(spark, sf001, "purchases", str(tmp_path / "landing"), 4, "order_date")
    buyers = spark.read.parquet(f"{sf001}/buyers.parquet")
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    shop_stream.stream_order_totals(spark, pattern, buyers, out, ck, files_per_batch=1)
    first = shop_stream.revenue_by_country_from_totals(spark, out).collect()
    shop_stream.stream_order_totals(spark, pattern, buyers, out, ck, files_per_batch=1)
    again = shop_stream.revenue_by_country_from_totals(spark, out).collect()
    batch = shop.revenue_by_country(spark.read.parquet(f"{sf001}/purchases.parquet"), buyers, k=1000).collect()
    assert len(os.listdir(out)) >= 4
    assert_rows_equal(first, batch)
    assert_rows_equal(again, batch)


def test_transaction_stream_equals_batch_rollup(spark, odd, tmp_path):
    pattern = _split(spark, odd, "txn_raw", str(tmp_path / "landing"), 5, "landing_date")
    out, ck = str(tmp_path / "surv"), str(tmp_path / "ck")
    txn_stream.stream_survivors(spark, pattern, out, ck, files_per_batch=1)
    txn_stream.stream_survivors(spark, pattern, out, ck, files_per_batch=1)
    got = txn_stream.rollup_from_survivors(spark, out).collect()
    want = transactions.monthly_transactions_query(spark, odd).collect()
    assert_rows_equal(got, want, abs_tol=1e-6)


def test_dimension_stream_equals_batch_merge(spark, sf001, tmp_path):
    pattern = _split(spark, sf001, "star_feed", str(tmp_path / "landing"), 3, "source11")
    table = VersionedTable(spark, str(tmp_path / "dest2"))
    table.publish(spark.read.parquet(f"{sf001}/dest2.parquet"), "create")
    ck = str(tmp_path / "ck")
    dimensions.stream_dimension_merge(spark, pattern, table, ck, files_per_batch=1)
    n_loads = table.latest_load()
    dimensions.stream_dimension_merge(spark, pattern, table, ck, files_per_batch=1)
    assert table.latest_load() == n_loads >= 3
    got = {r["source21"]: r for r in table.read().collect()}
    batch = {r["source21"]: r for r in star.dest2_merge_query(spark, sf001).collect()}
    assert got.keys() == batch.keys()
    assert all(got[k]["dest2_cle_primaire_auto_incremente"] == batch[k]["dest2_cle_primaire_auto_incremente"] for k in got)
    feed = spark.read.parquet(f"{sf001}/star_feed.parquet").where("source21 IS NOT NULL")
    agreeing = feed.groupBy("source21").agg(F.count_distinct(F.struct("source22", "source23")).alias("n")).where("n = 1")
    for r in agreeing.join(feed, "source21").select("source21", "source22", "source23").distinct().collect():
        assert (got[r["source21"]]["source22"], got[r["source21"]]["source23"]) == (r["source22"], r["source23"])


def test_points_stream_appends_once(spark, sf0001, tmp_path):
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    points_stream.stream_point_projection(spark, f"{sf0001}/geo_points*.parquet", target, ck)
    points_stream.stream_point_projection(spark, f"{sf0001}/geo_points*.parquet", target, ck)
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{sf0001}/geo_points.parquet").count()


def test_shop_load_twice_replaces_tables(spark, sf0001, tmp_path):
    buyers, products, purchases = shop.shop_tables(spark, sf0001)
    wh = str(tmp_path / "wh")
    for _ in range(2):
        out = shop_load.load_shop(spark, buyers, products, purchases, wh, "shop_twice")
    assert out["orders"].count() == purchases.count()
    assert spark.sql("SHOW PARTITIONS shop_twice.orders").count() == purchases.select("year", "month").distinct().count()
    catalog.drop_tables(spark, "shop_twice", ["customers", "products", "orders"])


def test_partition_registration_is_idempotent(spark, sf0001, tmp_path):
    purchases = spark.read.parquet(f"{sf0001}/purchases.parquet")
    path = str(tmp_path / "orders")
    purchases.write.partitionBy("year", "month").parquet(path)
    catalog.create_schema(spark, "parts_once")
    catalog.register_table(spark, "parts_once.orders", purchases.schema, path, ["year", "month"])
    assert spark.table("parts_once.orders").count() == 0  # nothing registered yet
    parts = purchases.select("year", "month")
    catalog.add_partitions(spark, "parts_once.orders", parts)
    catalog.add_partitions(spark, "parts_once.orders", parts)
    assert spark.table("parts_once.orders").count() == purchases.count()
    catalog.drop_tables(spark, "parts_once", ["orders"])


def test_table_preview_returns_sample_and_schema(spark, sf0001):
    summary, sample, schema = catalog.table_preview(spark.read.parquet(f"{sf0001}/purchases.parquet"), 3, ["year", "month"])
    row = summary.first()
    assert row["n_columns"] == 10 and row["sample_rows"] == 3 and sample.count() == 3 and len(schema.fields) == 10


def test_stream_forgets_transactions_after_the_correction_delay(spark, tmp_path):
    # Made-up landings of three transactions; number 1 comes back after its delay has passed.
    day = lambda n: datetime.date(2024, 1, 1) + datetime.timedelta(n)
    landed = [(1, 5, 10.0, 0), (2, 6, None, 1), (1, 5, 20.0, 10), (1, 5, 30.0, 30), (3, 7, 1.0, 31), (1, 5, 40.0, 31), (2, 6, 5.0, 80), (1, 5, 50.0, 90)]
    source = tmp_path / "in"
    for k in range(0, len(landed), 2):
        rows = [(t, day(0), user, "FR", amount, day(n)) for t, user, amount, n in landed[k : k + 2]]
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
        corrections.stream_openings(spark, f"{source}/*.parquet", out, checkpoint)  # a restart for every delivery
    corrections.stream_openings(spark, f"{source}/*.parquet", out, checkpoint)
    (total,) = corrections.rollup_from_openings(spark, out).collect()
    assert total["total_eur"] == pytest.approx(0.92 * (30 + 40 + 50 + 1 + 5)) and total["unique_users"] == 3
    last = max(f for f in os.listdir(out) if f.startswith("open="))
    assert [tuple(r) for r in spark.read.parquet(f"{out}/{last}").orderBy("transaction_id").collect()] == [(1, 19723 + 90), (2, 19723 + 80)]


def test_stream_with_short_corrections_equals_the_batch_rollup(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    corrections.stream_openings(spark, f"{odd}/txn_raw*.parquet", out, str(tmp_path / "checkpoint"), delay=100_000)
    assert_rows_equal(corrections.rollup_from_openings(spark, out).collect(), transactions.monthly_transactions_query(spark, odd).collect())
