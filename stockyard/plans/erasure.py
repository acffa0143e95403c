"""Erase customers from stored tables, as privacy law asks.

Only partitions that hold an erased customer are written anew; the files of all
others stay as they are.  What remains of a partition is first written beside the
table, so a run that stops part way can be repeated and loses no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import cut_lineage, new_run_dir
from stockyard.sources.files import overwrite_partitions, write_parquet, write_partitioned
from stockyard.sources.tables import read_table

PARTITIONS = ["year", "month"]


def _same(a: DataFrame, b: DataFrame, cols: list[str]) -> Column:
    return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in cols), F.lit(True))


def _counts(rows: DataFrame, cols: list[str], **counts: Column) -> DataFrame:
    return rows.groupBy(*cols).agg(*(c.alias(name) for name, c in counts.items()))


def erase_rows(spark: SparkSession, path: str, key: str, ids: list[int], cols: list[str]) -> DataFrame:
    """Remove the rows of the table at ``path`` whose ``key`` is one of ``ids``.

    ``cols`` are the columns that partition the table, if any.  Rows without a key
    stay.  Returns ``rows_before, rows_erased, rows_after`` for each partition held
    before, the last as read back; a partition without rows left keeps an empty file.
    """
    table = spark.read.parquet(path)
    schema = table.schema
    erased = F.coalesce(F.col(key).isin(ids), F.lit(False))
    before = cut_lineage(_counts(table, cols, rows_before=F.count(F.lit(1)), rows_erased=F.count_if(erased)), "erasure-counts")
    touched = before.where("rows_erased > 0")
    if not touched.isEmpty():
        rest = table.where(~erased)
        if cols:
            rest = cut_lineage(rest.join(touched, _same(rest, touched, cols), "left_semi"), "erasure-rest")
            overwrite_partitions(rest, path, cols)
            for gone in touched.where("rows_before = rows_erased").select(*cols).collect():
                folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if gone[c] is None else gone[c]}" for c in cols)
                write_parquet(rest.drop(*cols).limit(0), f"{path}/{folder}")
        else:
            write_parquet(cut_lineage(rest, "erasure-rest"), path)
    after = _counts(spark.read.schema(schema).parquet(path), cols, rows_after=F.count(F.lit(1)))
    return before.join(after, _same(before, after, cols), "left").select(
        *(before[c] for c in cols), "rows_before", "rows_erased", F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after")
    )


def erase_customers(spark: SparkSession, warehouse: str, ids: list[int]) -> DataFrame:
    """Erase customers from buyers, purchases and raw transactions below ``warehouse``; one row per table and partition."""
    reports = []
    for name, key, cols in (("buyers", "customer_id", []), ("purchases", "customer_id", PARTITIONS), ("txn_raw", "user_id", PARTITIONS)):
        found = erase_rows(spark, f"{warehouse}/{name}", key, ids, cols)
        parts = (F.col(c) if cols else F.lit(None).cast("int").alias(c) for c in PARTITIONS)
        reports.append(found.select(F.lit(name).alias("table_name"), *parts, "rows_before", "rows_erased", "rows_after"))
    return reduce(DataFrame.unionByName, reports)


def store_tables(spark: SparkSession, root: str, warehouse: str) -> None:
    """Write the three tables: purchases by month of order, transactions by month of landing."""
    write_parquet(read_table(spark, root, "buyers"), f"{warehouse}/buyers")
    write_partitioned(read_table(spark, root, "purchases"), f"{warehouse}/purchases", PARTITIONS)
    landed = read_table(spark, root, "txn_raw").withColumns({"year": F.year("landing_date"), "month": F.month("landing_date")})
    write_partitioned(landed, f"{warehouse}/txn_raw", PARTITIONS)


def customer_erasure_query(spark: SparkSession, root: str, ids: tuple[int, ...] = (11, 23, 42)) -> DataFrame:
    """Store the shop and transaction tables, then erase the customers ``ids`` from them."""
    warehouse = new_run_dir(spark, "erasure")
    store_tables(spark, root, warehouse)
    return erase_customers(spark, warehouse, list(ids))
