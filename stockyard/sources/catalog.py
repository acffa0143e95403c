"""Catalog registration of Parquet tables written by the jobs.

Tables are external: the catalog only records a schema, a location and the
partitions, so writing data and registering it are separate, repeatable
steps.  Every statement is idempotent (IF NOT EXISTS, ADD PARTITIONS).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(schema)}")


def register_table(spark: SparkSession, name: str, df_schema, location: str, partition_cols: list[str] | None = None) -> None:
    """Create the external Parquet table ``name`` at ``location`` if it does not exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} ({cols}) USING parquet{parts} LOCATION '{location}'")


def sync_partitions(spark: SparkSession, name: str, drop_missing: bool = False) -> None:
    """Make the catalog's partitions match storage: add new ones, optionally drop vanished ones."""
    mode = "SYNC PARTITIONS" if drop_missing else "ADD PARTITIONS"
    spark.sql(f"MSCK REPAIR TABLE {_q(name)} {mode}")


def add_partitions(spark: SparkSession, name: str, partitions: DataFrame) -> int:
    """Register the distinct partition values of ``partitions`` (one row per partition).

    Only the distinct partition values reach the driver, a list bounded by
    the number of partitions, and they are added in one statement.
    """
    cols = partitions.columns
    values = partitions.select(*cols).distinct().collect()
    if not values:
        return 0
    specs = " ".join(
        "PARTITION (" + ", ".join(f"`{c}` = {_literal(r[c])}" for c in cols) + ")" for r in values
    )
    spark.sql(f"ALTER TABLE {_q(name)} ADD IF NOT EXISTS {specs}")
    return len(values)


def _literal(v) -> str:
    if v is None:
        raise ValueError("NULL partition value")
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_tables(spark: SparkSession, schema: str, tables: list[str]) -> None:
    """Drop tables and their schema so they can be registered at a new location."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {_q(schema + '.' + t)}")
    spark.sql(f"DROP DATABASE IF EXISTS {_q(schema)}")


def table_preview(df: DataFrame, n: int = 5, partition_cols: list[str] | None = None):
    """(summary, sample, schema) of a table.

    ``summary`` is one row: row count, column count, partition count and the
    sample size; all counts come from one aggregate.  ``sample`` holds at most
    ``n`` rows (which rows is not specified).
    """
    from pyspark.sql import functions as F

    partition_cols = partition_cols or []
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if partition_cols:
        aggs.append(F.count_distinct(F.struct(*partition_cols)).alias("n_partitions"))
    else:
        aggs.append(F.lit(1).cast("long").alias("n_partitions"))
    summary = df.agg(*aggs).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "n_partitions",
        F.least(F.col("n_rows"), F.lit(n)).cast("long").alias("sample_rows"),
    )
    return summary, df.limit(n), df.schema
