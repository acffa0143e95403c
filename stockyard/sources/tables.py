"""Read the warehouse tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filter pushdown happen in the scan once the caller
    selects and filters; nothing is read eagerly.
    """
    return spark.read.parquet(table_path(root, name))
