"""Raw-file scans and Parquet sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def scan_raw(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read CSV, JSON or Parquet files from a path or glob.

    With ``schema`` the files are read with that declared schema (no
    inference pass over the data).  Without it CSV gets a header and inferred
    types, which costs one extra pass and should stay a development aid.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "csv":
        reader = reader.option("inferSchema", "true")
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    return reader.options(**options).load(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with Snappy Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace the table at ``path`` with one folder per value of ``cols``.

    Rows are first clustered by the partition columns, so a small partition is
    one file; adaptive execution splits large ones among several tasks.
    """
    df.hint("rebalance", *cols).write.mode("overwrite").partitionBy(*cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def create_or_append(df: DataFrame, path: str, cols: list[str]) -> None:
    """Append ``df`` to the table at ``path``, partitioned by ``cols``; create it if absent.

    Rows of earlier loads are never touched.  A load without rows still creates
    the table: an empty file in a first partition holds its columns.
    """
    obs = Observation("appended")
    df.hint("rebalance", *cols).observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(*cols).parquet(path)
    if obs.get["n"]:
        return
    try:
        df.sparkSession.read.parquet(path)
    except AnalysisException:
        value = {c: "0" if isinstance(df.schema[c].dataType, NumericType) else "__HIVE_DEFAULT_PARTITION__" for c in cols}
        first = "/".join(f"{c}={v}" for c, v in value.items())
        df.drop(*cols).limit(0).write.mode("append").parquet(f"{path}/{first}")


def append_rows(df: DataFrame, path: str, columns: list[str]) -> int:
    """Append the named columns of ``df`` to the table at ``path``.

    Columns are matched by name.  Returns the number of rows appended,
    counted by an observation during the write, so the input is read once.
    An empty input appends no file and returns 0.
    """
    obs = Observation("appended")
    out = df.select(*columns).observe(obs, F.count(F.lit(1)).alias("n"))
    out.write.mode("append").parquet(path)
    return int(obs.get["n"])


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Files of a table with their size, grouped by content kind and partition.

    Uses the ``binaryFile`` source for its listing only: the file contents are
    never read because only ``path`` and ``length`` are selected.  Partition
    columns are recovered from ``key=value`` folder names.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(path)
    part_cols = [c for c in files.columns if c not in ("path", "modificationTime", "length", "content")]
    kind = (
        F.when(F.col("path").endswith(".parquet"), "data")
        .when(F.col("path").endswith(".crc"), "checksum")
        .otherwise("other")
    )
    return (
        files.select(kind.alias("content_kind"), *part_cols, "length")
        .groupBy("content_kind", *part_cols)
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("total_bytes"))
        .orderBy("content_kind", *part_cols)
    )
