"""Data-quality checks as DataFrames.

A check returns either its offending rows or report rows.  Report rows are
built from one aggregate per input table, so each table is scanned once per
report, and only the handful of verdict rows ever reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import BLANK_PATTERN, any_differs

OK = "OK"
FAILED = "FAILED"


def status(passed: Column) -> Column:
    return F.when(passed, F.lit(OK)).otherwise(F.lit(FAILED))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: NULL count and the table's row count (one scan)."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        F.col("__rows").alias("n_rows"),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n_null")) for i, c in enumerate(cols)])
        ),
    )
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", "n_null", "n_rows")


def blank_count(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Rows whose ``column`` is empty or white space only; NULL is not blank."""
    return df.agg(F.count_if(F.col(column).isNotNull() & F.col(column).rlike(BLANK_PATTERN)).alias("n_blank")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "n_blank"
    )


def too_long(df: DataFrame, table_name: str, key: str, column: str, limit: int = 255) -> DataFrame:
    """Rows whose ``column`` has more than ``limit`` characters (code points)."""
    return df.where(F.length(column) > limit).select(
        F.lit(table_name).alias("table_name"), F.col(key), F.length(column).cast("int").alias("length")
    )


def duplicate_keys(df: DataFrame, key: str, kind: str) -> DataFrame:
    """Values of ``key`` occurring more than once (NULL is one value), with counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(kind).alias("key_kind"), F.col(key).cast("string").alias("key_value"), "n")
    )


def missing_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose key finds no target row (NULL keys never match)."""
    return source.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti").select(
        *source.columns
    )


def value_diff(source: DataFrame, target: DataFrame, key: str, attrs: list[str], source_suffix: str, target_suffix: str) -> DataFrame:
    """Joined rows where any attribute differs NULL-safely, both values shown."""
    s = source.select(key, *attrs).alias("s")
    t = target.select(key, *attrs).alias("t")
    j = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"))
    cols = [F.col(f"s.{key}").alias(key)]
    for a in attrs:
        cols += [F.col(f"s.{a}").alias(f"{a}_{source_suffix}"), F.col(f"t.{a}").alias(f"{a}_{target_suffix}")]
    return j.where(any_differs([(F.col(f"s.{a}"), F.col(f"t.{a}")) for a in attrs])).select(*cols)


COMPARATORS = ("eq", "zero", "gte")


def expectation_rows(values: DataFrame, expectations: list[tuple[str, str, object]]) -> DataFrame:
    """Compare named scalars with expected values.

    ``values`` is a one-row DataFrame holding one column per scalar name.
    ``expectations`` lists (name, comparator, expected) with comparator
    ``eq`` (equal), ``zero`` (equal to 0) or ``gte`` (at least expected);
    ``expected`` is a literal or a column of ``values``.  An unknown
    comparator is an error rather than a silent pass.
    """
    rows = []
    for name, comp, expected in expectations:
        if comp not in COMPARATORS:
            raise ValueError(f"unknown comparator {comp!r} for {name}; use one of {COMPARATORS}")
        v = F.col(name).cast("double")
        if comp == "zero":
            expected = 0
        e = (expected if isinstance(expected, Column) else F.lit(expected)).cast("double")
        passed = (v == e) if comp in ("eq", "zero") else (v >= e)
        rows.append(
            F.struct(
                F.lit(name).alias("check_name"),
                F.lit(comp).alias("comparator"),
                v.alias("value"),
                e.alias("expected"),
                F.coalesce(passed, F.lit(False)).alias("passed"),
            )
        )
    out = values.select(F.inline(F.array(*rows)))
    return out.withColumn("status", status(F.col("passed")))


def gate_summary(checks: DataFrame) -> DataFrame:
    """Passed and failed counts of a check report, one verdict and a summary.

    ``checks`` has ``check_name`` and a boolean ``passed``.  The summary names
    every failed check.
    """
    return checks.agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(F.col("passed")).alias("n_passed"),
        F.count_if(~F.col("passed")).alias("n_failed"),
        F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed"),
        F.array_join(F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("check_name")))), ", ").alias("failed"),
    ).select(
        "n_checks",
        "n_passed",
        "n_failed",
        "passed",
        F.when(F.col("n_failed") == 0, F.format_string("%d/%d checks passed", "n_passed", "n_checks"))
        .otherwise(F.format_string("%d/%d checks failed: %s", "n_failed", "n_checks", "failed"))
        .alias("summary"),
    )


class GateFailed(RuntimeError):
    """Raised when a quality gate fails; the load stops before any write."""


def enforce(summary: DataFrame) -> dict:
    """Collect the one-row gate summary and raise when it failed."""
    row = summary.first().asDict()
    if not row["passed"]:
        raise GateFailed(row["summary"])
    return row


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
