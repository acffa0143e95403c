"""Merges that yield the next state of a table as a DataFrame.

Parquet tables refuse ``MERGE INTO``, so each merge is one full outer join of
target and source on the merge key, with presence flags on both sides.  A
column takes the source value when the row is inserted or updated and the
target value otherwise; flags are used instead of ``coalesce`` so that an
update to NULL is applied.  No merge deletes: target rows absent from the
source are kept ("retained").
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import any_differs, surrogate_key
from stockyard.operators.dedup import keep_first

_T = "__in_target"
_S = "__in_source"


def _key_condition(t: DataFrame, s: DataFrame, keys: list[str], null_safe: bool) -> Column:
    parts = [t[k].eqNullSafe(s[k]) if null_safe else (t[k] == s[k]) for k in keys]
    return reduce(lambda a, b: a & b, parts)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], measures: list[str], null_safe: bool = True) -> DataFrame:
    """Replace the measures of target rows matching an update row; add the others.

    Keys compare NULL-safely by default, so a NULL key matches the NULL key of
    the previous load and a replay changes nothing; ``null_safe=False``
    restores plain equality.  ``updates`` must hold one row per key.  Every
    target row matching an update row takes its measures (several target rows
    may match one key); unmatched update rows are appended.
    """
    cols = keys + measures
    t = target.select(*cols, F.lit(True).alias(_T)).alias("t")
    s = updates.select(*cols, F.lit(True).alias(_S)).alias("s")
    j = t.join(s, _key_condition(t, s, keys, null_safe), "full")
    out = [F.when(F.col(f"t.{_T}"), F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in keys]
    out += [F.when(F.col(f"s.{_S}"), F.col(f"s.{m}")).otherwise(F.col(f"t.{m}")).alias(m) for m in measures]
    action = (
        F.when(F.col(f"t.{_T}") & F.col(f"s.{_S}"), "update")
        .when(F.col(f"t.{_T}"), "retained")
        .otherwise("insert")
    )
    return j.select(*out, action.alias("action"))


def one_row_per_key(source: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Collapse a feed to one row per non-NULL key.

    Identical rows collapse; where rows of a key disagree, the attribute tuple
    comes whole from the row that sorts first (NULLs first, then ascending),
    so every run picks the same one.
    """
    rows = source.where(F.col(key).isNotNull()).select(key, *attrs)
    return keep_first(rows, [key], [F.asc_nulls_first(a) for a in attrs])


def merge_dimension(
    target: DataFrame,
    source: DataFrame,
    key: str,
    surrogate_col: str,
    namespace: str,
    watch: list[str],
    update: list[str] | None = None,
    insert_only: list[str] | None = None,
) -> DataFrame:
    """Type-1 merge of ``source`` into ``target`` on business key ``key``.

    * insert: key only in the source; gets a surrogate key made from
      ``namespace`` and the business key (repeatable, so a replay or restart
      assigns the same key and inserts nothing twice);
    * update: key on both sides and a ``watch`` column differs NULL-safely;
      the ``update`` columns take the source values;
    * unchanged: key on both sides and every watched column equal;
    * retained: key only in the target, kept as it was.

    Existing surrogate keys never change.  ``insert_only`` columns are written
    on insert and never updated.  ``source`` must hold one row per key (see
    ``one_row_per_key``).  Returns the next state with an ``action`` column.
    """
    update = list(update if update is not None else watch)
    insert_only = list(insert_only or [])
    attrs = list(dict.fromkeys(update + insert_only + [c for c in watch]))
    t_cols = [surrogate_col, key] + [c for c in target.columns if c not in (surrogate_col, key)]
    t = target.select(*t_cols, F.lit(True).alias(_T)).alias("t")
    s = source.select(key, *attrs, F.lit(True).alias(_S)).alias("s")
    j = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    both = F.col(f"t.{_T}") & F.col(f"s.{_S}")
    changed = any_differs([(F.col(f"t.{c}"), F.col(f"s.{c}")) for c in watch])
    action = (
        F.when(both & changed, "update")
        .when(both, "unchanged")
        .when(F.col(f"t.{_T}"), "retained")
        .otherwise("insert")
    )
    j = j.withColumn("__action", action)
    is_insert = F.col("__action") == "insert"
    is_update = F.col("__action") == "update"
    out = [
        F.when(is_insert, surrogate_key(namespace, F.col(f"s.{key}"))).otherwise(F.col(f"t.{surrogate_col}")).alias(surrogate_col),
        F.when(is_insert, F.col(f"s.{key}")).otherwise(F.col(f"t.{key}")).alias(key),
    ]
    target_attrs = [c for c in t_cols if c not in (surrogate_col, key)]
    for c in target_attrs + [a for a in attrs if a not in target_attrs]:
        src = F.col(f"s.{c}") if c in attrs else F.lit(None)
        tgt = F.col(f"t.{c}") if c in target_attrs else F.lit(None)
        if c in update:
            val = F.when(is_insert | is_update, src).otherwise(tgt)
        elif c in attrs:
            val = F.when(is_insert, src).otherwise(tgt)
        else:
            val = tgt
        out.append(val.alias(c))
    return j.select(*out, F.col("__action").alias("action"))


def merge_counts(merged: DataFrame) -> DataFrame:
    """Rows before and after a merge, with inserted, updated, unchanged and retained counts."""
    return merged.agg(
        F.count_if(F.col("action") != "insert").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("action") == "insert").alias("n_inserted"),
        F.count_if(F.col("action") == "update").alias("n_updated"),
        F.count_if(F.col("action") == "unchanged").alias("n_unchanged"),
        F.count_if(F.col("action") == "retained").alias("n_retained"),
    )
