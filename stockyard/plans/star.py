"""Star-schema load from a flat feed, and its quality checks.

The flat feed carries one fact (business key source11, attribute source12)
and three dimensions: customers dest2 (source21; source22, source23), areas
dest3 (source31; source32, source33) and priorities dest4 (source41;
source42).  Dimensions are merged first and written; the fact then resolves
its foreign keys against the committed dimensions with inner joins, so a
fact row never points at a key that was not published.

Surrogate keys are md5-based UUIDs of the table name and business key: a
replay, a restart or a stream micro-batch assigns the very key a first run
assigned, which makes every merge idempotent and keys checkable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.operators import quality as q
from stockyard.operators.dedup import keep_first
from stockyard.operators.merge import merge_counts, merge_dimension, one_row_per_key
from stockyard.session import cut_lineage, new_run_dir
from stockyard.sources.tables import read_table
from stockyard.sources.versions import BucketedTable, VersionedTable


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    attrs: tuple

    @property
    def surrogate(self) -> str:
        return f"{self.name}_cle_primaire_auto_incremente"

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, self.key, *self.attrs]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.surrogate, T.StringType(), False), T.StructField(self.key, T.StringType(), False)]
            + [T.StructField(a, T.StringType(), True) for a in self.attrs]
        )


CUSTOMERS = Dimension("dest2", "source21", ("source22", "source23"))
AREAS = Dimension("dest3", "source31", ("source32", "source33"))
PRIORITIES = Dimension("dest4", "source41", ("source42",))
DIMENSIONS = (CUSTOMERS, AREAS, PRIORITIES)
FACT_PK = "dest1_cle_primaire_auto_incremente"
FACT_SCHEMA = T.StructType(
    [
        T.StructField(FACT_PK, T.StringType(), False),
        T.StructField("dest2_cle_primaire_auto_incremente", T.StringType(), True),
        T.StructField("dest3_cle_primaire_auto_incremente", T.StringType(), True),
        T.StructField("dest4_cle_primaire_auto_incremente", T.StringType(), True),
        T.StructField("source11", T.StringType(), False),
        T.StructField("source12", T.StringType(), True),
    ]
)


#: Buckets of the fact table; one should hold a few hundred MB.
FACT_BUCKETS = 16


def merge_dim(feed: DataFrame, target: DataFrame, dim: Dimension) -> DataFrame:
    """Next state of ``dim`` after merging the feed, with an ``action`` column."""
    source = one_row_per_key(feed, dim.key, list(dim.attrs))
    return merge_dimension(target.select(*dim.columns), source, dim.key, dim.surrogate, dim.name, list(dim.attrs))


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> None:
    """Raise when a column declared NOT NULL holds a NULL (Parquet does not enforce it)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise ValueError(f"{table}: NULL in NOT NULL columns {bad}")


def next_state(path: str, initial: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Merge a load into the versioned table at ``path``, created from ``initial`` if absent.

    Returns the table after the load, and the merged rows with their ``action``.
    The counts of each action are kept in the load's audit row.
    """
    table = VersionedTable(initial.sparkSession, path, schema=initial.schema)
    if not table.exists():
        table.publish(initial, "create")
    merged = cut_lineage(merge(table.read()), "merged")
    counts = {f"{r['action']}-records": r["count"] for r in merged.groupBy("action").count().collect()}
    table.publish(merged.select(*initial.columns), "merge", counts | {"added-records": counts.get("insert-records", 0)})
    return table.read(), merged


def resolve_fact(feed: DataFrame, dims: dict) -> DataFrame:
    """Fact rows with foreign keys looked up in the committed dimensions.

    One row per source11 among feed rows whose three dimension keys are all
    non-NULL; disagreeing rows of one source11 give the first by source12, NULL last.
    Inner joins drop a row whose key misses in any dimension.
    """
    rows = feed.where(F.col("source21").isNotNull() & F.col("source31").isNotNull() & F.col("source41").isNotNull())
    rows = keep_first(
        rows.select("source11", "source12", "source21", "source31", "source41"),
        ["source11"],
        [F.asc_nulls_last("source12"), F.asc("source21"), F.asc("source31"), F.asc("source41")],
    )
    for dim in DIMENSIONS:
        rows = rows.join(dims[dim.name].select(dim.surrogate, dim.key), dim.key)
    return rows


@dataclass
class StarLoad:
    dims: dict
    fact: DataFrame
    resolved: DataFrame
    feed: DataFrame
    actions: DataFrame


def load_star(spark: SparkSession, feed: DataFrame, dest2: DataFrame, out_dir: str, fact_buckets: int = FACT_BUCKETS) -> StarLoad:
    """Merge the three dimensions, commit them, then merge the fact.

    The tables below ``out_dir`` outlive a load: the next one with the same
    folder builds on them.  ``dest2`` only starts the customer dimension.  The
    fact is kept in ``fact_buckets``, and a load writes only those it has rows for.
    """
    dims = {}
    for dim in DIMENSIONS:
        initial = dest2.select(*dim.columns) if dim is CUSTOMERS else spark.createDataFrame([], dim.schema())
        committed, _ = next_state(f"{out_dir}/{dim.name}", initial, lambda current: merge_dim(feed, current, dim))
        check_not_null(committed, dim.name, [dim.surrogate, dim.key])
        dims[dim.name] = committed
    resolved = resolve_fact(feed, dims)
    source = resolved.select(
        "source11",
        "source12",
        *[F.col(d.surrogate) for d in DIMENSIONS],
    )
    fact_attrs = [d.surrogate for d in DIMENSIONS] + ["source12"]
    source = cut_lineage(source, "fact-source")
    table = BucketedTable(spark, f"{out_dir}/dest1", "source11", FACT_SCHEMA, fact_buckets)
    merged = table.merge(source, lambda current: merge_dimension(current, source, "source11", FACT_PK, "dest1", fact_attrs))
    check_not_null(merged, "dest1", [FACT_PK, "source11"])
    fact = table.read()
    actions = fact.select("source11").join(merged.select("source11", "action"), "source11", "left")
    return StarLoad(dims, fact, resolved, feed, actions.select("source11", F.coalesce("action", F.lit("retained")).alias("action")))


def fact_with_business_keys(load: StarLoad) -> DataFrame:
    """Fact rows with the business keys behind their foreign keys."""
    f = load.fact
    for dim in DIMENSIONS:
        f = f.join(load.dims[dim.name].select(dim.surrogate, dim.key), dim.surrogate, "left")
    return f.select(
        F.col(FACT_PK).alias("fact_pk"), "source11", "source12", "source21", "source31", "source41"
    )


def foreign_key_violations(load: StarLoad) -> DataFrame:
    """Fact rows whose non-NULL foreign key matches no dimension key."""
    parts = []
    for dim in DIMENSIONS:
        fk = dim.surrogate
        dangling = load.fact.where(F.col(fk).isNotNull()).join(load.dims[dim.name].select(fk), fk, "left_anti")
        parts.append(dangling.select(F.lit(dim.name).alias("dimension"), "source11", F.col(fk).alias("foreign_key")))
    return q.union_all(parts)


def star_diff(load: StarLoad) -> DataFrame:
    """Feed rows whose fact attribute or resolved keys disagree with the loaded fact."""
    f = load.fact.alias("f")
    rows = load.feed.select("source11", "source12", "source21", "source31", "source41")
    for dim in DIMENSIONS:
        rows = rows.join(load.dims[dim.name].select(dim.key, F.col(dim.surrogate).alias(f"{dim.name}_found")), dim.key)
    j = rows.alias("r").join(f, F.col("r.source11") == F.col("f.source11"))
    key_mismatch = q.any_differs(
        [(F.col(f"r.{d.name}_found"), F.col(f"f.{d.surrogate}")) for d in DIMENSIONS]
    )
    return j.where(q.any_differs([(F.col("r.source12"), F.col("f.source12"))]) | key_mismatch).select(
        F.col("r.source11").alias("source11"),
        F.col("r.source12").alias("source12_source"),
        F.col("f.source12").alias("source12_dest1"),
        key_mismatch.alias("key_mismatch"),
    )


def scorecard(load: StarLoad) -> DataFrame:
    """Seven verdicts for a star load, sorted by check name."""
    dest2 = load.dims["dest2"]
    d2 = dest2.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(CUSTOMERS.surrogate).isNull()).alias("null_pk"),
        (F.count(CUSTOMERS.surrogate) - F.count_distinct(CUSTOMERS.surrogate)).alias("dup_pk"),
    )
    feed_keys = load.feed.agg(F.count_distinct("source21").alias("feed_keys"))
    fk = foreign_key_violations(load).groupBy().pivot("dimension", [d.name for d in DIMENSIONS]).count()
    fk = fk.select(*[F.coalesce(F.col(d.name), F.lit(0)).alias(f"fk_{d.name}") for d in DIMENSIONS])
    acc = (
        load.feed.select("source11", "source12")
        .alias("r")
        .join(load.fact.select("source11", "source12").alias("f"), "source11")
        .agg(F.count_if(q.any_differs([(F.col("r.source12"), F.col("f.source12"))])).alias("acc"))
    )
    one = d2.crossJoin(feed_keys).crossJoin(fk).crossJoin(acc)
    checks = [
        ("dest1_accuracy_source12", F.col("acc")),
        ("dest1_fk_dest2", F.col("fk_dest2")),
        ("dest1_fk_dest3", F.col("fk_dest3")),
        ("dest1_fk_dest4", F.col("fk_dest4")),
        ("dest2_pk_not_null", F.col("null_pk")),
        ("dest2_pk_unique", F.col("dup_pk")),
        ("dest2_volume", F.col("rows") - F.col("feed_keys")),
    ]
    rows = one.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), v.cast("long").alias("value")) for n, v in checks]))
    )
    return rows.select("check_name", q.status(F.col("value") == 0).alias("status"), "value").orderBy("check_name")


# Customer-dimension checks against the feed.


def dq_volume(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    e = feed.agg(F.count_distinct("source21").alias("expected"))
    v = dest2.agg(F.count(F.lit(1)).alias("value"))
    return v.crossJoin(e).select(
        F.lit("dest2_volume").alias("check_name"),
        q.status(F.col("value") == F.col("expected")).alias("status"),
        "value",
        "expected",
    )


def dq_volume_gap(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    keys = feed.select("source21").where(F.col("source21").isNotNull()).distinct().alias("s")
    d = dest2.select("source21", CUSTOMERS.surrogate).alias("d")
    j = keys.join(d, F.col("s.source21") == F.col("d.source21"), "full")
    return j.agg(
        F.count_distinct(F.col("s.source21")).alias("n_source"),
        F.count_distinct(F.col(f"d.{CUSTOMERS.surrogate}")).alias("n_target"),
    ).select("n_source", "n_target", (F.col("n_source") - F.col("n_target")).alias("gap"))


def dq_missing(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    return q.missing_rows(feed.select("source21"), dest2, "source21")


def dq_orphans(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    return q.missing_rows(dest2.select(CUSTOMERS.surrogate, "source21"), feed, "source21")


def dq_unique(dest2: DataFrame) -> DataFrame:
    return q.duplicate_keys(dest2, CUSTOMERS.surrogate, "primary").unionByName(
        q.duplicate_keys(dest2, "source21", "business")
    )


def dq_null_counts(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    return q.null_counts(dest2, "dest2").unionByName(q.null_counts(feed, "star_feed"))


def dq_blank(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    return q.blank_count(feed, "star_feed", "source22").unionByName(q.blank_count(dest2, "dest2", "source22"))


def dq_too_long(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    return q.too_long(feed, "star_feed", "source21", "source22").unionByName(
        q.too_long(dest2, "dest2", "source21", "source22")
    )


def dq_value_diff(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    return q.value_diff(feed, dest2, "source21", ["source22", "source23"], "source", "dest2")


def dq_expectation(feed: DataFrame, dest2: DataFrame) -> DataFrame:
    """Named scalars of the customer dimension checked against expectations."""
    feed_keys = feed.agg(F.count_distinct("source21").alias("feed_customer_keys"))
    d2 = dest2.agg(
        F.count(F.lit(1)).alias("dest2_rows"),
        F.count_if(F.col(CUSTOMERS.surrogate).isNull()).alias("dest2_null_pk"),
        (F.count(F.lit(1)) - F.count_distinct("source21")).alias("dest2_duplicate_business_keys"),
    )
    missing = (
        dq_missing(feed, dest2).where(F.col("source21").isNotNull()).agg(F.count(F.lit(1)).alias("feed_customers_missing"))
    )
    values = feed_keys.crossJoin(d2).crossJoin(missing)
    return q.expectation_rows(
        values,
        [
            ("dest2_rows", "eq", F.col("feed_customer_keys")),
            ("dest2_rows", "gte", 1),
            ("dest2_null_pk", "zero", 0),
            ("dest2_duplicate_business_keys", "zero", 0),
            ("feed_customers_missing", "zero", 0),
        ],
    )


def dq_idempotent(spark: SparkSession, feed: DataFrame, dest2: DataFrame, out_dir: str) -> DataFrame:
    """Merge once, commit, merge again with the same feed; the replay must change nothing."""
    first = cut_lineage(merge_dim(feed, dest2, CUSTOMERS).drop("action"), "dest2")
    second = merge_dim(feed, first, CUSTOMERS)
    c = merge_counts(second)
    return c.select(
        "rows_before",
        "rows_after",
        "n_inserted",
        "n_updated",
        q.status(
            (F.col("rows_after") == F.col("rows_before")) & (F.col("n_inserted") == 0) & (F.col("n_updated") == 0)
        ).alias("status"),
    )


def dq_key_stability(before: DataFrame, after: DataFrame) -> DataFrame:
    """(surrogate key, business key) pairs present before and absent after (EXCEPT DISTINCT)."""
    cols = [CUSTOMERS.surrogate, "source21"]
    return before.select(*cols).subtract(after.select(*cols))


# Entry points over a folder of tables.


def _feed_dest2(spark: SparkSession, root: str):
    return read_table(spark, root, "star_feed"), read_table(spark, root, "dest2")


def dest2_merge_query(spark: SparkSession, root: str) -> DataFrame:
    feed, dest2 = _feed_dest2(spark, root)
    return next_state(f"{new_run_dir(spark, 'dest2_merge')}/dest2", dest2, lambda current: merge_dim(feed, current, CUSTOMERS))[1]


def _first_load(spark: SparkSession, root: str, dim: Dimension) -> DataFrame:
    feed = read_table(spark, root, "star_feed")
    empty = spark.createDataFrame([], dim.schema())
    return next_state(f"{new_run_dir(spark, f'{dim.name}_merge')}/{dim.name}", empty, lambda current: merge_dim(feed, current, dim))[1]


def dest3_merge_query(spark: SparkSession, root: str) -> DataFrame:
    return _first_load(spark, root, AREAS)


def dest4_merge_query(spark: SparkSession, root: str) -> DataFrame:
    return _first_load(spark, root, PRIORITIES)


def star_schema_load_query(spark: SparkSession, root: str) -> DataFrame:
    feed, dest2 = _feed_dest2(spark, root)
    out = new_run_dir(spark, "star")
    load = load_star(spark, feed, dest2, out)
    scorecard(load).write.mode("overwrite").parquet(f"{out}/scorecard")
    return fact_with_business_keys(load)


def _star(spark: SparkSession, root: str) -> StarLoad:
    feed, dest2 = _feed_dest2(spark, root)
    return load_star(spark, feed, dest2, new_run_dir(spark, "star"))


def dq_foreign_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(_star(spark, root))


def dq_star_diff_query(spark: SparkSession, root: str) -> DataFrame:
    return star_diff(_star(spark, root))


def dq_scorecard_query(spark: SparkSession, root: str) -> DataFrame:
    return scorecard(_star(spark, root))


def dq_volume_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_volume(*_feed_dest2(spark, root))


def dq_volume_gap_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_volume_gap(*_feed_dest2(spark, root))


def dq_missing_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_missing(*_feed_dest2(spark, root))


def dq_orphans_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_orphans(*_feed_dest2(spark, root))


def dq_unique_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_unique(read_table(spark, root, "dest2"))


def dq_null_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_null_counts(*_feed_dest2(spark, root))


def dq_blank_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_blank(*_feed_dest2(spark, root))


def dq_too_long_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_too_long(*_feed_dest2(spark, root))


def dq_value_diff_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_value_diff(*_feed_dest2(spark, root))


def dq_expectation_query(spark: SparkSession, root: str) -> DataFrame:
    return dq_expectation(*_feed_dest2(spark, root))


def dq_idempotent_query(spark: SparkSession, root: str) -> DataFrame:
    feed, dest2 = _feed_dest2(spark, root)
    return dq_idempotent(spark, feed, dest2, new_run_dir(spark, "idempotent"))


def dq_key_stability_query(spark: SparkSession, root: str) -> DataFrame:
    feed, dest2 = _feed_dest2(spark, root)
    after = cut_lineage(merge_dim(feed, dest2, CUSTOMERS).drop("action"), "dest2")
    return dq_key_stability(dest2, after)


def star_incremental_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Two deliveries into the same star: open rows first, then all others.

    Returns the fact after both, with what the second one did to each row.
    """
    feed, dest2 = read_table(spark, root, "star_feed"), read_table(spark, root, "dest2")
    out, is_open = new_run_dir(spark, "star_incremental"), F.coalesce(F.col("source12") == "OPEN", F.lit(False))
    load_star(spark, feed.where(is_open), dest2, out)
    load = load_star(spark, feed.where(~is_open), dest2, out)
    action = F.when(F.col("action") == "unchanged", "update").otherwise(F.col("action"))
    return fact_with_business_keys(load).join(load.actions.select("source11", action.alias("action")), "source11").select(
        "fact_pk", "source11", "source12", "source21", "source31", "source41", "action"
    )
