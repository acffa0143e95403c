"""Tables published load by load, with history and time travel.

A plain Parquet folder has no atomic replace and no snapshots, and a job must
never overwrite a path its own plan reads.  A versioned table therefore keeps
one folder per published load, ``<root>/loads/<n>``, and an append-only audit
table ``<root>/_audit`` with one row per load.  A load is published by its
audit row, which is appended only after its data folder has been written
completely; readers take the highest audited load.  A run stopped part way
leaves at most an unaudited folder, which readers ignore and the next run of
the same load number overwrites, so a restart resumes from the last
published load.  The design assumes one writer per table.

Each load of a ``VersionedTable`` rewrites the table.  That suits dimensions and
small aggregates such as the monthly roll-up.  A ``BucketedTable`` deals its rows
into buckets by the hash of their key, and a merge reads and writes only the
buckets that it delivers rows for; the files of all others are shared with the
loads before it.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("operation", T.StringType(), False),
        T.StructField("files_added", T.LongType(), False),
        T.StructField("files_deleted", T.LongType(), False),
        T.StructField("records_total", T.LongType(), False),
        T.StructField("summary", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, partition_cols: list[str] | None = None, schema=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_cols = list(partition_cols or [])
        # Declared schema, so that an empty partitioned load (no data file) still reads.
        self.schema = schema

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def load_path(self, load_id: int) -> str:
        return f"{self.root}/loads/{load_id:08d}"

    def audit(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        except AnalysisException:
            return None

    def latest_load(self) -> int | None:
        audit = self.audit()
        if audit is None:
            return None
        row = audit.agg(F.max("load_id").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def exists(self) -> bool:
        return self.latest_load() is not None

    def read(self, load_id: int | None = None) -> DataFrame:
        """The table as published by ``load_id`` (default: the latest load)."""
        if load_id is None:
            load_id = self.latest_load()
            if load_id is None:
                raise FileNotFoundError(f"no published load under {self.root}")
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(self.load_path(load_id))

    def _file_count(self, load_id: int | None) -> int:
        if load_id is None:
            return 0
        return len(self.read(load_id).inputFiles())

    def publish(self, df: DataFrame, operation: str, summary: dict | None = None) -> int:
        """Write ``df`` as the next load and publish it; returns its load id.

        ``df`` must not read the folder of the load being written; it may
        read earlier loads, which are never modified.
        """
        previous = self.latest_load()
        load_id = 0 if previous is None else previous + 1
        total = self._write(df, load_id)
        self._record(load_id, operation, self._file_count(load_id), self._file_count(previous), total, summary)
        return load_id

    def _write(self, df: DataFrame, load_id: int) -> int:
        obs = Observation(f"publish_{load_id}")
        out = df.hint("rebalance", *self.partition_cols) if self.partition_cols else df
        out = out.observe(obs, F.count(F.lit(1)).alias("n"))
        writer = out.write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(self.load_path(load_id))
        return int(obs.get.get("n", 0))

    def _record(self, load_id: int, operation: str, added: int, deleted: int, total: int, summary: dict | None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (load_id, now, operation, added, deleted, total, {k: str(v) for k, v in (summary or {}).items()})
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    def history(self, n: int = 5) -> DataFrame:
        """The last ``n`` loads: id, time, operation, files added and deleted, records added."""
        audit = self.audit()
        if audit is None:
            return self.spark.createDataFrame([], AUDIT_SCHEMA).select(
                "load_id", "committed_at", "operation", "files_added", "files_deleted",
                F.lit(None).cast("long").alias("records_added"),
            )
        return (
            audit.orderBy(F.desc("load_id"))
            .limit(n)
            .select(
                "load_id",
                "committed_at",
                "operation",
                "files_added",
                "files_deleted",
                F.try_element_at("summary", F.lit("added-records")).cast("long").alias("records_added"),
            )
        )


class BucketedTable(VersionedTable):
    """A large table that merges change bucket by bucket; the number of buckets holds for its whole life."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, buckets: int):
        super().__init__(spark, root, ["bucket"], schema)
        self.key, self.buckets = key, buckets

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _holders(self, load_id: int | None) -> dict[int, int]:
        """For each bucket with rows, the load whose folder holds it as of ``load_id``."""
        if load_id is None:
            return {}
        held = self.audit().where(F.col("load_id") == load_id).select(F.col("summary")["held-by"]).first()[0]
        return {int(bucket): load for bucket, load in json.loads(held).items()}

    def _files(self, holders: dict[int, int], schema: T.StructType) -> DataFrame:
        paths = [f"{self.load_path(load)}/bucket={bucket}" for bucket, load in sorted(holders.items())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, load_id: int | None = None) -> DataFrame:
        """The table as published by ``load_id`` (default: the latest load)."""
        return self._files(self._holders(self.latest_load() if load_id is None else load_id), self.schema)

    def merge(self, source: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Publish ``merge(current rows)``, which adds an ``action``, for the buckets of ``source``.

        Returns the merged rows of these buckets.  They are written once, with their action.
        """
        previous = self.latest_load()
        load_id = 0 if previous is None else previous + 1
        before = self._holders(previous)
        touched = [r[0] for r in self._with_bucket(source).select("bucket").distinct().collect()]
        replaced = self._files({b: before[b] for b in touched if b in before}, self.schema)
        self._write(self._with_bucket(merge(replaced)), load_id)
        holders = before | dict.fromkeys(touched, load_id)
        merged = self._files(dict.fromkeys(touched, load_id), T.StructType([*self.schema.fields, T.StructField("action", T.StringType())]))
        counts = {f"{r['action']}-records": r["count"] for r in merged.groupBy("action").count().collect()}
        total = self._files(holders, self.schema).count()
        summary = counts | {"added-records": counts.get("insert-records", 0), "held-by": json.dumps(holders)}
        self._record(load_id, "merge", len(merged.inputFiles()), len(replaced.inputFiles()), total, summary)
        return merged
