"""Customer dimension merged micro-batch by micro-batch from a streaming feed.

Each micro-batch is merged into the latest published version of the
dimension and published as the next version, with the stream's checkpoint and
the batch id in its audit row.  A batch that is already published is skipped, so a restart from the
checkpoint applies no batch twice; surrogate keys are derived from the
business key, so a key inserted once keeps its key forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.plans.star import CUSTOMERS, merge_dim
from stockyard.session import cut_lineage, new_run_dir
from stockyard.sources.tables import read_table
from stockyard.sources.versions import VersionedTable
from stockyard.streaming.common import file_stream, run_available

FEED_SCHEMA = ", ".join(f"source{i} string" for i in (11, 12, 21, 22, 23, 31, 32, 33, 41, 42))


def _is_published(table: VersionedTable, stream: str, batch_id: int) -> bool:
    """Whether this stream's batch is in the table; other streams number their batches too."""
    audit = table.audit()
    if audit is None:
        return False
    entry = lambda name: F.try_element_at("summary", F.lit(name))
    return not audit.where((entry("stream") == stream) & (entry("batch-id") == str(batch_id))).isEmpty()


def stream_dimension_merge(spark: SparkSession, feed_pattern: str, table: VersionedTable, checkpoint: str, files_per_batch=None) -> None:
    from pyspark.sql.types import _parse_datatype_string

    feed = file_stream(spark, feed_pattern, _parse_datatype_string(FEED_SCHEMA), files_per_batch=files_per_batch)
    rows = feed.where(F.col("source21").isNotNull()).select("source21", "source22", "source23")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if _is_published(table, checkpoint, batch_id):
            return
        merged = cut_lineage(merge_dim(batch, table.read(), CUSTOMERS), "merged-batch")
        counts = merged.groupBy("action").count().collect()
        summary = {"stream": checkpoint, "batch-id": batch_id, **{f"{r['action']}-records": r["count"] for r in counts}}
        summary["added-records"] = summary.get("insert-records", 0)
        table.publish(merged.drop("action"), "merge", summary)

    run_available(rows.writeStream.foreachBatch(merge_batch), checkpoint)


def dest2_merge_stream_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "dest2_stream")
    table = VersionedTable(spark, f"{work}/dest2")
    table.publish(read_table(spark, root, "dest2").select(*CUSTOMERS.columns), "create")
    stream_dimension_merge(spark, f"{root}/star_feed*.parquet", table, f"{work}/checkpoint")
    return table.read().select(*CUSTOMERS.columns)
