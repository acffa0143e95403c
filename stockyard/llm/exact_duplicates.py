"""Exact duplicates by a tree-merge of digest runs, with DataFrame functions only.

The digests that one task reads form a run, sorted when its copies are merged.  Runs
then meet in rounds, ``FAN_IN`` at a time, until one is left.  At every level each
digest keeps its best copy and the number of copies, so a text with a billion copies is
one row per run before anything is exchanged, and no task merges more than a
few rows of it.  Copies merge only where the SHA-256 digest and a second hash
with the length of the text agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.selection import counted_side
from stockyard.llm.words import WHITE
from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

#: Runs that merge into one in a round.
FAN_IN = 8
#: Groups with at least this share of all rows are broadcast, so there are never more than its inverse.
LARGE_SHARE = 1 / 10_000


def _merge_runs(digests: DataFrame, runs: int) -> DataFrame:
    """The best copy and the size of every group: ``digest, proof, best, size``."""
    merged = digests.groupBy("run", "digest", "proof").agg(F.min("rank").alias("best"), F.count("*").alias("size"))
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = merged.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), "digest", "proof").agg(F.min("best").alias("best"), F.sum("size").alias("size"))
    return merged.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are equal once ASCII white space is deleted.

    Reads ``doc_id`` and ``text``; other columns are ignored; null text counts
    as empty, and all empty texts are equal.  Of each group the longest original
    text stays, then the smallest doc_id (a missing one last), then the first of
    repeated rows.  Returns one row per row: ``doc_id, keep_id, group_size,
    kept, text_sha256``.
    """
    bare = F.translate(F.coalesce("text", F.lit("")), WHITE, "")
    digests = docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n"), bare.alias("bare"), F.spark_partition_id().alias("run"))
    digests = digests.select(
        "doc_id", "run", F.unhex(F.sha2("bare", 256)).alias("digest"), F.xxhash64("bare", F.length("bare")).alias("proof"),
        F.struct((-F.col("n")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row")).alias("rank"),
    )
    digests = cut_lineage(digests, "digests")

    rows, last = digests.agg(F.count("*"), F.max("run")).first()
    repeated = cut_lineage(_merge_runs(digests, (last or 0) + 1).where("size > 1"), "repeated-digests")
    keys, is_large = ["digest", "proof"], F.col("size") >= rows * LARGE_SHARE
    large = F.broadcast(repeated.where(is_large))
    found = digests.join(large, keys).unionByName(digests.join(large, keys, "left_anti").join(repeated.where(~is_large), keys, "left"))
    return found.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | (F.col("best.row") == F.col("rank.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Rows without doc_id can't be told apart later and stay.  Of rows that repeat
    both doc_id and text, one stays.
    """
    found = exact_duplicates(docs).where("doc_id is not null")
    ids = found.groupBy(F.col("doc_id").alias("known_id")).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("times"))
    names = counted_side(ids.where("not kept or times > 1").select("known_id", "kept"), "dropped")
    rest = docs.join(names, docs["doc_id"] == names["known_id"], "left_anti")
    again = names.where("kept")
    if again.isEmpty():
        return rest
    bare = F.translate(F.coalesce("text", F.lit("")), WHITE, "")
    best = found.where("kept").select(F.col("doc_id").alias("known_id"), F.col("text_sha256").alias("known_text")).join(again.select("known_id"), "known_id", "left_semi")
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("known_id"), F.sha2(bare, 256).alias("known_text"))
    copies = named.join(best, ["known_id", "known_text"], "left_semi").dropDuplicates(["known_id", "known_text"])
    return rest.unionByName(copies.select("row.*"))


def exact_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(read_table(spark, root, "documents"))
