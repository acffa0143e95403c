"""Best-fit packing of documents into training sequences, in bulk-synchronous rounds.

Each round sorts the unplaced pieces and the gaps of open sequences together by
size and sweeps from large to small: every piece takes the smallest free gap
that holds it, as brackets match.  How many gaps are free at a point of the
sweep follows from counts per size, so all matches of a round are found in
parallel, and equal wishes are settled by rank.  Then gaps shrink, new
sequences open where they are needed, and the next round begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.token_files import END_ID, default_tokenizer
from stockyard.llm.words import tidy, word_encoder
from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

CAPACITY = 4096
#: A size that many rows share is ranked in this many parts.
PARTS = 16


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut every text's ids, followed by ``end_id``, into pieces of at most ``capacity``."""
    path = tokenizer or default_tokenizer()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(tidy(cut), "doc_id long, piece int, start long, length long, ids_crc32 long")


def _ranked(rows: DataFrame) -> DataFrame:
    """Place rows ``(size, is_piece, id, slot)`` in the sweep: large before small, gaps before pieces.

    ``before``: rows further up; ``free``: gaps less pieces further up.  Only
    counts per size meet in one task, at most a few for each size up to the
    capacity; rows are numbered in small groups.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    group = ["size", "is_piece", "part"]
    upper = Window.orderBy(F.desc("size"), "is_piece", "part").rowsBetween(Window.unboundedPreceding, -1)
    step = F.when(F.col("is_piece") == 1, -F.col("n")).otherwise(F.col("n"))
    counts = rows.groupBy(*group).agg(F.count("*").alias("n"))
    counts = counts.select(*group, F.coalesce(F.sum("n").over(upper), F.lit(0)).alias("above"), F.coalesce(F.sum(step).over(upper), F.lit(0)).alias("balance"))
    at = F.row_number().over(Window.partitionBy(*group).orderBy("id", "slot"))
    return rows.withColumn("at", at).join(counts, group).select(
        "size", "is_piece", "id", "slot", (F.col("above") + F.col("at") - 1).alias("before"),
        F.when(F.col("is_piece") == 1, F.col("balance") - F.col("at") + 1).otherwise(F.col("balance") + F.col("at")).alias("free"),
    )


def _sweep(left: DataFrame, slots: DataFrame) -> DataFrame:
    """One round: pieces with the sequence and slot they got, if any, and slots with what remains of them.

    A slot that raises the number of free slots to k is taken by the next piece
    that finds k of them.  Rows of the same k alternate, two for each size at most.
    """
    rows = _ranked(left.select("size", F.lit(1).alias("is_piece"), "id", F.lit(0).alias("slot")).union(slots.select("size", F.lit(0), "id", "slot")))
    level = Window.partitionBy("free").orderBy("before")
    piece = F.col("is_piece") == 1
    above, below = (f(F.struct("is_piece", "id", "slot", "size")).over(level) for f in (F.lag, F.lead))
    return rows.select("is_piece", "id", "slot", "size", above.alias("above"), below.alias("below")).select(
        "is_piece", "id",
        F.when(piece, F.when(F.col("above.is_piece") == 0, F.col("above.slot"))).otherwise(F.col("slot")).alias("slot"),
        F.when(piece, F.col("size")).otherwise(F.col("size") - F.when(F.col("below.is_piece") == 1, F.col("below.size")).otherwise(0)).alias("size"),
        F.when(piece & (F.col("above.is_piece") == 0), F.col("above.id")).alias("sequence_id"),
    )


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place ``items(id, size)`` of sizes 1 to ``capacity`` into sequences: ``id, sequence_id, offset``.

    Every round first opens the sequences without which the pieces that are left
    can't fit.  A gap that surely holds several pieces is offered in as many
    slots.  When a round places almost nothing, the pieces that are larger than
    every gap get new sequences, so the number of rounds stays small.
    """
    spark = items.sparkSession
    left, placed, sequences, rounds, moved = items.select("id", "size"), [], 0, 0, 0
    gaps = spark.createDataFrame([], "id long, size long")
    measure = lambda rows: rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    (n, tokens, largest), (_, free, widest) = measure(left), (0, 0, 0)
    while n:
        need = -(-(tokens - free) // capacity)
        if need <= 0 and 50 * moved <= n:
            need = max(1, -(-(measure(left.where(F.col("size") > widest))[1] or tokens) // capacity))
        if need > 0:
            gaps = gaps.union(spark.range(sequences, sequences + need).select("id", F.lit(capacity).cast("long").alias("size")))
            sequences += need
        each = F.greatest(F.floor(F.col("size") / largest), F.lit(1)).cast("int")
        slots = gaps.select("id", "size", each.alias("slots"), F.explode(F.sequence(F.lit(1), each)).alias("slot"))
        share = F.floor(F.col("size") / F.col("slots")) + F.when(F.col("slot") == 1, F.col("size") % F.col("slots")).otherwise(0)
        state = cut_lineage(_sweep(left, slots.select("id", "slot", share.alias("size"))), "sweep")
        placed.append(state.where("is_piece = 1 and sequence_id is not null").select("id", "size", "sequence_id", F.lit(rounds).alias("round"), "slot"))
        left = state.where("is_piece = 1 and sequence_id is null").select("id", "size")
        gaps = state.where("is_piece = 0").groupBy("id").agg(F.sum("size").alias("size")).where("size > 0")
        before = n
        (n, tokens, largest), (_, free, widest) = measure(left), measure(gaps)
        moved, rounds = before - n, rounds + 1
    if not placed:
        return spark.createDataFrame([], "id long, sequence_id long, offset long")
    within = Window.partitionBy("sequence_id").orderBy("round", "slot")
    return reduce(DataFrame.union, placed).select("id", "sequence_id", (F.sum("size").over(within) - F.col("size")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all texts into as few sequences of ``capacity`` tokens as best fit finds.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts are one end id long.  Only texts longer than a sequence are cut.
    Repeated rows and rows without doc_id are packed each.  Returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity), "pieces")
    pieces = cut_lineage(pieces.withColumn("id", F.monotonically_increasing_id()), "numbered")
    places = pack(pieces.select("id", F.col("length").alias("size")), capacity)
    return pieces.join(places, "id").drop("id")


def pack_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents table into training sequences."""
    return pack_documents(read_table(spark, root, "documents"))
