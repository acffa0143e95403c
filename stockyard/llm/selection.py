"""Apply decisions on documents to the documents themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import cut_lineage

#: A table of ids is broadcast up to this many rows (16 bytes each), and shuffled beyond.
BROADCAST_ROWS = 2_000_000


def counted_side(rows: DataFrame, name: str = "side") -> DataFrame:
    """A join side of a few short columns, written once and broadcast only if its row count allows it."""
    rows = cut_lineage(rows, name)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``dropped(doc_id)``; rows without doc_id stay."""
    ids = counted_side(dropped.select(F.col("doc_id").alias("dropped_id")).dropna().distinct(), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")
