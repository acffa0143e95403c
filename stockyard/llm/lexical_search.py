"""Ranked lexical search of many queries at once, by masks of matched terms.

One pass over the documents counts the terms that any query asks for.  In each
block of documents, a query's terms set bits in a mask per document, and
documents with the same mask form a group.  A group's highest possible score
follows from its mask alone, so groups are scored from the most promising one
down, until no other can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.words import utf8_list
from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

TOP = 10
#: Queries whose terms are held by every task; more queries are answered in turns.
QUERIES_AT_A_TIME = 2000
#: Weight of a document's length, in percent.
LENGTH_WEIGHT = 90
#: Stands for a missing doc_id, which ranks last among equal scores.
NO_ID = 2**63 - 1

# Digits, small letters and all bytes of other scripts are parts of terms; capitals become small; the rest separates.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    return text.translate(_LETTERS).split()


def _matches(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, term, tf``: each document's number of terms, and how often it holds each numbered term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in utf8_list(batch.column(1)):
                words = terms(text)
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.extend(counts)
                times.extend(counts.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>")


class Block:
    """The postings of some documents, by term, with the share of the weight that each earns."""

    def __init__(self, batch: pa.RecordBatch, documents: int, length: int, n_terms: int):
        self.ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
        n, lists = batch.column(1).to_numpy(), batch.column(2)
        tf = batch.column(3).flatten().to_numpy().astype(np.int64)
        document = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        term = lists.flatten().to_numpy()
        relative = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * documents // max(length, 1)
        earned = 1_000_000_000 * tf // (1000 * tf + 8 * relative[document])
        order = np.argsort(term, kind="stable")
        self._document, self._earned = document[order], earned[order]
        self._at = np.searchsorted(term[order], np.arange(n_terms + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self._at[term], self._at[term + 1])
        return self._document[at], self._earned[at]

    def best(self, query: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of the given scores and those of this block, for a query of (term, weight) pairs."""
        found = [(weight, *self.postings(term)) for term, weight in query]
        found = [f for f in found if len(f[1])]
        if not found:
            return scores, ids
        masks = np.zeros((len(self.ids), -(-len(found) // 64)), np.uint64)
        for k, (_, document, _) in enumerate(found):
            masks[document, k // 64] |= np.uint64(1 << k % 64)
        whole = masks[:, 0] if masks.shape[1] == 1 else np.ascontiguousarray(masks).view(f"V{8 * masks.shape[1]}")[:, 0]
        _, first, group, size = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        limit = np.zeros(len(first), np.int64)
        for k, (weight, _, earned) in enumerate(found):
            limit += weight * earned.max() * (masks[first, k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(np.int64)
        order = np.argsort(-limit, kind="stable")
        below, done, wanted = np.cumsum(size[order]), 0, top
        while done < len(order):
            least = scores[-1] if len(scores) == top else 1
            reach = int(np.searchsorted(-limit[order], -least, side="right"))  # groups that may still hold one of the best
            if reach <= done:
                break
            upto = min(reach, int(np.searchsorted(below, wanted)) + 1)
            chosen = np.zeros(len(order), bool)
            chosen[order[done:upto]] = True
            chosen = chosen[group]
            total = np.zeros(len(self.ids), np.int64)
            for weight, document, earned in found:
                total[document] += weight * earned
            at = np.flatnonzero(chosen & (total > 0))
            scores, ids = np.concatenate([scores, total[at]]), np.concatenate([ids, self.ids[at]])
            kept = np.lexsort((ids, -scores))[:top]
            scores, ids = scores[kept], ids[kept]
            done, wanted = upto, 8 * below[upto - 1]
        return scores, ids


def _search(docs: DataFrame, queries: dict[int | None, set[bytes]], top: int) -> DataFrame:
    """Candidates ``item_id, doc_id, score``: the best documents of every task for each query."""
    spark = docs.sparkSession
    numbers = {t: k for k, t in enumerate(sorted(set().union(*queries.values())))}
    matches = cut_lineage(_matches(docs, numbers), "term-matches")
    documents, length = matches.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(matches.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weight = {k: math.floor(1000 * math.log((2 * documents + 2) / (2 * held[k] + 1))) for k in held}
    weighted = {item: [(k, weight[k]) for k in sorted(numbers[t] for t in asked) if weight.get(k)] for item, asked in queries.items()}
    shared = spark.sparkContext.broadcast(weighted)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in shared.value}
        for batch in batches:
            block = Block(batch, documents, length, len(numbers))
            for item, query in shared.value.items():
                found[item] = block.best(query, *found[item], top)
        rows = [(item, None if i == NO_ID else i, s) for item, (scores, ids) in found.items() for s, i in zip(scores.tolist(), ids.tolist())]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return matches.mapInArrow(best, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for the text of every item: ``item_id, rank, doc_id, score``.

    Reads ``doc_id, text`` of documents and ``item_id, text`` of items; other
    columns are ignored.  Rare terms weigh more, repeats count less and less, and
    long documents need more of them.  Equal scores rank by doc_id, rows without one last; repeated
    documents rank each.  Rows that share an item_id, or have none, are one item
    with the terms of all.  Items without a term that any document holds have no row, and so have
    null and empty texts; empty tables give none.
    """
    turns = max(1, -(-items.count() // QUERIES_AT_A_TIME))
    found = []
    for turn in range(turns):
        queries: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).select("item_id", "text").toLocalIterator():
            queries.setdefault(item, set()).update(terms((text or "").encode()))
        if queries:
            found.append(_search(docs, queries, top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return reduce(DataFrame.union, found).select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def ranked_search_query(spark: SparkSession, root: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
