"""Fingerprints of documents by spot signatures, with DataFrame functions only.

Common words are spread all over a text, and what follows them is particular
to it.  A signature is a chain of content words after such an anchor.  The set
of all signatures is the fingerprint: it follows every passage of the text, and
edits elsewhere leave it as it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.sources.tables import read_table

#: Words of up to this many letters are anchors: in all languages with spaces, the most common words are short.
ANCHOR_LETTERS = 3
#: One in so many content words, chosen by hash, starts a chain as well, for texts with few short words.
ALSO_ONE_IN = 8
#: Content words of a chain.
CHAIN = 3
#: Smaller likenesses count as 0.
LEAST = 0.05
#: Rows that are put in order by one task, and how many such ranges there are at most.
ROWS_IN_ORDER, RANGES = 20_000, 10_000

_LETTER = r"\p{L}\p{N}"
_MARK = "\u0001"
_ANCHOR = rf"(?<![{_LETTER}])[{_LETTER}]{{1,{ANCHOR_LETTERS}}}+(?![{_LETTER}])[^{_LETTER}]*+"


def _with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted distinct signatures of a text column as an array of integers.

    An anchor leaves a mark on the content word behind it.  A text with fewer
    content words than a chain, or without spaces, is signed by its runs of
    ``CHAIN`` characters; an empty one has no signature.
    """
    width = 4 * CHAIN  # characters of equal width, so that a run is cut without reading the text from its start
    starts_of = lambda code: F.sequence(F.lit(1), F.greatest(F.octet_length(code) - (width - 1), F.lit(1)), F.lit(4))
    runs = F.get(F.transform(F.array(F.encode(F.lower(text), "UTF-32")), lambda code: F.transform(starts_of(code), lambda at: F.hash(F.substring(code, at, F.lit(width))))), F.lit(0))
    marked = F.regexp_replace(F.lower(text), _ANCHOR, _MARK)
    words = rows.withColumn("_words", F.filter(F.split(marked, rf"[^{_LETTER}{_MARK}]+"), lambda w: w != ""))
    starts = lambda w, k: (k == 0) | w.startswith(_MARK) | (F.crc32(w) % ALSO_ONE_IN == 0)
    chain = lambda w, k: F.when(starts(w, k) & (k <= F.size("_words") - CHAIN), F.hash(F.slice("_words", k + 1, CHAIN)))
    short = F.when(F.length(text) > 0, runs).otherwise(F.array().cast("array<int>"))
    found = F.when(F.size("_words") < CHAIN, short).otherwise(F.array_compact(F.transform("_words", chain)))
    return words.withColumn(name, F.sort_array(F.array_distinct(found))).drop("_words")


def length_partition(signatures: Column) -> Column:
    """Sets whose partitions are more than one apart differ too much in length to be alike."""
    return F.floor(F.log(F.size(signatures) + F.lit(0.0)) / -math.log(LEAST))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two signature sets, 0 below ``LEAST``; sets that can't reach it by length are not compared."""
    x, y = F.col(a), F.col(b)
    shared = F.size(F.array_intersect(x, y))
    jaccard = shared / (F.size(x) + F.size(y) - shared)
    near = F.abs(length_partition(x) - length_partition(y)) <= 1
    fits = F.least(F.size(x), F.size(y)) >= LEAST * F.greatest(F.size(x), F.size(y))
    compared = F.when(near & fits, F.when(jaccard >= LEAST, jaccard))
    return F.when(x == y, 1.0).when((F.size(x) > 0) & (F.size(y) > 0), F.coalesce(compared, F.lit(0.0))).otherwise(0.0)


def _ranges(docs: DataFrame) -> Column:
    """A number that rises with doc_id and splits the documents evenly; rows without doc_id come first."""
    n = docs.count()
    parts = min(RANGES, max(n // ROWS_IN_ORDER, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    share = [k / parts for k in range(1, parts)]
    edges = sorted(set(docs.agg(F.percentile_approx("doc_id", share, 20 * parts)).first()[0] or [])) if share else []
    if not edges:
        return F.lit(0)
    # Search in two steps: the first edge of each block, then the edges of one block.
    size = math.isqrt(len(edges)) + 1
    blocks = [edges[k : k + size] for k in range(0, len(edges), size)]
    below = lambda among: F.size(F.filter(among, lambda e: e <= F.col("doc_id")))
    block = below(F.array(*(F.lit(b[0]) for b in blocks)))
    inside = below(F.get(F.array(*(F.array(*map(F.lit, b)) for b in blocks)), block - 1))
    return F.when(block > 0, (block - 1) * size + inside).otherwise(0)


def in_ranges(texts: DataFrame) -> DataFrame:
    """Rows of ``doc_id, text`` with ``range`` and ``place``, so that each range can be put in order by itself.

    Each range also gets the first row of the next one as a ``guest``, and the last range the very first row.
    """
    ranged = texts.withColumns({"range": _ranges(texts.select("doc_id")).cast("int"), "place": F.struct("doc_id", F.xxhash64("text"))})
    firsts = ranged.groupBy("range").agg(F.min("place").alias("first"))
    order = [r["range"] for r in firsts.select("range").orderBy("range").collect()]
    before = [F.lit(v) for pair in zip(order[1:] + order[:1], order) for v in pair]
    found = ranged.join(F.broadcast(firsts.withColumnRenamed("range", "of")), F.expr("range = of and place <=> first")).dropDuplicates(["range"])
    guests = found.withColumn("range", F.create_map(*before)[F.col("range")]) if before else found
    return ranged.withColumn("guest", F.lit(False)).unionByName(guests.select(*ranged.columns, F.lit(True).alias("guest")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter comes from the next document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Null counts as
    empty.  Rows that repeat a doc_id follow each other; rows without one come
    first.  Two empty fingerprints are alike, an empty and another one are not.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    rows = _with_signatures(in_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))), "text", "signatures")
    following = F.lead(F.struct("text", "signatures")).over(Window.partitionBy("range").orderBy("guest", "place"))
    rows = rows.withColumn("next", following).where("not guest").select("doc_id", "text", "signatures", F.col("next.text").alias("next_text"), F.col("next.signatures").alias("next_signatures"))
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    rows = _with_signatures(rows.withColumn("edited", edited), "edited", "edited_signatures")
    written = lambda signatures: F.array_join(F.col(signatures).cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written("signatures").alias("fingerprint"), written("edited_signatures").alias("edited_fingerprint"),
        likeness("signatures", "edited_signatures").alias("near_edited"), likeness("signatures", "next_signatures").alias("near_next"),
    )


def compare_edited_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the documents table, and how well they stand an edit."""
    return compare_edited(read_table(spark, root, "documents"))
