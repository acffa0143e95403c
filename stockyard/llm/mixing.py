"""Mix sources by temperature: raise their token shares to a power below one.

The power is found by bisection, so that the mixture reaches a wanted entropy,
or so that no source is repeated more often than a limit allows.  The weights
are then realised without drawing lots: each source is dealt into blocks, every
epoch takes its blocks in another order, and a source ends where its budget of
tokens does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

#: A source is used at most this many times as often as the one that is used least.
REPETITION_LIMIT = 1.5
BLOCKS = 1024
#: Intervals that one pass over the sources tells apart, and passes: the exponent is exact to 1 / STEPS ** PASSES.
STEPS, PASSES = 32, 4


def find_exponent(sources: DataFrame, repetition_limit: float | None = REPETITION_LIMIT, entropy: float | None = None) -> float:
    """Largest exponent from 0 to 1 whose weights reach ``entropy`` (in nats), or the smallest that keeps the limit.

    ``sources(source, tokens)`` stays distributed: each pass evaluates the points
    of several halvings at once.
    """
    low, high = 0.0, 1.0
    logs = cut_lineage(sources.where("tokens > 0").select(F.log(F.col("tokens").cast("double")).alias("x")), "shares")
    top = logs.agg(F.max("x")).first()[0]
    if top is None:
        return 1.0
    for _ in range(PASSES):
        points = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
        x = F.col("x") - top
        if entropy is None:
            # repeats relative to the largest source: share ** (exponent - 1)
            measured = logs.agg(*(F.max(x * (p - 1)) for p in points)).first()
            k = next((k for k, v in enumerate(measured) if v <= math.log(repetition_limit) + 1e-12), STEPS)
            low, high = points[max(k - 1, 0)], points[k]
        else:
            row = logs.agg(*(F.log(F.sum(F.exp(p * x))) - F.sum(p * x * F.exp(p * x)) / F.sum(F.exp(p * x)) for p in points)).first()
            k = max((k for k, v in enumerate(row) if v >= entropy), default=0)
            low, high = points[k], points[min(k + 1, STEPS)]
    return high if entropy is None else low




def mix_sources(docs: DataFrame, repetition_limit: float | None = REPETITION_LIMIT, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """How often each document is used: ``doc_id, source, n_tokens, weight, uses``, one row per row.

    Reads ``doc_id, text, source``; other columns are ignored.  Tokens are words.
    Without a ``budget`` of tokens, the source that is used least is used once in
    full, so no document is lost.  A null source is a source of its own; a source
    without words is used once; repeated rows are dealt each.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^ \t-\r]+")).cast("long")
    rows = docs.select("doc_id", "source", words.alias("n_tokens"))
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()), "counted")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(BLOCKS)))
    blocks = cut_lineage(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sources, repetition_limit, entropy)

    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm, least = sources.where("tokens > 0").agg(F.sum(power), F.min(power / F.col("tokens"))).first()
    total = budget if budget is not None else (norm or 1.0) / (least or 1.0)
    weight = F.when(F.col("tokens") > 0, power / F.lit(norm or 1.0)).otherwise(0.0)
    quotas = sources.select("source", weight.alias("weight"), F.when(F.col("tokens") > 0, weight * total / F.col("tokens")).otherwise(1.0).alias("epochs"), "tokens")
    quotas = quotas.select(F.col("source").alias("of"), "weight", F.floor(F.col("epochs") + 1e-9).alias("whole"), ((F.col("epochs") + 1e-9) % 1 * F.col("tokens")).alias("rest"))

    # The last epoch of a source takes its blocks in that epoch's order until the budget ends inside one of them.
    epoch_order = Window.partitionBy("source").orderBy(F.xxhash64("source", "whole", "block"), "block")
    ends = blocks.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn("end", F.sum("tokens").over(epoch_order))
    ends = ends.select(F.col("source").alias("of"), F.col("block").alias("of_block"), "weight", "whole", (F.col("rest") - F.col("end") + F.col("tokens")).alias("room"), "tokens")
    dealt = rows.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    cut = (F.col("room") > 0) & (F.col("room") < F.col("tokens"))
    plain = dealt.where(~cut).withColumn("extra", (F.col("room") >= F.col("tokens")) & (F.col("room") > 0))
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64("row"), "row")
    split = dealt.where(cut).withColumn("extra", F.sum("n_tokens").over(inside) <= F.col("room"))
    return plain.union(split).select("doc_id", "source", "n_tokens", "weight", (F.col("whole") + F.col("extra").cast("long")).alias("uses"))


def mix_sources_query(spark: SparkSession, root: str) -> DataFrame:
    """Uses of every row of the documents table."""
    return mix_sources(read_table(spark, root, "documents"))
