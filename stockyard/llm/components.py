"""Distributed union-find: connected components of a table of links, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import cut_lineage


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach.

    Each round hangs a node's larger neighbours, then its smaller ones, under
    the smallest neighbour, so long chains shrink by a constant factor and the
    table never grows.  Rounds end when the links no longer change; each is a
    table in the shared folder.  Returns ``node, root`` for all nodes but the
    roots.  Links with a null end and links of a node to itself are left out.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links, "links")
    mark = _mark(links)
    while mark[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("a <> m").select("a", F.col("m").alias("b"))).distinct()
        under = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(under, "a")
        links = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(under.select("a", F.col("m").alias("b"))).distinct()
        links = cut_lineage(links, "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
