"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  ``run`` writes every stage as
Parquet in the shared folder, so a lost executor repeats a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.exact_duplicates import drop_exact_duplicates
from stockyard.llm.languages import identify_languages
from stockyard.llm.mixing import mix_sources
from stockyard.llm.near_duplicates import near_duplicates
from stockyard.llm.packing import pack_documents
from stockyard.llm.selection import counted_side, without
from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the corpus knows."""
    found = identify_languages(docs).groupBy("doc_id").agg(F.bool_or("accepted").alias("accepted"))
    return without(docs, found.where("not accepted"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rare sources as the mixture asks; every document stays at least once."""
    uses = mix_sources(docs).groupBy(F.col("doc_id").alias("used_id")).agg(F.max("uses").cast("int").alias("uses")).where("uses <> 1")
    side = counted_side(uses, "uses")
    times = F.sequence(F.lit(1), F.greatest(F.coalesce("uses", F.lit(1)), F.lit(1)))
    row = F.struct(*(docs[c] for c in docs.columns))
    return docs.join(side, docs["doc_id"] == side["used_id"], "left").select(F.explode(F.transform(times, lambda _: row)).alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", in_known_language),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
