"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (session, documents, data folder)
and returns a DataFrame; ``run`` writes every result to the shared checkpoint
folder and hands what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import curve_packing, language_id, line_dedup, quality_rules, simhash_dedup
from vitrine.llm.frames import free_name, read_table, saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts go."""
    return quality_rules.keep_good(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read as one of the corpus's languages."""
    return language_id.keep_recognised(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; emptied ones go."""
    return line_dedup.drop_repeats(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    A document is told by its id and text together: rows that repeat both are one, of
    which one row stays, and different texts under one id, or without an id, are
    documents of their own. One without an id stays only if no other of its group has one.
    """
    own, key = free_name(docs, "own_document"), free_name(docs, "kept_document")
    document = F.xxhash64("doc_id", "text")
    groups = simhash_dedup.near_duplicates(docs.select(document.alias("doc_id"), "text"))
    ids = docs.select("doc_id", document.alias("document"))
    first = F.min(F.struct(F.col("ids.doc_id").isNull(), "ids.doc_id", "document")).alias("first")
    kept = groups.alias("groups").join(ids.alias("ids"), F.col("groups.doc_id") == F.col("document")).groupBy("component_id").agg(first)
    kept = saved(kept.select(F.col("first.document").alias(key)), "kept-documents")
    return docs.withColumn(own, document).join(kept, F.col(own) == F.col(key), "left_semi").dropDuplicates([own]).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: every piece of a document with its token ids."""
    return curve_packing.packed(docs)


STAGES = [
    ("quality_rules", quality),
    ("language_id", language),
    ("line_dedup", lines),
    ("simhash_dedup", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
