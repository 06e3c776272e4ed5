"""Ready-made jobs: each takes (session, data folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import (
    bpe,
    collocations,
    curve_packing,
    embedding_dedup,
    language_id,
    line_dedup,
    page_text,
    quality_rules,
    sharding,
    simhash_dedup,
    token_alignment,
    toxicity,
)
from vitrine.llm.frames import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits."""
    return simhash_dedup.near_duplicates(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which piece of which document goes where in the training sequences."""
    return curve_packing.piece_checksums(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that earlier documents have."""
    return line_dedup.deduplicated_lines(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    return language_id.languages(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality_rules.quality_report(read_table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings that point almost the same way."""
    return embedding_dedup.near_duplicates(read_table(spark, root, "embeddings"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extracted(read_table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, by a balanced slot map."""
    return sharding.sharded(read_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labels."""
    return toxicity.toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return token_alignment.alignment_digests(read_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases whose words occur together most."""
    return collocations.collocations(read_table(spark, root, "documents"))
