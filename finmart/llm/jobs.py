"""Corpus jobs over a folder of tables: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import (
    decontamination, filter_audit, html_text, id_files, line_dedup, packing, quality, set_join, sharding, token_alignment,
    tokens, toxicity, warc)
from finmart.llm.storage import shared_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of at most 2,048 tokens, one row per piece."""
    return packing.pack_documents(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in 13-word windows of benchmark items.

    A document is contaminated when at least a twentieth of its words do.
    """
    found = decontamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 1,024 tokens."""
    return tokens.count_tokens(table(spark, root, "documents"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether base rules and the outlier test keep it."""
    return quality.judge_quality(table(spark, root, "documents"))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from labels of documents that are not held out."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_labelled(docs, table(spark, root, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, score_column="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives in the shared folder, as read back from there."""
    folder = shared_folder(spark, "web-archive")
    warc.write_archive(table(spark, root, "pages"), folder)
    return warc.read_archive(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return line_dedup.remove_repeated_passages(table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return set_join.similar_groups(table(spark, root, "documents"), words=3, percent=90)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to packed files in the shared folder, as read back from there."""
    folder = shared_folder(spark, "token-ids")
    id_files.write_ids(table(spark, root, "documents"), folder)
    return id_files.read_ids(spark, folder, ids=False)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are."""
    return token_alignment.link_strength(table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes at each step of every order, per language."""
    return filter_audit.filter_interactions(table(spark, root, "documents"), table(spark, root, "labels"))
