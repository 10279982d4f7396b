"""From raw documents to packed training windows.

Each stage takes the documents that the one before kept, is written as Parquet
and read again, so a run can be followed and resumed stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import decontamination, jobs, line_dedup, packing, set_join, toxicity
from finmart.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the classifier finds likelier clean than toxic."""
    model = toxicity.fit_labelled(jobs.table(spark, root, "documents"), jobs.table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model, score_column="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents that were nothing else."""
    left = line_dedup.remove_repeated_passages(docs)
    has_text = (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return left.where(has_text).withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(
        F.char_length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = set_join.similar_groups(docs, words=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    found = decontamination.find_contamination(docs, jobs.table(spark, root, "benchmark"))
    dirty = found.where("n_hit > 0 and 20 * n_hit >= n_words").select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training windows, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run every stage on the documents under ``root``."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
