"""A training corpus from raw documents, in five stages.

Toxic documents go; one document of each group of near-duplicates stays; passages that repeat
across documents stay where they first occur; documents with benchmark passages go; what
remains becomes token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import contamination
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.pieces import encode
from shoplens.llm.queries import learnt_labels, piece_model, table
from shoplens.llm.repeated_passages import repeated_text, without_lines
from shoplens.llm.toxicity import fit_examples, toxicity
from shoplens.sources.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is under a half."""
    index = fit_examples(docs.withColumnRenamed("doc_id", "id"), learnt_labels(spark, sf_dir, "toxic"))
    return toxicity(docs, index, carry=True).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of least id of each group of near-duplicates, and all without any."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document, or line, already has.

    A document of which nothing else remains goes too."""
    gone = repeated_text(docs).where("NOT kept").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("begin").isNull(), F.col("line"))).alias("repeated_lines"),
        F.collect_set(F.when(F.col("begin").isNotNull(), F.struct("begin", "end"))).alias("repeated_runs"))
    text = F.when(F.col("repeated_lines").isNull(), F.col("text")).otherwise(
        without_lines("text", "repeated_lines", "repeated_runs"))
    cut = docs.join(gone, "doc_id", "left").withColumn("text", text).where(
        "repeated_lines IS NULL OR text RLIKE '[^ \\\\t-\\\\r]'")
    return cut.withColumn("n_chars", F.when(F.col("repeated_lines").isNull(), F.col("n_chars"))
                          .otherwise(F.length("text"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten successive words of a benchmark item."""
    found = contamination(docs, table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each writes its rows for the next to read."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
