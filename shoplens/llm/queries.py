"""The operators applied to a folder of text tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.decontamination import contamination
from shoplens.llm.hard_negatives import hard_negatives
from shoplens.llm.licences import common_licences, licence_matches
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.periodic_runs import periodic_runs
from shoplens.llm.pieces import decode, encode
from shoplens.llm.quality import fit_quality, quality
from shoplens.llm.repeated_passages import repeated_text
from shoplens.llm.source_mix import mix
from shoplens.llm.top_products import top_products
from shoplens.llm.toxicity import fit_examples, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ten-word windows of benchmark items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whole_steps(embeddings: DataFrame, steps: int) -> DataFrame:
    """(id, label, vector): finite embeddings with components counted in whole steps of 1/``steps``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").alias("id"), "label", F.transform("embedding", lambda x: F.floor(steps * x.cast("double"))).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth id, in steps of 1/64."""
    vectors = whole_steps(table(spark, folder, "embeddings"), 64)
    found = top_products(vectors.where("id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learnt_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """(id, label) of the labelled documents that may be learnt from."""
    return table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("id"), F.col(label).alias("label"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, with the examples that say so."""
    docs = table(spark, folder, "documents")
    index = fit_examples(docs.select(F.col("doc_id").alias("id"), "text"), learnt_labels(spark, folder, "toxic"))
    return toxicity(docs, index).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = table(spark, folder, "documents")
    vectors, net = fit_quality(docs.select(F.col("doc_id").alias("id"), "text"), learnt_labels(spark, folder, "quality"))
    return quality(docs, vectors, net).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model file of ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text; long ones have several rows."""
    model = piece_model()
    tokens = encode(table(spark, folder, "documents"), model, with_source=True)
    return decode(tokens, model, keep=("ids", "source")).select(
        "doc_id", "part", "ids", F.size("ids").alias("n_tokens"), F.col("text").eqNullSafe(F.col("source")).alias("unchanged"))


def passages_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a passage of 20 words or more repeats, and which one stays."""
    return repeated_text(table(spark, folder, "documents"))


def known_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, and lines of documents, that are the text or notice of a common licence."""
    return licence_matches(table(spark, folder, "documents"), common_licences(spark))


def hard_embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth id, among all embeddings, in steps of 1/256."""
    rows = whole_steps(embeddings, 256)
    return hard_negatives(rows.where("id % 100 = 0"), rows)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one with most periods, and digests of all
    runs and of the text with each run cut to one period."""
    top = F.reduce("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(run.start, F.lit(","), run.length, F.lit(","), run.period, F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all documents takes each, with sources weighing 5, 2, 1, 5, 2, 1 and so on by name."""
    docs = table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))  # one row for each source
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (place - 1) % 3 + 1)
    return mix(docs, docs.select("source").distinct().withColumn("weight", weight))
