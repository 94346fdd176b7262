"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written before the next
one starts. All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow.llm import corpus, decontamination, packing, personal, similar, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half; the model learns from the labels table."""
    score = toxicity.train_on_tables(spark, sf_dir, docs).score("text")
    return docs.filter(score < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat this id, all stay. Documents without words are no duplicates.
    """
    groups = similar.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    extra = corpus.keep(groups.filter("id <> component_id").select(F.col("id").alias("doc_id")).distinct(), "duplicates")
    return docs.join(corpus.small_enough(extra), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    found = decontamination.find_items(docs.select(F.col("doc_id").alias("id"), "text"),
                                       corpus.read(spark, sf_dir, "benchmark"))
    found = corpus.keep(found.select(F.col("id").alias("doc_id")).distinct(), "contaminated")
    return docs.join(corpus.small_enough(found), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars brought up to date."""
    found = personal.with_spans(docs, "text", "_spans")
    clean = found.withColumn("text", personal.redact(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
                            .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a training sequence of 2048 tokens."""
    pieces = packing.pieces(docs.select(F.col("doc_id").alias("id"), "text"), packing.tokenizer_path())
    return packing.pack_with_ids(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a tables folder."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.keep(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
