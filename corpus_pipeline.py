"""From raw documents to a training mix: five stages, each over all that the one before it kept.

Every stage takes ``(spark, documents, folder)``, where ``folder`` holds the input tables, and returns documents with
their columns doc_id, text, lang, source and n_chars; the last one adds how often each is to appear in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edflow.llm.benchmark_overlap import benchmark_overlap
from edflow.llm.frames import stored
from edflow.llm.repeats import remove_repeats
from edflow.llm.similar_sets import similar_documents
from edflow.llm.source_mix import mix_sources, text_topic
from edflow.llm.text_quality import rate_quality


def keep_prose(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive, padded or incompressible."""
    return rate_quality(documents).where("kept").select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the least id."""
    copies = similar_documents(documents).where("doc_id != component_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go, uncut ones stay as they are."""
    cut = remove_repeats(documents).where("n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_overlap(documents, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0").select("doc_id")
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def draw_mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have flatter shares of the tokens."""
    return mix_sources(documents.withColumn("topic", text_topic(F.col("text"))))


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", draw_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``, with a table written after each."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
