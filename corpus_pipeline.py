"""Prepare a corpus for training: from raw documents to packed sequences.

Every stage takes the session, the documents that the stage before kept, and
the data folder for further tables.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey.llm.decontaminate import benchmark_passages
from fieldsurvey.llm.line_dedup import remove_repeated_runs
from fieldsurvey.llm.ngram_join import similar_documents
from fieldsurvey.llm.packing import pack_documents
from fieldsurvey.llm.quality import quality_score
from fieldsurvey.runtime import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are rather bad than good by the classifier learnt from ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality_score(docs, labels) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that occurred before; a document of which nothing is left goes."""
    left = remove_repeated_runs(docs).where("n_removed = 0 or text <> ''")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage and read again."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
