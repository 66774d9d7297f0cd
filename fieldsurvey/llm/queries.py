"""Corpus operators applied to the tables of a data folder, one function per result.

Each takes the session and the folder and reads whole tables.  Where texts
would be too much to return, their digests are returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey.llm.bpe import decode_documents, encode_documents
from fieldsurvey.llm.byte_dedup import remove_repeated_bytes
from fieldsurvey.llm.decontaminate import benchmark_passages
from fieldsurvey.llm.line_dedup import remove_repeated_runs
from fieldsurvey.llm.neighbours import nearest_neighbours
from fieldsurvey.llm.ngram_join import similar_documents
from fieldsurvey.llm.packing import pack_documents
from fieldsurvey.llm.periodic_runs import collapse_runs
from fieldsurvey.llm.quality import quality_score
from fieldsurvey.llm.secrets import secret_spans
from fieldsurvey.llm.sharding import shuffle_into_shards
from fieldsurvey.llm.toxicity import toxicity_score


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A fixed part of all documents, by the checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without runs of three or more lines, or of over 50 words, that occurred before, with what was taken."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, and links per document."""
    return similar_documents(_table(spark, folder, "documents"), percent=90, words=3)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in texts: number by kind, digest of the known forms, and all places."""
    number = lambda kind: F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long")
    places = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    return secret_spans(_table(spark, folder, "documents")).select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(places("filter(spans, s -> s.kind <> 'random')"), 256).alias("base_sha256"),
        places("spans").alias("spans"), number("random").alias("n_random"),
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without the strings of 400 bytes that occur more than once."""
    runs = lambda e: F.expr(e).cast("long")
    return remove_repeated_bytes(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", runs("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        runs("size(removed)").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def _classified(spark: SparkSession, folder: str, label: str, score, held_out: Column, limit: float) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col(label).alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good; a quarter of the labels is held out."""
    return _classified(spark, folder, "quality", quality_score, _fold(4) == 2, 0.7)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic; a fifth of the labels is held out."""
    return _classified(spark, folder, "toxic", toxicity_score, _fold(5) == 0, 0.5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_neighbours(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every text's token ids, and the digest of what they decode to."""
    return decode_documents(encode_documents(_table(spark, folder, "documents"))).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per text its periodic runs, the one with most periods, and the digest of what is left of it."""
    top = "aggregate(runs, runs[0], (best, r) -> if(r.length * best.period > best.length * r.period, r, best))"
    found = collapse_runs(docs).withColumn("top", F.expr(f"if(size(runs) > 0, {top}, null)"))
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
