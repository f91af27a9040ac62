"""Turn raw documents into training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm import decontaminate, packing, quality, secrets, similarity_join
from plantwatch.llm.graph import sift, stored
from plantwatch.llm.queries import KEEP_QUALITY, default_tokenizer, table

NEAR_COPY_PERCENT = 80
NEAR_COPY_WORDS = 5


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the folder's ``labels``, rejects."""
    model = quality.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality.score(docs, model).where(F.col("score") >= KEEP_QUALITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are nearly equal, keep the one with the smallest ``doc_id``, and of repeated rows one.

    Different texts under one ``doc_id`` are documents of their own.
    """
    named = docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = similarity_join.join_similar(named.select(F.col("row_key").alias("doc_id"), "text"), NEAR_COPY_PERCENT, NEAR_COPY_WORDS)
    rows = stored(groups.groupBy(F.col("doc_id").alias("row_key")).agg(
        F.count("*").alias("times"), F.bool_or(F.col("doc_id") != F.col("component_id")).alias("is_copy")).where("times > 1 or is_copy"), "copies")
    doubtful = sift(named, rows, "row_key", inside=True).join(rows.where("is_copy"), "row_key", "left_anti").dropDuplicates(["row_key"])
    return sift(named, rows, "row_key", inside=False).unionByName(doubtful).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the folder's ``benchmark``."""
    marked = decontaminate.mark_passages(docs, table(spark, folder, "benchmark"))
    return marked.where(F.size("hit_runs") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by their kind, and count the characters anew."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences, token ids included."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written as Parquet and read by the next."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
