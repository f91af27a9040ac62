"""Corpus queries: each applies one operator to a whole table and returns its full result.

Every function takes ``(spark, folder)``, where the folder holds the tables
``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm import (
    alignment, backoff, bitslices, chat, decontaminate, langid, neighbours, packing, quality, secrets, similarity_join,
    topk, toxicity, whitening)
from plantwatch.llm.graph import stored

KEEP_QUALITY = 0.3
TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(folds: int) -> Column:
    """A document's fold, by which training and held-out rows are told apart."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four folds in five."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(documents, table(spark, folder, "labels").where(_fold(5) != 0))
    return quality.score(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in training sequences of 1,024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential parts in every document: counts by kind, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    strong = of_kind(*secrets.STRONG)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.STRONG]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(strong).cast("binary"), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def digest_chats(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what is read back from the formatted text."""
    said = chat.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chat.format_chats(conversations)
            .withColumns({"turns": said, "loss": chat.loss_text(F.col("formatted"), F.col("loss_spans"))})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of two folds in three."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, table(spark, folder, "labels").where(_fold(3) != 1))
    return toxicity.score(documents, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    marked = decontaminate.mark_passages(documents, table(spark, folder, "benchmark")).drop("text")
    # Ends less starts of the runs: every second entry counts up, the others down.
    signed = F.transform("hit_runs", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return marked.select(
        "doc_id", "n_words", F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_runs") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the known languages of four folds in five."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = langid.train(documents.where(_fold(5) != 0))
    return langid.identify(documents.drop("lang"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector, by inner product."""
    vectors = neighbours.usable_vectors(table(spark, folder, "embeddings"))
    return neighbours.search_table(vectors, vectors.where("id % 20 = 0"), 20)


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly equal documents that every document belongs to."""
    return similarity_join.join_similar(table(spark, folder, "documents"))


def score_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts every document's words."""
    return backoff.score_documents(table(spark, folder, "documents"))


def search_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products for every 50th vector, all in whole numbers."""
    vectors = stored(bitslices.quantised(table(spark, folder, "embeddings")), "vectors")
    return topk.search(topk.build(vectors), vectors.where("id % 50 = 0"), 5)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 4 whitened components of every vector, fitted on each distinct vector once."""
    vectors = bitslices.quantised(table(spark, folder, "embeddings"))
    fitted_on = stored(vectors.select("x").distinct(), "vectors")
    return (whitening.whiten(vectors, whitening.fit(fitted_on, components=4))
            .select(F.col("id").alias("vec_id"), "n", F.col("deviation").cast("long").alias("deviation"), "identity_error",
                    F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained",
                    "identity_error"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document."""
    aligned = alignment.align(table(spark, folder, "documents"), default_tokenizer(), default_pieces())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return (alignment.count_links(aligned.withColumn("groups", digest), default_pieces())
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")))
