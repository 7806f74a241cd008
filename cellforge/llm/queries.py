"""Corpus jobs over the tables of a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import (
    graded_quality,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    piece_tokenizer,
    pivot_search,
    quality_rules,
    sharding,
    vector_search,
)
from cellforge.session import load_table


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its rule measurements, failed rules and verdict."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = quality_rules.with_ledger(docs)
    return ledger.select(
        "doc_id",
        "ledger.*",
        (~quality_rules.passes(quality_rules.POLICIES["base"])).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["strict"]).alias("kept"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.shuffle_to_shards(docs, n_shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one kept."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted from profiles that a quarter of the documents had no part in."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.learn(docs.filter(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), profiles)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in training sequences of at most 1024 tokens."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text less the lines that repeat an earlier one, and how many went."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(vectors.filter("vec_id % 20 = 0"), vectors)


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with any other, in whole numbers."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return pivot_search.largest_products(vectors.filter("vec_id % 20 = 0"), vectors)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to the same text."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.withColumn("ids", piece_tokenizer.encode(F.col("text"), model))
    restored = piece_tokenizer.decode(F.col("ids"), model)
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", restored.eqNullSafe(F.col("text")).alias("restored"))


def graded_documents(spark: SparkSession, data_dir: str, sample: int = 8000) -> DataFrame:
    """Every document's expected grade: 0 poor, 1 readable but toxic, 2 good.

    The model learns from about ``sample`` rated documents, none of them from
    the quarter marked ``held_out``.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    rated = load_table(spark, data_dir, "labels").filter(~held_out & F.col("quality").isNotNull()).select("doc_id", grade.alias("grade"))
    share = min(1.0, sample / max(1, rated.count()))
    chosen = docs.join(F.broadcast(rated.sample(share, seed=9)), "doc_id")
    judged = graded_quality.with_quality(docs, graded_quality.learn(chosen))
    good = F.element_at("quality.tails", -1)
    return judged.select(
        "doc_id", held_out.alias("held_out"), F.col("quality.grade").alias("grade"), good.alias("good"), (good >= 0.5).alias("kept")
    )
