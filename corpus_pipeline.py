"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import language_id, line_dedup, near_duplicates, packing, quality_rules
from cellforge.session import cut_lineage, load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    judged = quality_rules.with_ledger(docs)
    return judged.filter(quality_rules.passes(quality_rules.POLICIES["strict"])).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    profiles = language_id.learn(docs)
    return language_id.with_language(docs, profiles).filter(language_id.identified()).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing else go."""
    left = line_dedup.without_repeated_lines(docs)
    lost = F.col("n_equal") + F.col("n_near") > 0
    fresh = left.filter(~lost | F.col("text").rlike(r"[^ \t-\r]"))
    return fresh.withColumn("n_chars", F.when(lost, F.length("text")).otherwise(F.col("n_chars"))).select(
        *(F.col(name).cast(kind) for name, kind in docs.dtypes)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.near_duplicates(docs).filter("kept").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("line deduplication", fresh_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each from the stored result of the one before."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
