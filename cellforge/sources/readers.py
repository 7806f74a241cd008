"""Readers for the text inputs a study starts from.

Each reader returns the table layout the operators take, so a study can
start from files on the cluster file system as well as from Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Columns every sample sheet has (user-typed names); any further column is kept as a string.
SAMPLE_SHEET_BASE = ["sample", "fastq_1", "fastq_2", "merge_name", "plate", "cond_group", "donor", "tissue"]

GTF_SCHEMA = StructType(
    [
        StructField("seqname", StringType()),
        StructField("source", StringType()),
        StructField("feature", StringType()),
        StructField("start_pos", StringType()),
        StructField("end_pos", StringType()),
        StructField("score", StringType()),
        StructField("strand", StringType()),
        StructField("frame", StringType()),
        StructField("attributes", StringType()),
    ]
)


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A CSV sample sheet with header: the base columns typed as strings, extra columns kept as strings.

    Base columns missing from the file are added as nulls so that later
    rules can tell "column absent" from "value missing" by the header.
    """
    header = spark.read.option("header", "true").csv(path).columns
    extras = [c for c in header if c not in SAMPLE_SHEET_BASE]
    schema = StructType([StructField(c, StringType()) for c in header])
    df = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false").schema(schema).csv(path)
    for c in SAMPLE_SHEET_BASE:
        if c not in header:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*SAMPLE_SHEET_BASE, *extras)


def read_gtf(spark: SparkSession, path: str) -> DataFrame:
    """A nine-column annotation file; comment lines are kept with their text in ``seqname``."""
    raw = spark.read.option("sep", "\t").option("quote", "").schema(GTF_SCHEMA).csv(path)
    return raw.select(
        "seqname", "source", "feature",
        F.col("start_pos").cast("long").alias("start_pos"), F.col("end_pos").cast("long").alias("end_pos"),
        "score", "strand", "frame", "attributes",
    )


def read_fasta(spark: SparkSession, path: str) -> DataFrame:
    """Contigs of FASTA files: (header with '>', sequence with line breaks removed).

    Records are split at every '>' that begins a line, so a file is read in
    parallel splits and each contig becomes one row.
    """
    recs = spark.read.option("lineSep", "\n>").text(path).select(F.regexp_replace("value", "^>", "").alias("value"))
    recs = recs.where(F.length(F.trim("value")) > 0)
    first_break = F.instr("value", "\n")
    return recs.select(
        F.concat(F.lit(">"), F.when(first_break > 0, F.expr("substring(value, 1, instr(value, '\n') - 1)")).otherwise(F.col("value"))).alias("header"),
        F.when(first_break > 0, F.regexp_replace(F.expr("substring(value, instr(value, '\n') + 1)"), r"\s", "")).otherwise(F.lit("")).alias("sequence"),
    )
