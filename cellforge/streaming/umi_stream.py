"""Incremental and streaming maintenance of the UMI count matrix.

Records arrive in ingest batches (by ``ingested_at``).  Structured Streaming
reads the batches from a landing folder in arrival order and a
``foreachBatch`` sink merges each one into stored tables:

* ``seen``    -- distinct records received so far (exact repeats count once,
                 even across batches), every batch in a folder of its own;
* ``reads``   -- reads per (sample, corrected barcode, umi, gene), likewise;
* ``matrix``  -- UMI counts per (sample, barcode, gene), partitioned by sample.

A batch adds only its own records and reads, and touches only the samples
that it carries.  For every (sample, barcode, umi) in the batch the winning
gene is resolved again from all its reads, so a late record can move a UMI to
another gene or drop it on a tie; the difference between the old and new
assignments is applied to the matrix and rows that fall to zero are removed.
The new matrix of the touched samples is first written to a staging folder
and logged as staged, then it replaces those sample partitions (dynamic
partition overwrite) and the batch is logged as committed.  Records and reads
count from then on.  A batch delivered again after a restart either finds
itself committed and changes nothing, or finds its staged result and applies
it again, which gives the same tables.  Late records are never discarded (no
watermark).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellforge.operators.counting import RECORD_KEYS, correct_barcodes
from cellforge.session import collect_bounded, list_folder, scratch_path

# Files taken per micro-batch; every micro-batch leaves the stored matrix
# equal to the counts over all records received so far.
FILES_PER_TRIGGER = 64
# Most samples one micro-batch may carry (their names are collected to choose partitions).
SAMPLES_PER_BATCH = 100_000

UMI = ["sample", "barcode", "umi"]
SCHEMAS = {
    "seen": "sample string, barcode string, umi string, gene_key long, n_reads int, lane int, ingested_at timestamp_ntz",
    "reads": "sample string, barcode string, umi string, gene_key long, reads long",
    "matrix": "sample string, barcode string, gene_key long, umi_count long",
}


class CountStore:
    """Stored tables of the incremental count matrix, with a batch log."""

    def __init__(self, spark: SparkSession, root: str, whitelist: DataFrame):
        self.spark = spark
        self.root = root
        self.whitelist = whitelist

    def _log(self, kind: str) -> list[int]:
        names = list_folder(self.spark, f"{self.root}/log")
        return sorted(int(d.split("=")[1]) for d in names if d.startswith(f"{kind}="))

    def committed(self) -> list[int]:
        return self._log("batch")

    def _mark(self, kind: str, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").json(
            f"{self.root}/log/{kind}={batch_id}"
        )

    def _added(self, name: str, batches: list[int]) -> DataFrame:
        """What the given batches added to the table ``name``."""
        if not batches:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*(f"{self.root}/{name}/{b}" for b in batches))

    def _add(self, name: str, batch_id: int, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/{batch_id}")
        return self._added(name, [batch_id])

    def _matrix(self) -> DataFrame:
        path = f"{self.root}/live/matrix"
        if not list_folder(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS["matrix"])
        return self.spark.read.schema(SCHEMAS["matrix"]).parquet(path).select("sample", "barcode", "gene_key", "umi_count")

    def seen(self) -> DataFrame:
        return self._added("seen", self.committed())

    def reads(self) -> DataFrame:
        return self._added("reads", self.committed()).groupBy(*UMI, "gene_key").agg(F.sum("reads").alias("reads"))

    def matrix(self) -> DataFrame:
        # rows with count 0 only mark a sample whose matrix became empty
        return self._matrix().where(F.col("umi_count") > 0)

    def _unseen(self, batch: DataFrame) -> DataFrame:
        """Distinct records of ``batch`` that no committed batch held."""
        new = batch.select(*RECORD_KEYS).dropDuplicates()
        # repeats arrived at the same time, so most of the earlier records need no comparison
        first, last = batch.agg(F.min("ingested_at").cast("string"), F.max("ingested_at").cast("string")).first()
        same_time = F.col("ingested_at").between(*(F.lit(t).cast("timestamp_ntz") for t in (first, last)))
        return new.join(self.seen().where(same_time), RECORD_KEYS, "left_anti")

    def _changes(self, fixed: DataFrame) -> DataFrame:
        """By how much the reads ``fixed`` change each count of the matrix: (sample, barcode, gene_key, d)."""
        earlier = self._added("reads", self.committed()).join(fixed.select(*UMI).distinct(), UMI, "left_semi")
        both = earlier.withColumn("old", F.col("reads")).unionByName(fixed.withColumn("old", F.lit(None).cast("long")))
        per_gene = both.groupBy(*UMI, "gene_key").agg(F.sum("reads").alias("reads"), F.sum("old").alias("old"))

        def most(reads: str, sign: int) -> Column:
            return F.max(F.when(F.col(reads).isNotNull(), F.struct(reads, (sign * F.col("gene_key")).alias("gene"))))

        best = per_gene.groupBy(*UMI).agg(
            most("old", 1).alias("old_hi"), most("old", -1).alias("old_lo"), most("reads", 1).alias("hi"), most("reads", -1).alias("lo")
        )

        def winner(hi: str, lo: str, d: int) -> Column:
            gene = F.when(F.col(f"{hi}.gene") == -F.col(f"{lo}.gene"), F.col(f"{hi}.gene"))
            return F.struct(gene.alias("gene_key"), F.lit(d).alias("d"))

        moved = best.select("sample", "barcode", F.inline(F.array(winner("old_hi", "old_lo", -1), winner("hi", "lo", 1))))
        changes = moved.where(F.col("gene_key").isNotNull()).groupBy("sample", "barcode", "gene_key").agg(F.sum("d").alias("d"))
        return changes.where(F.col("d") != 0)

    def _stage(self, batch: DataFrame, batch_id: int) -> None:
        new = self._add("seen", batch_id, self._unseen(batch))
        corr = correct_barcodes(new, self.whitelist).where(F.col("corrected").isNotNull())
        fixed = new.join(corr.select("sample", "barcode", "corrected"), ["sample", "barcode"]).groupBy(
            "sample", F.col("corrected").alias("barcode"), "umi", "gene_key"
        ).agg(F.sum("n_reads").cast("long").alias("reads"))
        fixed = self._add("reads", batch_id, fixed)
        samples = [r["sample"] for r in collect_bounded(fixed.select("sample").distinct(), SAMPLES_PER_BATCH, "batch samples")]
        matrix = (
            self.matrix()
            .where(F.col("sample").isin(samples))
            .join(self._changes(fixed), ["sample", "barcode", "gene_key"], "full")
            .select(
                "sample", "barcode", "gene_key",
                (F.coalesce("umi_count", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("long").alias("umi_count"),
            )
            .where(F.col("umi_count") > 0)
        )
        # every touched sample has a count-0 marker row, so that its partition is replaced even if nothing is left
        markers = self.spark.createDataFrame([(s, None, None, 0) for s in samples], SCHEMAS["matrix"])
        matrix.unionByName(markers).write.mode("overwrite").partitionBy("sample").parquet(f"{self.root}/staged/batch={batch_id}")
        self._mark("staged", batch_id)

    def _apply(self, batch_id: int) -> None:
        staged = self.spark.read.schema(SCHEMAS["matrix"]).parquet(f"{self.root}/staged/batch={batch_id}")
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sample")
            .parquet(f"{self.root}/live/matrix")
        )
        self._mark("batch", batch_id)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed():
            return
        if batch_id not in self._log("staged"):
            self._stage(batch, batch_id)
        self._apply(batch_id)


def run_count_stream(
    spark: SparkSession, landing: str, schema: StructType, whitelist: DataFrame, root: str | None = None
) -> CountStore:
    """Stream every record file of ``landing`` (oldest first) through the incremental store.

    ``root`` holds the stream checkpoint, the batch log and the stored
    tables; running again on the same ``root`` resumes after the last
    committed batch.  Returns the store after the last available batch.
    """
    root = root or scratch_path(spark, "umi_stream")
    store = CountStore(spark, f"{root}/store", whitelist)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_TRIGGER)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: store.merge(df, bid))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def incremental_count_upsert(
    spark: SparkSession, landing: str, schema: StructType, whitelist: DataFrame, root: str | None = None
) -> DataFrame:
    """The stored count matrix after all arrived batches were merged."""
    return run_count_stream(spark, landing, schema, whitelist, root).matrix()


def streaming_umi_counts(
    spark: SparkSession, landing: str, schema: StructType, whitelist: DataFrame, root: str | None = None
) -> DataFrame:
    """Per (sample, gene) UMI totals and expressing barcodes from the streamed matrix."""
    m = run_count_stream(spark, landing, schema, whitelist, root).matrix()
    return m.groupBy("sample", "gene_key").agg(
        F.sum("umi_count").cast("long").alias("umi_count"),
        F.count_if(F.col("umi_count") > 0).cast("long").alias("cells"),
    )
