"""Session-level helpers: table loading, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side table may have to be broadcast.  Catalogue
# tables (genes, ligand-receptor pairs, group lists) stay far below it.
BROADCAST_ROW_LIMIT = 2_000_000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for job outputs."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for this session"
        )
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", compression: str = "snappy") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    One write job; later plans start from the written files (short lineage,
    exact size statistics for the planner) and survive lost executors.
    Without a configured folder the frame is persisted (memory and disk)
    and materialised instead, which keeps the lineage for recovery.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is not None:
        path = scratch_path(spark, name)
        df.write.mode("error").parquet(path, compression=compression)
        return spark.read.parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the cluster file system (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else ``None``.

    Only ``limit + 1`` rows are read, so probing a large table is cheap.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only when its row count is proven small.

    Beyond the limit the frame is returned unchanged and the planner (with
    adaptive execution) chooses a shuffle join.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) is not None else df


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small result to the driver after checking its size bound."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what}: more than {limit} rows; refusing to collect")
    return rows
