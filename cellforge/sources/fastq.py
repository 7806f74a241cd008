"""Compressed read files as a table of records.

A gzip file can't be split, so each file is one stream of lines in one task; a
study has many files, and these run side by side.  Spark reads the lines, from
any file system it knows, and a scan over their batches frames the records, so
memory holds a few batches and never a file.

A record is four lines: a header that starts with ``@``, the bases, a line that
starts with ``+``, and a quality character for each base.  Quality lines may
start with ``@`` or ``+`` themselves, so records are told apart by counting
lines, not by their first characters.  Only where the third line has no ``+``
has the count slipped: then everything up to the next header with a ``+`` two
lines below it is one broken record, and reading goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAMED = "file_name string, record_no long, header string, seq string, qual string, problem string"
BAD_HEADER, BAD_QUALITY, SLIPPED, CUT_OFF = "header without @", "quality and sequence differ in length", "lines missing or added", "file ends within a record"


class _Framer:
    """Frames the lines of one file, handed over in pieces."""

    def __init__(self, file_name: str):
        self.file_name, self.n, self.rest, self.slipped = file_name, 0, pa.array([], pa.string()), False

    def _rows(self, header: pa.Array, seq: pa.Array, qual: pa.Array, problem: pa.Array, first: int) -> pa.RecordBatch:
        n = len(header)
        columns = [pa.repeat(self.file_name, n), pa.array(np.arange(first, first + n)), header, seq, qual, problem]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in FRAMED.split(", ")])

    def _broken(self, lines: pa.Array, problem: str) -> pa.RecordBatch:
        none = pa.nulls(1, pa.string())
        return self._rows(pa.array(["\n".join(lines.to_pylist())]), none, none, pa.array([problem]), self.n)

    def take(self, lines: pa.Array, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Records that ``lines`` complete; with ``last``, what the file's end leaves over too."""
        lines = pa.concat_arrays([self.rest, lines])
        while True:
            if self.slipped:
                found = self._next_start(lines)
                end = found if found is not None else len(lines) if last else max(0, len(lines) - 2)
                if end:
                    yield self._broken(lines[:end], SLIPPED)
                lines, self.slipped = lines[end:], found is None and not last
                if self.slipped:
                    break
            framed = lines[: len(lines) // 4 * 4]
            column = [framed.take(pa.array(np.arange(i, len(framed), 4))) for i in range(4)]
            plus = pc.starts_with(column[2], "+").to_numpy(zero_copy_only=False)
            good = len(plus) if plus.all() else int(plus.argmin())
            if good:
                header, seq, qual = (column[i][:good] for i in (0, 1, 3))
                short = pc.not_equal(pc.utf8_length(seq), pc.utf8_length(qual))
                problem = pc.if_else(pc.starts_with(header, "@"), pc.if_else(short, BAD_QUALITY, pa.scalar(None, pa.string())), BAD_HEADER)
                yield self._rows(header, seq, qual, problem, self.n + 1)
                self.n += good
            lines = lines[4 * good :]
            if good == len(plus):
                break
            self.n, self.slipped = self.n + 1, True
        if last and (left := lines.filter(pc.not_equal(lines, ""))):
            self.n += 1
            yield self._broken(left, CUT_OFF)
        self.rest = lines

    @staticmethod
    def _next_start(lines: pa.Array) -> int | None:
        if len(lines) < 3:
            return None
        start = pc.and_(pc.starts_with(lines[:-2], "@"), pc.starts_with(lines[2:], "+")).to_numpy(zero_copy_only=False)
        return int(start.argmax()) if start.any() else None


def _framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    framer = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch["path"].dictionary_encode()
        codes = files.indices.to_numpy()
        cuts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            path = batch["path"][a].as_py()
            if framer is None or framer[0] != path:
                if framer is not None:
                    yield from framer[1].take(pa.array([], pa.string()), last=True)
                framer = (path, _Framer(batch["file_name"][a].as_py()))
            yield from framer[1].take(batch["value"][a:b])
    if framer is not None:
        yield from framer[1].take(pa.array([], pa.string()), last=True)


def read_fastq(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every record of the gzip read files under ``path``, with ``problem`` saying why a broken one is broken.

    Columns: file_name, record_no (place in the file from 1, broken records
    counted), header, seq, qual, problem (null for a sound record).  Where the
    count of lines has slipped, ``header`` holds the lines as they are; a very
    long stretch of them becomes several rows with one record_no.  Files that
    don't end in ``.gz`` are left out, since Spark could split them.
    """
    lines = spark.read.option("pathGlobFilter", "*.gz").text(path)
    named = lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"))
    return named.mapInArrow(_framed, FRAMED)


def sound_reads(framed: DataFrame) -> DataFrame:
    """The sound records: file_name, record_no, read_name (header up to the first white space), seq, qual."""
    name = F.regexp_extract("header", r"^@(\S*)", 1)
    return framed.where(F.col("problem").isNull()).select("file_name", "record_no", name.alias("read_name"), "seq", "qual")


def write_fastq_tables(framed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write sound records and broken ones apart, reading the files once; returns both as tables."""
    framed.withColumn("sound", F.col("problem").isNull()).write.mode("error").partitionBy("sound").parquet(f"{out_dir}/reads")
    stored = framed.sparkSession.read.schema(f"{FRAMED}, sound boolean").parquet(f"{out_dir}/reads")
    return sound_reads(stored.where("sound")), stored.where("not sound").drop("sound")
