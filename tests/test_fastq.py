"""Reading gzip read files, on records made up for the test."""

from __future__ import annotations

import gzip

import pytest

from cellforge.sources import fastq
from cellforge.sources.fastq import read_fastq, write_fastq_tables


def record(name: str, seq: str, qual: str) -> str:
    return f"@{name}\n{seq}\n+\n{qual}\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()

    def put(name: str, text: str) -> None:
        with gzip.open(tmp_path / "in" / name, "wt", newline="") as f:
            f.write(text)

    put("a.fastq.gz", record("r1 x", "ACgN", "@@+I") + "r2\nAC\n+\nII\n" + record("r3", "ACG", "II") + record("r4\ty", "AC", "+@") + record("r5", "", ""))
    put("b.fq.gz", record("s1", "AC", "II") + "@s2\nAC\nII\n" + record("s3", "GG", "@@") + record("s4", "TT", "++") + "@s5\nAC")
    put("many.fastq.gz", "".join(record(f"m{i}", "ACGT" * 5, "@+II" * 5) for i in range(30_000)))
    put("empty.fastq.gz", "")
    put("c.fastq", record("plain", "A", "I"))
    return str(tmp_path)


def test_sound_and_broken_records_are_told_apart(spark, folder):
    sound, broken = write_fastq_tables(read_fastq(spark, f"{folder}/in"), f"{folder}/out")
    rows = {tuple(r) for r in sound.where("file_name <> 'many.fastq.gz'").collect()}
    assert rows == {
        ("a.fastq.gz", 1, "r1", "ACgN", "@@+I"), ("a.fastq.gz", 4, "r4", "AC", "+@"), ("a.fastq.gz", 5, "r5", "", ""),
        ("b.fq.gz", 1, "s1", "AC", "II"), ("b.fq.gz", 3, "s3", "GG", "@@"), ("b.fq.gz", 4, "s4", "TT", "++"),
    }
    assert {(r["file_name"], r["record_no"], r["header"], r["problem"]) for r in broken.collect()} == {
        ("a.fastq.gz", 2, "r2", fastq.BAD_HEADER), ("a.fastq.gz", 3, "@r3", fastq.BAD_QUALITY),
        ("b.fq.gz", 2, "@s2\nAC\nII", fastq.SLIPPED), ("b.fq.gz", 5, "@s5\nAC", fastq.CUT_OFF),
    }
    many = sound.where("file_name = 'many.fastq.gz'")
    assert many.count() == 30_000 and many.where("read_name <> concat('m', record_no - 1)").count() == 0


def test_pieces_of_any_size_give_the_same_records():
    import pyarrow as pa

    lines = (record("s1", "AC", "II") + "@s2\nAC\nII\n" + record("s3", "GG", "@@") + "x\n" * 9 + record("s4", "TT", "++")).splitlines()
    for size in range(1, len(lines) + 1):
        framer, found = fastq._Framer("f"), []
        for a in range(0, len(lines), size):
            found += [r for b in framer.take(pa.array(lines[a : a + size])) for r in b.to_pylist()]
        found += [r for b in framer.take(pa.array([], pa.string()), last=True) for r in b.to_pylist()]
        assert [(r["record_no"], r["header"]) for r in found if r["problem"] is None] == [(1, "@s1"), (3, "@s3"), (5, "@s4")], size
        assert {r["record_no"] for r in found if r["problem"]} == {2, 4}
        assert "\n".join(r["header"] for r in found if r["problem"]) == "\n".join(["@s2", "AC", "II", *"x" * 9])
