"""The incremental count store: per-sample partitions, late records moving UMIs, replays after a stop."""

from __future__ import annotations

import datetime as dt

from cellforge.operators.counting import count_umis
from cellforge.session import scratch_path
from cellforge.streaming.umi_stream import CountStore

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "sample string, barcode string, umi string, gene_key long, n_reads int, lane int, ingested_at timestamp_ntz"


def _rows(spark, rows):
    return spark.createDataFrame([(s, b, u, g, n, 1, T0) for s, b, u, g, n in rows], SCHEMA)


def _matrix(store):
    return sorted(map(tuple, store.matrix().collect()))


def test_batches_touch_only_their_samples(spark):
    wl = spark.createDataFrame([("AAAA",), ("CCCC",)], "barcode string")
    first = [("s1", "AAAA", "U1", 1, 2), ("s2", "CCCC", "U1", 5, 1), ("s2", "CCCC", "U2", 5, 1)]
    # a late record for s1 only: U1 now ties between genes 1 and 2 and is dropped; U2 is new
    second = [("s1", "AAAA", "U1", 2, 2), ("s1", "AAAA", "U2", 3, 1), ("s1", "AAAA", "U2", 3, 1)]
    store = CountStore(spark, scratch_path(spark, "store-test"), wl)
    store.merge(_rows(spark, first), 0)
    assert _matrix(store) == [("s1", "AAAA", 1, 1), ("s2", "CCCC", 5, 2)]
    store.merge(_rows(spark, second), 1)
    expected = sorted(map(tuple, count_umis(_rows(spark, first + second), wl).collect()))
    assert _matrix(store) == expected == [("s1", "AAAA", 3, 1), ("s2", "CCCC", 5, 2)]
    # delivered again after a restart: nothing changes
    store.merge(_rows(spark, second), 1)
    assert _matrix(store) == expected


def test_staged_batch_is_applied_again_after_a_stop(spark):
    wl = spark.createDataFrame([("AAAA",)], "barcode string")
    store = CountStore(spark, scratch_path(spark, "store-replay"), wl)
    store.merge(_rows(spark, [("s1", "AAAA", "U1", 1, 1)]), 0)
    batch = _rows(spark, [("s1", "AAAA", "U1", 2, 3)])
    store._stage(batch, 1)  # stopped after staging, before the stored tables were replaced
    assert _matrix(store) == [("s1", "AAAA", 1, 1)]
    store.merge(batch, 1)
    assert _matrix(store) == [("s1", "AAAA", 2, 1)]
    assert store.committed() == [0, 1]


def test_a_batch_stores_only_what_it_adds(spark):
    wl = spark.createDataFrame([("AAAA",)], "barcode string")
    store = CountStore(spark, scratch_path(spark, "store-adds"), wl)
    first = [("s1", "AAAA", f"U{i}", 1, 1) for i in range(50)]
    store.merge(_rows(spark, first), 0)
    # one record is repeated, one adds reads to a known UMI and gene, one moves a UMI
    store.merge(_rows(spark, [first[0], ("s1", "AAAA", "U1", 1, 4), ("s1", "AAAA", "U2", 2, 3)]), 1)
    added = [spark.read.parquet(f"{store.root}/{name}/1").count() for name in ("seen", "reads")]
    assert added == [2, 2]
    assert store.seen().count() == 52
    assert {r["reads"] for r in store.reads().where("umi = 'U1'").collect()} == {5}
    assert _matrix(store) == [("s1", "AAAA", 1, 49), ("s1", "AAAA", 2, 1)]
