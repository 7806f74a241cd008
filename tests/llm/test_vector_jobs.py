"""Pivot search and hard negatives against a comparison of everything, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cellforge.llm import hard_negatives as mining
from cellforge.llm import integer_vectors
from cellforge.llm.pivot_search import largest_products

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double"


def made_up_vectors(large: bool) -> list[tuple]:
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(1200):
        centre = rng.choice(centres)
        rows.append((i - 20, [round(x + rng.gauss(0, 0.3), 2) for x in centre], rng.choice([0, 0, 0, 1, 2, None]), "own", 1.0))
    rows += [(2000 + i, rows[5][1], i % 3, "copy", 1.0) for i in range(400)]
    rows += [(3000, None, 1, "", 0.0), (3001, [], 1, "", 0.0), (3002, [None, 1.0], 1, "", 0.0), (3003, [math.nan] * 6, 1, "", 0.0)]
    rows += [(3004, [math.inf] * 6, 1, "", 0.0), (3005, [0.0] * 6, 1, "", 0.0), (3006, [0.5, 0.5], 1, "", 0.0), (3007, [1e30] * 6, 1, "", 0.0), rows[30]]
    return rows + [(4000, [3e6, 1.0, 0.0, 0.0, 0.0, 2.0], 1, "", 0.0)] * large


def whole(rows: list[tuple], scale: int) -> dict[int, tuple[list[int], int | None]]:
    taken = {}
    for vec_id, v, label, *_ in rows:
        if v and all(x is not None and math.isfinite(x) and abs(x) < 1e20 for x in v):
            taken[vec_id] = ([math.floor(float(np.float32(x)) * scale) for x in v], label)
    return taken


def dot(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=True))


@pytest.fixture(params=[False, True], ids=["small", "large"])
def rows(request):
    return made_up_vectors(request.param)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(integer_vectors, "QUERY_BLOCK", 600)
    monkeypatch.setattr(integer_vectors, "CANDIDATE_BLOCK", 4000)


def test_pivot_search_finds_the_largest_products(spark, rows, small_blocks):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found: dict[int, list] = {}
    for r in largest_products(vectors.filter("vec_id % 20 = 0"), vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    taken = whole(rows, 64)
    expected = {}
    for query, (q, _) in taken.items():
        if query % 20 == 0:
            best = sorted((-dot(q, v), i) for i, (v, _) in taken.items() if i != query and len(v) == len(q))[:20]
            expected[query] = [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert found == {q: best for q, best in expected.items() if best}


def test_hard_negatives_equal_a_full_comparison(spark, rows, small_blocks):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {tuple(r) for r in mining.hard_negatives(vectors.filter("vec_id % 50 = 0"), vectors).collect()}
    taken = {i: x for i, x in whole(rows, 256).items() if x[1] is not None}
    expected = set()
    for anchor, (a, label) in taken.items():
        if anchor % 50 == 0:
            scored = sorted((-dot(a, v), i, kind) for i, (v, kind) in taken.items() if i != anchor and len(v) == len(a))
            for p, positive, _ in [x for x in scored if x[2] == label][:5]:
                fitting = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
                expected |= {(anchor, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(fitting, 1)}
    assert expected and found == expected


def test_boxes_hold_their_rows_and_bound_their_products():
    rng = np.random.default_rng(4)
    points = rng.integers(-90, 90, (5000, 7))
    tree = mining.BoxTree(np.arange(5000), rng.integers(0, 9, 5000), points, np.float64)
    assert sorted(tree.ids) == list(range(5000)) and len(tree.levels) > 2
    query = rng.integers(-50, 50, 7)
    low, high = tree.bounds(0, 0, len(tree.levels[0][0]), query)
    leaf = np.arange(5000) // mining.LEAF
    products = tree.points @ query
    assert (low[leaf] <= products).all() and (products <= high[leaf]).all()


def test_empty_tables_have_no_neighbours(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(50, [1.0, 2.0], 1, "", 0.0)], SCHEMA)
    for asked, known in ((none, none), (one, none), (none, one), (one, one)):
        assert largest_products(asked, known).count() == 0
        assert mining.hard_negatives(asked, known).count() == 0
