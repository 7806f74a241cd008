"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed text features serves all grades; ordered
thresholds on the same scale separate them.  A text then has a probability for
every grade, an expected grade, and the probability of reaching a wanted one.

Features are the words and the runs of three bytes in a text, hashed, and the
share of its five-word runs that repeat.

Odd input: a null text counts as an empty one.  Rows without a grade teach
nothing.  With a single grade every text gets that one; without any, grades are
null.  An input column called ``quality`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.shingles import mixed, shingle_runs

#: Buckets of hashed features; the scale of words and of the share of repeated runs.
BUCKETS, WORD, REPEATS = 1 << 18, 0.3, 3.0
#: A feature counts if at least so many rated texts have it.
FREQUENT = 5


@dataclass(frozen=True)
class Grades:
    """Grades in rising order, thresholds between them, and the shared weights."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per text, the probability of each grade but the first, or a higher one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, values) of each text."""
    for data, words, runs in shingle_runs(texts):
        trigrams = data[:-2].astype(np.uint64) << np.uint64(16) | data[1:-1].astype(np.uint64) << np.uint64(8) | data[2:]
        parts = []
        for hashed in (mixed(trigrams), words):
            found, n = np.unique(hashed % np.uint64(BUCKETS // 2 - 1), return_counts=True)
            parts.append((found, np.log1p(n)))
        repeats = 1 - len(np.unique(runs)) / max(1, len(runs))
        yield (
            np.concatenate([parts[0][0], parts[1][0] + np.uint64(BUCKETS // 2), [np.uint64(BUCKETS - 1)]]).astype(np.int32),
            np.concatenate([parts[0][1] / max(1e-9, np.linalg.norm(parts[0][1])), WORD * parts[1][1], [REPEATS * repeats]]).astype(np.float32),
        )


def _feature_lists(texts: pa.Array) -> pa.Array:
    found = list(features(texts))
    return pa.StructArray.from_arrays(
        [pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32()))], ["buckets", "values"]
    )


def fit(levels: np.ndarray, buckets: list[np.ndarray], values: list[np.ndarray], grades: tuple[float, ...], rounds: int = 30, rate: float = 0.5) -> Grades:
    """Cumulative-link regression by adaptive gradient steps on small groups of texts."""
    rng = np.random.default_rng(9)
    weights, steps = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3)
    shares = np.array([(levels > j).mean() for j in range(len(grades) - 1)])
    cuts, cut_steps = np.log((1 - shares) / shares), np.full(len(grades) - 1, 1e-3)
    known = np.bincount(np.concatenate(buckets), minlength=BUCKETS) >= FREQUENT
    values = [v * known[b] for b, v in zip(buckets, values, strict=True)]
    above = levels[:, None] > np.arange(len(grades) - 1)
    for _ in range(rounds):
        for group in np.array_split(rng.permutation(len(levels)), max(1, len(levels) // 64)):
            places = np.concatenate([buckets[i] for i in group])
            amounts = np.concatenate([values[i] for i in group])
            owner = np.repeat(np.arange(len(group)), [len(buckets[i]) for i in group])
            scores = np.bincount(owner, weights[places] * amounts, len(group))
            off = 1 / (1 + np.exp(np.clip(cuts - scores[:, None], -40, 40))) - above[group]
            touched, at = np.unique(places, return_inverse=True)
            slope = np.bincount(at, off.sum(axis=1)[owner] * amounts) / len(group) + 1e-5 * weights[touched]
            steps[touched] += slope**2
            weights[touched] -= rate * slope / np.sqrt(steps[touched])
            slope = -off.mean(axis=0)
            cut_steps += slope**2
            cuts = np.sort(cuts - 0.1 * rate * slope / np.sqrt(cut_steps))
    return Grades(grades, cuts, weights)


def learn(rated: DataFrame, text: str = "text", grade: str = "grade") -> Grades:
    """Fit on all rows of ``rated``, whose features the driver gathers: pass a bounded sample."""
    rows = rated.select(F.col(grade).cast("double").alias("grade"), F.col(text).alias("text")).filter("grade is not null")
    found = rows.select("grade", F.arrow_udf(_feature_lists, "struct<buckets: array<int>, values: array<float>>")("text").alias("f"))
    table = found.select("grade", "f.*").toArrow()
    grades = table["grade"].to_numpy()
    known, levels = np.unique(grades, return_inverse=True)
    if len(known) < 2:
        return Grades(tuple(known.tolist()), np.empty(0), np.zeros(BUCKETS))
    lists = [[v.values.to_numpy() for v in table[c]] for c in ("buckets", "values")]
    return fit(levels, *lists, tuple(known.tolist()))


def with_quality(docs: DataFrame, model: Grades, text: str = "text") -> DataFrame:
    """Add ``quality``: the expected ``grade`` and ``tails``, the probability of reaching each grade but the first."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        model = shared.value
        scores = np.array([model.weights[b] @ v for b, v in features(texts)], float)
        tails = model.tails(scores)
        expected = model.grades[0] + tails @ np.diff(model.grades) if model.grades else [None] * len(texts)
        return pa.StructArray.from_arrays([pa.array(expected, pa.float64()), pa.array(list(tails), pa.list_(pa.float64()))], ["grade", "tails"])

    judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("quality", F.arrow_udf(judge, "struct<grade: double, tails: array<double>>")(F.col(text)))
