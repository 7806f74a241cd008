"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of its letters' vectors, each rotated by its place, and a text is the
sum of its runs' vectors.  A language's prototype sums the texts known to be in
it; a text gets the language whose prototype has the largest cosine with it.

Odd input: a null text or one without letters gets ``und`` and score 0; ties go
to the first language in alphabetical order.  Rows without a language teach
nothing; with none at all, every text is ``und``.  Repeated rows get the same
answer.  An input column called ``language`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS, GRAM = 512, 3
#: Characters read at a time, runs of letters in one group of texts, and vectors built at a time.
BLOCK, GROUP, VECTORS = 1 << 20, 100_000, 1 << 14

Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Profiles:
    """Learned languages in alphabetical order and their unit prototypes."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _letter_vector(code: int) -> np.ndarray:
    return (np.random.default_rng([5, code]).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.int8)


def gram_counts(text: bytes | None) -> Counts:
    """Distinct runs of three letters, word borders included, and the square root of how often each occurs."""
    chars = str(text or b"", "utf-8", "replace").lower()
    found = []
    for start in range(0, len(chars), BLOCK):
        codes = np.frombuffer(chars[start : start + BLOCK + GRAM - 1].encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
        codes = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        grams = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
        found.append(np.unique(grams[codes[1:-1] != 0], return_counts=True))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.float32)
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    total = np.bincount(place, np.concatenate([n for _, n in found]), len(grams))
    return grams, np.sqrt(total).astype(np.float32)


def _gram_vectors(grams: np.ndarray) -> np.ndarray:
    out = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(GRAM):
        codes, at = np.unique(grams >> np.uint64(21 * place) & np.uint64(0x1FFFFF), return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])[at]
    return out.astype(np.float32)


def _bundle(group: list[Counts]) -> np.ndarray:
    """One vector for each text of a group; gram vectors are built a block at a time."""
    out = np.zeros((len(group), DIMENSIONS), np.float32)
    grams = np.unique(np.concatenate([g for g, _ in group]))
    for start in range(0, len(grams), VECTORS):
        block = grams[start : start + VECTORS]
        vectors = _gram_vectors(block)
        for i, (own, counts) in enumerate(group):
            a, b = np.searchsorted(own, block[0]), np.searchsorted(own, block[-1], "right")
            if b > a:
                out[i] += counts[a:b] @ vectors[np.searchsorted(block, own[a:b])]
    return out


def text_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of the texts, in groups; a text without letters has the zero vector."""
    group, runs = [], 0
    for text in texts.cast(pa.large_binary()):
        group.append(gram_counts(text.as_py()))
        runs += len(group[-1][0])
        if runs > GROUP:
            yield _unit(_bundle(group))
            group, runs = [], 0
    if group:
        yield _unit(_bundle(group))


def _unit(vectors: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norm, out=np.zeros_like(vectors), where=norm > 0)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the sum of the vectors of its texts in this partition."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        at = 0
        for vectors in text_vectors(batch["text"]):
            names = batch["lang"].slice(at, len(vectors)).to_pylist()
            at += len(vectors)
            for name, vector in zip(names, vectors, strict=True):
                total[name] = total.get(name, 0) + vector
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(total), pa.array([v.astype(float) for v in total.values()])], ["lang", "sums"])


def learn(known: DataFrame, text: str = "text", lang: str = "lang", sample: int = 4000) -> Profiles:
    """Prototypes from about ``sample`` random texts of each language (all, where it has fewer).

    The driver holds one vector for each language.
    """
    rows = known.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles((), np.zeros((0, DIMENSIONS), np.float32))
    chosen = rows.sampleBy("lang", {name: min(1.0, sample / n) for name, n in sizes.items()}, seed=5)
    sums = (
        chosen.mapInArrow(_sums, "lang string, sums array<double>")
        .select("lang", F.posexplode("sums").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values"))
        .orderBy("lang")
        .collect()
    )
    vectors = np.array([[v["value"] for v in r["values"]] for r in sums], np.float32).reshape(len(sums), DIMENSIONS)
    return Profiles(tuple(r["lang"] for r in sums), _unit(vectors))


def _identifier(profiles: Profiles) -> Callable[[pa.Array], pa.Array]:
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for vectors in text_vectors(texts) if profiles.languages else ():
            cosines = vectors @ profiles.prototypes.T
            best = cosines.argmax(axis=1)
            known = vectors.any(axis=1)
            names += [profiles.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            scores += np.clip(cosines.max(axis=1), 0, 1).astype(float).tolist()
        if not profiles.languages:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    identify.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return identify


def with_language(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``language``, a struct of the predicted ``name`` and its ``score`` from 0 to 1."""
    return docs.withColumn("language", F.arrow_udf(_identifier(profiles), "struct<name: string, score: double>")(F.col(text)))


def identified(least: float = 0.3) -> Column:
    """Whether a text is in one of the learned languages with at least this score."""
    return (F.col("language.name") != UNKNOWN) & (F.col("language.score") >= least)
