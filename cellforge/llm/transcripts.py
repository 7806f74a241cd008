"""Chat turns from raw transcripts, by a hidden Markov model over lines.

A line's hidden state says who speaks and whether a turn begins there.  What is
seen of a line is its speaker marker, if any, whether it asks something, whether
it is long, and whether it follows an empty line.  The most likely states of a
whole transcript (Viterbi) give its turns, also where markers are missing or
unusual.  Turns are rendered in one canonical form.

Odd input: a null transcript has null turns, and one without text has none.
Lines before the first marker belong to whoever most likely begins.  Repeated
rows get the same turns; of equally likely readings the first role in ``ROLES``
wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = tuple((role, begins) for role in ROLES for begins in (True, False))
#: Speaker names in use for each role, lower case.
NAMES = {
    "system": ("system", "context", "sys"),
    "user": ("user", "human", "q", "question", "customer", "prompt", "instruction", "you"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "model", "response", "agent"),
}
_ROLE = {name: role for role, names in NAMES.items() for name in names}
_MARKER = re.compile(r"\s*(?:<\|?|\[|#{1,4} *|\*\*)?(\w{1,20})(?:\|?>|\]|\*\*:?|:| -(?= )|(?<=###)$)[ \t]*", re.IGNORECASE)
_HEADING = re.compile(r"\s*#{2,4} *(\w{1,20}):?\s*$")
LONG = 120
#: What can be seen of a line, by kind.
SEEN = {"marker": (*ROLES, "other", "none"), "asks": (True, False), "long": (True, False), "spaced": (True, False)}
TURNS = "array<struct<role: string, content: string>>"


def marker(line: str) -> tuple[str, int]:
    """The role that a line's speaker marker names (``other`` for an unknown name), and where the text begins."""
    if found := _HEADING.match(line) or _MARKER.match(line):
        role = _ROLE.get(found[1].lower())
        if role or found[0].rstrip().endswith(":"):
            return role or "other", found.end()
    return "none", 0


def observed(lines: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """For each line, the index of what is seen of it, in the order of ``SEEN``."""
    spaced = False
    for line in lines:
        seen = (marker(line)[0], line.rstrip().endswith("?"), len(line) > LONG, spaced)
        yield tuple(options.index(value) for options, value in zip(SEEN.values(), seen, strict=True))
        spaced = not line.strip()


@dataclass(frozen=True)
class Model:
    """Log probabilities: of the first state, of the next state, and of what is seen in each state."""

    first: np.ndarray
    following: np.ndarray
    seen: tuple[np.ndarray, ...]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely state of every line."""
        score, back = self.first, []
        for i, kinds in enumerate(observed(lines)):
            if i:
                ways = score[:, None] + self.following
                back.append(ways.argmax(axis=0))
                score = ways.max(axis=0)
            score = score + sum(table[:, kind] for table, kind in zip(self.seen, kinds, strict=True))
        path = [int(score.argmax())] if lines else []
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, content) of every turn; a turn also begins where the role changes."""
        lines = text.split("\n") if text.strip() else []
        out: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            role, begins = STATES[state]
            if begins or not out or out[-1][0] != role:
                out.append((role, []))
                line = line[marker(line)[1] :]
            out[-1][1].append(line)
        return [(role, "\n".join(content).strip()) for role, content in out]


def _counts(texts: pa.Array, roles: pa.Array) -> pa.Array:
    """Codes of the events in labelled transcripts: first state, next states, and what is seen in each."""
    out = []
    for text, own in zip(texts.to_pylist(), roles.to_pylist(), strict=True):
        codes, before = [], -1
        for role, kinds in zip(own, observed(text.split("\n")), strict=True):
            speaker, begins = role.split("+")[0], not role.endswith("+")
            state = STATES.index((speaker, begins))
            codes.append(f"next {before} {state}")
            codes += [f"{name} {state} {kind}" for name, kind in zip(SEEN, kinds, strict=True)]
            before = state
        out.append(codes)
    return pa.array(out, pa.list_(pa.string()))


def learn(labelled: DataFrame, text: str = "text", roles: str = "roles") -> Model:
    """Count events in transcripts whose lines have known roles.

    ``roles`` has an entry for each line: its role, with ``+`` after it where
    the line continues a turn.  The counts are a table of fixed size.
    """
    events = labelled.select(F.explode(F.arrow_udf(_counts, "array<string>")(text, roles)).alias("event"))
    count = {r["event"]: r["count"] for r in events.groupBy("event").count().collect()}

    def table(name: str, rows: range, columns: int) -> np.ndarray:
        n = np.array([[count.get(f"{name} {i} {j}", 0) + 0.1 for j in range(columns)] for i in rows])
        return np.log(n / n.sum(axis=1, keepdims=True))

    states = range(len(STATES))
    return Model(
        table("next", range(-1, 0), len(STATES))[0],
        table("next", states, len(STATES)),
        tuple(table(name, states, len(options)) for name, options in SEEN.items()),
    )


def turns(text: Column, model: Model) -> Column:
    """The turns of a transcript: an array of (role, content)."""

    def parse(texts: pa.Array) -> pa.Array:
        found = [None if t is None else [{"role": r, "content": c} for r, c in model.turns(t)] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())])))

    parse.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(parse, TURNS)(text)


def rendered(turns: Column) -> Column:
    """Turns in canonical form: a line ``<|role|>``, the content, and ``<|end|>``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["content"], F.lit("<|end|>"))), "\n")
