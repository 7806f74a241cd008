"""Cost-balanced packing of documents into training sequences.

A document's attention cost has a linear and a quadratic part.  Documents are
taken in descending order, and each goes to the cheapest sequence that still
has room for it, so sequences end up with similar cost.  Documents longer than
a sequence first fill whole ones; what then fits nowhere is cut to fill the
remaining gaps, which leaves less than one sequence of padding in a window.

Each task packs its own documents in windows of bounded size, so tokens are
never shuffled.

A piece carries its token ids as little-endian unsigned 32-bit numbers, so
``numpy.frombuffer(ids, "<u4")`` reads them; the pieces of a sequence in order
of ``offset`` are its tokens.

Odd input: a null text counts as an empty one and is packed as its end token.
Repeated rows and null ids are packed like any other.  An empty table gives an
empty one.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 1024
END = 0
#: Tokens packed together.
WINDOW = 1 << 21
#: How the tokenizer splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are one token wherever they stand; their ids follow the ranks.
SPECIAL = ("<|endoftext|>",)
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def load_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose merge ranks the file lists, one base64 token and its rank a line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={text: len(ranks) + i for i, text in enumerate(SPECIAL)})


def pack(lengths: np.ndarray, capacity: int = CAPACITY, linear: float = 1.0, quadratic: float = 1 / CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these lengths."""
    out, filled = [], 0
    rest = np.array(lengths) % capacity
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc] - rest[doc]), capacity):
            out.append((int(doc), start, capacity, filled, 0))
            filled += 1
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))

    def place(doc: int, start: int, length: int, at: int) -> None:
        out.append((doc, start, length, filled + at, int(capacity - room[at])))
        room[at] -= length
        cost[at] += linear * length + quadratic * length**2

    homeless = []
    for doc in np.argsort(-rest, kind="stable"):
        if not (length := int(rest[doc])):
            break
        at = int(np.where(room >= length, cost, np.inf).argmin())
        if room[at] >= length:
            place(int(doc), int(lengths[doc] - length), length, at)
        else:
            homeless.append(int(doc))
    gaps = iter(np.flatnonzero(room)[np.argsort(-room[room > 0], kind="stable")])
    at = next(gaps, None)
    for doc in homeless:
        start = int(lengths[doc] - rest[doc])
        while start < lengths[doc]:
            while not room[at]:
                at = next(gaps)
            length = int(min(room[at], lengths[doc] - start))
            place(doc, start, length, int(at))
            start += length
    return out


def _packer(ranks_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks_file)
        first = TaskContext.get().partitionId() << 40
        names, ids, size, kind = [], [], 0, None

        def window() -> pa.RecordBatch:
            nonlocal first
            pieces = pack(np.array([len(x) for x in ids]))
            doc, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            own = [ids[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)]
            total = np.array([len(x) for x in ids], np.int64)[doc]
            out = [pa.array(names, kind).take(pa.array(doc)), *map(pa.array, (start, length, total, sequence + first, offset)), pa.array(own, pa.binary())]
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(out, ["doc", *(c.split()[0] for c in PIECES.split(", "))])

        for batch in batches:
            kind = batch["doc"].type
            for name, text in zip(batch["doc"], batch["text"], strict=True):
                own = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all")
                names.append(name)
                ids.append(np.append(own, END).astype("<u4"))
                size += len(ids[-1])
                if size >= WINDOW:
                    yield window()
                    names, ids, size = [], [], 0
        if ids:
            yield window()

    return packed


def pack_documents(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece: which tokens of which document lie where in which sequence."""
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(_packer(ranks_file), f"doc {kind}, {PIECES}").withColumnRenamed("doc", doc_id)
