"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton over all pieces reads a word once.  At every position its output
links give the pieces that end there, and each extends the best way to reach
the position where it starts.  For a byte-pair model a way counts only if each
piece may follow the one before it, that is, if merging the two again gives the
same two; exactly one way then remains, and it is the model's own encoding.

Texts are cut between characters that no piece holds side by side, such as a
letter and the blank after it.  The distinct words of many texts are encoded
once: those of common characters advance through the automaton together
(``word_arrays``), the others one by one.

Odd input: a null text has null ids.  An empty one has none.  Characters without
a piece become bytes.  The blank symbol itself, where a text holds it, comes
back as a blank.  Repeated rows and ties need no rule: the encoding is unique.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellforge.llm.word_arrays import BLANK, WordArrays, distinct_words

#: Words that a worker encoded one by one, and pairs of pieces, before it starts anew.
REMEMBERED, REMEMBERED_PAIRS = 250_000, 2_000_000
#: Characters of the texts that are encoded together.
TEXT_BLOCK = 2_000_000


class Pieces:
    """A byte-pair model's pieces, ready to encode and decode."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.name = [model.id_to_piece(i) for i in every]
        self.text = [b""] * len(every)
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(BLANK, " ").encode()
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.arrays = WordArrays(self.ids, self.score)
        # characters are numbered, 0 for those without a piece; row and column of ``together`` are two neighbours
        held = sorted({c for piece in self.ids for c in piece})
        self.number = np.zeros(0x110000, np.int32)
        self.number[[ord(c) for c in held]] = np.arange(1, len(held) + 1)
        self.together = np.zeros((len(held) + 1, len(held) + 1), bool)
        two = [self.number[[ord(a), ord(b)]] for a, b in {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}]
        self.together[tuple(np.array(two, np.int64).reshape(-1, 2).T)] = True
        self.words: dict[str, list[int]] = {}
        self.may_follow: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """The characters of a short text after merging the best neighbours until none is left."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.score:
                heapq.heappush(queue, (-self.score[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [part for part in parts if part is not None]

    def _may_follow(self, left: int, right: int) -> bool:
        pair = [self.name[left], self.name[right]]
        return self.merged("".join(pair)) == pair

    def word_ids(self, word: str) -> list[int]:
        """One pass over the word: the piece that ends the best way to each position."""
        if word.startswith(BLANK * 2):  # runs of blanks have equal scores, where order decides
            return [i for piece in self.merged(word) for i in self._ids_of(piece)]
        may_follow, last = self.may_follow, [0] * (len(word) + 1)
        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            if last[end]:
                continue
            if (start := end - length) and (left := last[start]):
                pair = left << 32 | piece
                known = may_follow.get(pair)
                if known is None:
                    known = may_follow[pair] = self._may_follow(left, piece)
                if not known:
                    continue
            last[end] = piece
        out, at = [], len(word)
        while at:
            if piece := last[at]:
                out.append(piece)
                at -= len(self.name[piece])
            else:
                at -= 1
                out += self._ids_of(word[at])[::-1]
        return out[::-1]

    def _ids_of(self, piece: str) -> list[int]:
        """The piece's id, or those of its bytes."""
        known = self.ids.get(piece)
        return [self.bytes[b] for b in piece.encode("utf-8", "replace")] if known is None else [known]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        whole = "".join([BLANK + text.replace(" ", BLANK) for text in texts if text])
        if not whole:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        sizes = np.array([len(text) + 1 if text else 0 for text in texts])
        ends = np.cumsum(sizes)
        chars = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        number = self.number[chars]
        starts = np.append(True, ~self.together[number[:-1], number[1:]])
        starts[(ends - sizes)[sizes > 0]] = True
        first = np.flatnonzero(starts)
        example, word = distinct_words(chars, first)
        begin, size = first[example], np.diff(first, append=len(chars))[example]
        ids, n = self.arrays.encode(chars, begin, size)
        at = np.cumsum(n) - n
        rest = np.flatnonzero(n == 0)
        others = [self._one_by_one(whole[a : a + k]) for a, k in zip(begin[rest].tolist(), size[rest].tolist(), strict=True)]
        n[rest] = [len(own) for own in others]
        at[rest] = len(ids) + np.cumsum(n[rest]) - n[rest]
        ids = np.append(ids, np.fromiter(chain.from_iterable(others), np.int32))
        at, n = at[word], n[word]
        total = np.append(0, np.cumsum(n))
        ids = ids[np.repeat(at - total[:-1], n) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(first, ends)], prepend=0)

    def _one_by_one(self, word: str) -> list[int]:
        if len(self.words) > REMEMBERED:
            self.words = {}
        if len(self.may_follow) > REMEMBERED_PAIRS:
            self.may_follow = {}
        if word not in self.words:
            self.words[word] = self.word_ids(word)
        return self.words[word]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@cache
def _pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def _udf(work: Callable[[Pieces, pa.Array], pa.Array], model_file: str, kind: str):
    def run(values: pa.Array) -> pa.Array:
        return work(_pieces(model_file), values)

    run.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)


def encode(text: Column, model_file: str) -> Column:
    """Piece ids of a text.  Every worker reads the model from ``model_file``."""

    def work(pieces: Pieces, texts: pa.Array) -> pa.Array:
        found, block, size = [], [], 0
        for text in texts.to_pylist():
            block.append(text)
            size += len(text or "")
            if size >= TEXT_BLOCK:
                found.append(pieces.encode_all(block))
                block, size = [], 0
        found.append(pieces.encode_all(block))
        ids, counts = (np.concatenate(column) for column in zip(*found, strict=True))
        ends = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(ends, ids, mask=texts.is_null())

    return _udf(work, model_file, "array<int>")(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text that piece ids stand for."""

    def work(pieces: Pieces, values: pa.Array) -> pa.Array:
        return pa.array([None if v.as_py() is None else pieces.decode(v.values.to_numpy()) for v in values], pa.string())

    return _udf(work, model_file, "string")(ids)
