"""Encode many words at once with a byte-pair model, character by character in step.

The automaton over the model's pieces is a table from state and character to
state.  All words advance through it together, the longest first, so that every
step is a few array operations over the words that still have characters left.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

#: Characters in the table, those that most pieces hold, and the longest word that is read in step.
LETTERS, LONGEST = 255, 64
#: Words read together.
WORDS = 1 << 16
#: Slots for pairs of pieces whose answer is kept, as a power of two.
SLOTS = 21
BLANK = "▁"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def distinct_words(chars: np.ndarray, first: np.ndarray, base: int = int(_SPREAD)) -> tuple[np.ndarray, np.ndarray]:
    """For words that start at ``first``: one example of each distinct word, and which of the examples each word equals.

    Words are told apart by hashes to powers of ``base``, then compared with their example.
    """
    size = np.diff(first, append=len(chars))
    place = np.arange(len(chars)) - np.repeat(first, size)
    powers = np.cumprod(np.full(size.max(), base, np.uint64))
    hashes = np.add.reduceat((chars + np.uint64(1)) * powers[place], first)
    _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    like = np.minimum(np.repeat(first[example[word]], size) + place, len(chars) - 1)
    differs = np.logical_or.reduceat(chars != chars[like], first) | (size != size[example[word]])
    alone = np.flatnonzero(differs)
    word[alone] = len(example) + np.arange(len(alone))
    return np.append(example, alone), word


class WordArrays:
    """A byte-pair model's pieces with their ids and scores, ready to encode words of common characters."""

    def __init__(self, ids: dict[str, int], score: dict[str, float]):
        counted = Counter(c for piece in ids for c in set(piece) if c in ids)
        letters = [c for c, _ in counted.most_common(LETTERS)]
        self.code = np.zeros(0x110000, np.uint8)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        ids = {piece: i for piece, i in ids.items() if set(piece).issubset(letters)}
        self.size = 1 + max(ids.values(), default=0)
        self.length = np.ones(self.size, np.int64)
        self.length[list(ids.values())] = [len(piece) for piece in ids]
        self.kept = np.zeros(1 << SLOTS, np.int64)
        self._read_automaton(ids)
        self._read_merges(ids, score)

    def _read_automaton(self, ids: dict[str, int]) -> None:
        """The next state for each state and character, the longest piece that ends in a state, and the next shorter one."""
        prefixes = ["", *sorted({piece[:k] for piece in ids for k in range(1, len(piece) + 1)}, key=len)]
        number = {prefix: i for i, prefix in enumerate(prefixes)}
        parent = np.array([number[prefix[:-1]] for prefix in prefixes])
        letter = np.array([self.code[ord(prefix[-1])] if prefix else 0 for prefix in prefixes])
        depth = np.array([len(prefix) for prefix in prefixes])
        self.longest = np.array([ids.get(prefix, 0) for prefix in prefixes])
        self.shorter = np.zeros(self.size, np.int64)
        step = np.zeros((len(prefixes), LETTERS + 1), np.int32)
        # the longest other prefix that a state ends with
        back = np.zeros(len(prefixes), np.int64)
        for d in range(depth[-1] + 1):
            level, below = np.flatnonzero(depth == d), np.flatnonzero(depth == d + 1)
            if d:
                step[level] = step[back[level]]
                piece, inner = self.longest[level], self.longest[back[level]]
                self.shorter[piece[piece > 0]] = inner[piece > 0]
                self.longest[level] = np.where(piece > 0, piece, inner)
                back[below] = step[back[parent[below]], letter[below]]
            step[parent[below], letter[below]] = below
        self.step = step.ravel()

    def _read_merges(self, ids: dict[str, int], score: dict[str, float]) -> None:
        """When two pieces merge, and from which two each piece is made."""
        merged = sorted((piece for piece in ids if len(piece) > 1), key=lambda piece: -score[piece])
        self.turn = np.full(self.size, -1)
        self.turn[[ids[piece] for piece in merged]] = np.arange(len(merged))
        cuts = [(ids[p[:k]], ids[p[k:]], ids[p]) for p in merged for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        left, right, both = np.array(cuts, np.int64).reshape(-1, 3).T
        pairs = left * self.size + right
        order = np.argsort(pairs)
        self.pairs, self.pair_turn = np.append(pairs[order], -1), np.append(self.turn[both[order]], -1)
        self.head, self.tail = np.zeros((2, self.size), np.int64)
        for n in range(2, self.length.max() + 1):
            at = np.flatnonzero(self.length[both] == n)
            at = at[self._stay_apart(left[at], right[at], self.turn[both[at]])]
            self.head[both[at]], self.tail[both[at]] = left[at], right[at]
        if (np.maximum(self.turn[self.head], self.turn[self.tail]) > self.turn)[self.head > 0].any():
            self.code[:] = 0  # a piece that merges before its parts: no word can be read in step

    def _stay_apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether pieces side by side stay as they are, looking only at merges whose turn comes ``before`` the given one.

        Undoes the merges of both pieces, the last one first.  In between no two
        neighbours may have had an earlier turn to merge.
        """
        apart, row = np.ones(len(left), bool), np.arange(len(left))
        while len(row):
            pair = left * self.size + right
            at = np.searchsorted(self.pairs[:-1], pair)
            a, b = self.turn[left], self.turn[right]
            undone = np.where(a > b, left, right)
            whole = np.maximum(a, b) < 0
            apart[row[((self.pairs[at] == pair) & (self.pair_turn[at] < before)) | (~whole & (self.head[undone] == 0))]] = False
            go = apart[row] & ~whole
            # of equal turns the left one comes first
            before = np.where(a > b, a, b + 1)[go]
            left, right = np.where(a > b, self.tail[left], left)[go], np.where(a > b, right, self.head[right])[go]
            row = row[go]
        return apart

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for all merges, with recent answers kept; anything may follow no piece (0)."""
        pair = left * self.size + right
        slot = (pair.astype(np.uint64) * _SPREAD) >> np.uint64(64 - SLOTS)
        held = self.kept[slot]
        new = np.flatnonzero((held >> 1 != pair) & (left > 0))
        if len(new):
            asked, at = np.unique(pair[new], return_inverse=True)
            apart = self._stay_apart(asked // self.size, asked % self.size, np.full(len(asked), self.size))
            held[new] = (asked << 1 | apart)[at]
            self.kept[slot[new]] = held[new]
        return (held & 1 > 0) | (left == 0)

    def encode(self, chars: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words of ``chars`` that start at ``first``, in a row, and how many each word has: 0 if it can't be read in step."""
        codes, counts, ids = self.code[chars], np.zeros(len(first), np.int64), [np.empty(0, np.int32)]
        # runs of blanks have equal scores, where order decides
        codes[1:][(chars[1:] == ord(BLANK)) & (chars[:-1] == ord(BLANK))] = 0
        unread = np.append(0, np.cumsum(codes == 0))
        able = np.flatnonzero((unread[first + size] == unread[first]) & (size <= LONGEST))
        for i in range(0, len(able), WORDS):
            some = able[i : i + WORDS]
            own, counts[some] = self._encode(codes, first[some], size[some])
            ids.append(own)
        return np.concatenate(ids), counts

    def _encode(self, codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        # the piece that ends the one right way to each position
        last = np.zeros((size[0] + 1, len(order)), np.int32)
        state = np.zeros(len(order), np.int64)
        for end in range(1, size[0] + 1):
            n = np.searchsorted(-size, -end, "right")
            state = self.step[state[:n] * (LETTERS + 1) + codes[first[:n] + end - 1]]
            row, piece = np.arange(n), self.longest[state]
            while len(row):
                fits = self._may_follow(last[end - self.length[piece], row].astype(np.int64), piece)
                last[end, row[fits]] = piece[fits]
                row, piece = row[~fits], self.shorter[piece[~fits]]
                row, piece = row[piece > 0], piece[piece > 0]
        ways, row, end = [], np.arange(len(order)), size
        while len(row):
            piece = last[end, row]
            ways.append((order[row], piece))
            end = end - self.length[piece]
            row, end = row[end > 0], end[end > 0]
        counts = np.bincount(np.concatenate([word for word, _ in ways]))
        ends = np.cumsum(counts)
        ids = np.empty(ends[-1], np.int32)
        for k, (word, piece) in enumerate(ways, 1):
            ids[ends[word] - k] = piece
        return ids, counts
