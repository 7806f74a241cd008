"""Word shingles of whole texts as 64-bit hashes, computed over Arrow buffers.

Words are runs of bytes other than ASCII white space; A-Z counts as a-z.  A
text's set holds its distinct runs of ``width`` words; a text with fewer words
has one shingle, the whole sequence; a null text or one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
#: Bytes of text hashed at a time; one longer text is still taken whole.
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_PLACE = _rng.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of runs of whole texts, about ``BLOCK_BYTES`` each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more entry than texts)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    weight = _PLACE[place & 63]
    if (far := np.flatnonzero(place > 63)).size:  # long words: the block of 64 bytes counts too
        weight[far] = mixed(weight[far] + (place[far] >> 6).astype(np.uint64)) | np.uint64(1)
    sums = np.add.reduceat(_BYTE[data[starts[0] :]] * weight, starts - starts[0])
    return mixed(sums), np.searchsorted(starts, offsets)


def shingle_runs(texts: pa.Array, width: int = WIDTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text in turn, its bytes, its word hashes and the hash of every run of ``width`` words."""
    for data, offsets in _blocks(texts):
        words, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for j in range(width if len(runs) else 0):
            runs += words[j : j + len(runs)] * _PLACE[j]
        runs = mixed(runs)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            yield data[offsets[i] : offsets[i + 1]], words[a:b], runs[a : max(a, b - width + 1)]


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each text in turn, its sorted distinct shingle hashes."""
    for _, words, runs in shingle_runs(texts, width):
        if len(runs) or not len(words):
            yield np.unique(runs)
        else:
            yield mixed(np.array([(words * _PLACE[: len(words)]).sum() + np.uint64(len(words))], np.uint64))
