"""Words, lines and shingles of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are compared by 64-bit hashes that depend only
on their bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text worked on at once; a longer text is worked on alone.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    out = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    out ^= out >> np.uint64(31)
    return out


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[65:91] = _BYTE_VALUES[97:123]
_PLACES = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, "Block"]]:
    """Slices of a text column of about BLOCK_BYTES each, with the row each begins at. Nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield at, Block(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


class Block:
    """Some texts joined in one byte array; ``texts`` holds where each begins, and the end."""

    def __init__(self, data: np.ndarray, texts: np.ndarray):
        self.data, self.texts = data, texts
        self.n = len(texts) - 1
        letter = ~_SPACE[data]
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        inside = texts[(texts > 0) & (texts < len(data))]
        first[inside] = letter[inside]
        last = letter.copy()
        last[:-1] &= ~letter[1:]
        last[inside - 1] = letter[inside - 1]
        self.letter = letter
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Where each text's words begin among all words, and the end.
        self.words = np.searchsorted(self.starts, texts)
        self._sums: dict[bool, np.ndarray] = {}

    def per_text(self, of_bytes: np.ndarray) -> np.ndarray:
        """Sum a value of every byte over each text."""
        return np.diff(np.concatenate(([0], np.cumsum(of_bytes, dtype=np.int64)))[self.texts])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash the bytes of each span; ``lower`` takes A-Z as a-z."""
        up, down = _powers(max(2 * BLOCK_BYTES, 1 << len(self.data).bit_length()))
        if lower not in self._sums:
            sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((_LOWERED if lower else _BYTE_VALUES)[self.data] * up[: len(self.data)], out=sums[1:])
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return self.hashes(self.starts, self.ends, lower)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line that holds a word; lines end at a line feed."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.union1d(self.texts[:-1], breaks + 1)
        starts = starts[starts < len(self.data)]
        ends = np.empty_like(starts)
        ends[:-1], ends[-1:] = starts[1:], len(self.data)
        ends = ends - (self.data[ends - 1] == 0x0A)
        filled = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[filled], ends[filled]
        return starts, ends, np.searchsorted(self.texts, starts, side="right") - 1

    def windows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of SHINGLE_WORDS words within a text."""
        n = np.diff(self.words)
        room = np.repeat(self.words[1:], n) - np.arange(len(hashes)) >= SHINGLE_WORDS
        at = np.flatnonzero(room)
        out = np.zeros(len(at), dtype=np.uint64)
        for place, factor in enumerate(_PLACES):
            out += hashes[at + place] * factor
        return at, mixed(out)

    def shingle_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingles of lower-cased words, sorted, and where each text's set begins.

        A text of fewer words than a shingle has its whole word sequence as
        its one shingle; a text without words has none.
        """
        hashes = self.word_hashes(lower=True)
        n = np.diff(self.words)
        at, values = self.windows(hashes)
        short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
        if len(short):
            whole = n[short].astype(np.uint64) * np.uint64(_BASE)
            for place, factor in enumerate(_PLACES[:-1]):
                there = n[short] > place
                whole[there] += hashes[self.words[short[there]] + place] * factor
            into = np.searchsorted(at, self.words[short])
            at, values = np.insert(at, into, self.words[short]), np.insert(values, into, mixed(whole))
        bounds = np.searchsorted(at, self.words)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            values[a:b].sort()
        fresh = np.ones(len(values), dtype=bool)
        fresh[1:] = values[1:] != values[:-1]
        fresh[bounds[:-1][bounds[:-1] < len(values)]] = True
        return values[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]

    def span_hashes(self, hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each place on; ``hashes`` are all words'."""
        up, down = _powers(max(2 * BLOCK_BYTES, 1 << len(self.data).bit_length()))
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)))
        return mixed((sums[at + size] - sums[at]) * down[at])
