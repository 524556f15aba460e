"""Stretches in which a text repeats itself over and over, found by seeds and extension.

A run is a longest stretch of words that equals itself moved by some number of words,
its period, and that holds at least four periods. So a run of period q overlaps its
moved copy by three periods or more, and whatever stands that long anywhere in the
overlap occurs again q words later. For periods between a power of two and the next,
spans of three times that power are the seeds: they are longer than the period, so the
next place in the same text where a span in a run stands again is exactly one period
on. Only such neighbouring places are compared, which keeps their number within that
of the words, however often a span repeats. Each pair is extended both ways to the
run's ends, unless an earlier pair with the same distance has covered it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.words import Block, blocks

#: Fewest periods in a run, and fewest words.
LEAST_PERIODS, LEAST_WORDS = 4, 6


def _seeds(block: Block, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which spans stand again, by falling numbers of candidates."""
    n = np.diff(block.words)
    texts = np.repeat(np.arange(block.n, dtype=np.uint64), n)
    room = np.repeat(block.words[1:], n) - np.arange(len(hashes))
    at, least = np.arange(len(hashes)), 1
    while True:
        size = max(LEAST_WORDS - 1, (LEAST_PERIODS - 1) * least)
        at = at[room[at] >= size]
        if len(at) < 2:
            return
        spans = block.span_hashes(hashes, at, size) ^ (texts[at] * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(spans, kind="stable")
        again = np.flatnonzero(spans[order[1:]] == spans[order[:-1]])
        first, second = at[order[again]], at[order[again + 1]]
        lag = second - first
        fits = (lag >= least) & (lag < 2 * least)
        yield first[fits], lag[fits]
        # a longer span can only stand again where the shorter one does
        at = np.union1d(first, second)
        least *= 2


def _agreeing(hashes: np.ndarray, at: int, lag: int, end: int, step: int) -> int:
    """How far from ``at`` on, or back with a step of -1, words equal those ``lag`` later; never past ``end``."""
    size = 64
    while at != end:
        stop = min(at + size, end) if step > 0 else max(at - size, end)
        low, high = min(at, stop), max(at, stop)
        unlike = np.flatnonzero(hashes[low:high] != hashes[low + lag : high + lag])
        if len(unlike):
            return low + int(unlike[0]) if step > 0 else low + int(unlike[-1]) + 1
        at, size = stop, 2 * size
    return at


def find_runs(block: Block) -> list[list[tuple[int, int, int]]]:
    """The runs (first word, words, period) of each text, by first word, then period."""
    hashes = block.word_hashes()
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(block.n)]
    for first, lag in _seeds(block, hashes):
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        # neighbouring places with one distance belong to one run
        fresh = np.ones(len(first), dtype=bool)
        fresh[1:] = (lag[1:] != lag[:-1]) | (first[1:] != first[:-1] + 1)
        covered: dict[int, int] = {}
        for place, period in zip(first[fresh].tolist(), lag[fresh].tolist(), strict=True):
            if place < covered.get(period, 0):
                continue
            text = int(np.searchsorted(block.words, place, side="right")) - 1
            low, high = int(block.words[text]), int(block.words[text + 1])
            start = _agreeing(hashes, place, period, low, -1)
            covered[period] = _agreeing(hashes, place, period, high - period, 1)
            length = covered[period] + period - start
            if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found[text].append((start - low, length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    words = text.split()
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for row, block in blocks(batch.column(1)):
            runs = find_runs(block)
            bounds = block.texts.tolist()
            texts = [_collapsed(block.data[a:b].tobytes(), r) for a, b, r in zip(bounds[:-1], bounds[1:], runs, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, block.n),
                    pa.array(np.diff(block.words), pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in runs], pa.list_(run)),
                    pa.array(texts, pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "text"],
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every text without the repeats of its runs: a run keeps its first period.

    Takes doc_id and text; other columns don't matter. Returns one row per input row: doc_id, n_words, runs (start,
    length and period in words, from 0) and text, whose words are parted by single
    spaces. Words are runs of characters other than ASCII white space, compared
    exactly. Null and empty texts have no words and no runs. An empty table gives
    an empty result.
    """
    schema = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_without_runs, schema)
