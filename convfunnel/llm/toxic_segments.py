"""Toxic passages as maximum-scoring segments of a text.

Every word scores by its log-odds of being in toxic rather than other texts;
words that don't speak for toxicity cost a little. One linear scan finds all
maximal scoring segments. How surprising a segment is in a text of that length
follows from the extreme-value distribution of such scores in clean text, and
the surprise of a text's significant segments is calibrated to a probability.

A word that the labelled texts don't hold scores as the words that begin with the
same characters, so that inflected and compounded forms share their evidence. In
scripts that don't part words by spaces, every two neighbouring characters count as
a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.calibration import Logistic, fit_logistic
from convfunnel.llm.tables import stored
from convfunnel.llm.words import Block, blocks

#: Characters of a stem, the cost of a neutral word, and the least log-odds that counts.
STEM_CHARACTERS, COST, LEAST_ODDS = 4, 0.05, 1.2
#: Prior occurrences of every word and stem, shared between toxic and other texts as the texts are.
PRIOR = 1.0
#: Standard errors by which log-odds must be above the least, since some of many rare words are in toxic texts by chance.
SURE = 2.0
#: A segment is significant if a clean text of its length has this many as good on average, at most.
SIGNIFICANT = 0.05


#: Characters of scripts that don't part words: Thai to Lao, Burmese, Khmer, kana and Chinese characters.
_UNPARTED = "[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]"
_NEIGHBOURS = re.compile(f"({_UNPARTED})(?=({_UNPARTED}))")
#: Bytes that such characters begin with.
_UNPARTED_BYTES = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


class Lexicon(NamedTuple):
    """Sorted hashes with their log-odds; words with odds of 0 are harmless, whatever their stem."""

    words: np.ndarray
    word_odds: np.ndarray
    stems: np.ndarray
    stem_odds: np.ndarray


class ToxicModel(NamedTuple):
    lexicon: Lexicon
    decay: float
    rate: float
    calibration: Logistic


def _with_words(texts: pa.Array) -> pa.Array:
    """Texts in which every two neighbouring characters of a script without spaces stand as a word."""
    data = texts.buffers()[-1]
    if data is None or not _UNPARTED_BYTES[np.frombuffer(data, dtype=np.uint8)].any():
        return texts
    return pa.array([t and _NEIGHBOURS.sub(r"\1\2 ", t) for t in texts.to_pylist()], pa.large_string())


def _stems(block: Block) -> np.ndarray:
    """Hashes of the first characters of each word."""
    characters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    ends = characters[np.minimum(np.searchsorted(characters, block.starts) + STEM_CHARACTERS, len(characters) - 1)]
    return block.hashes(block.starts, np.minimum(block.ends, ends), lower=True)


def _looked_up(hashes: np.ndarray, keys: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash is among the sorted keys, and its odds, 0 without any."""
    if not len(keys):
        return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes))
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = keys[at] == hashes
    return known, np.where(known, odds[at], 0.0)


def maximal_segments(places: np.ndarray, scores: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), after Ruzzo and Tompa.

    ``places`` are the words with a positive score; all words between them cost ``cost``.
    """
    segments: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, at = 0.0, 0
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total -= cost * (place - at)
        first, low, total, at = place, total, total + score, place + 1
        while segments:
            j = next((j for j in range(len(segments) - 1, -1, -1) if segments[j][2] < low), -1)
            if j < 0 or segments[j][3] >= total:
                break
            first, low = segments[j][0], segments[j][2]
            del segments[j:]
        segments.append((first, at - 1, low, total))
    return [(first, last, high - low) for first, last, low, high in segments]


def _found(block: Block, lexicon: Lexicon) -> Iterator[list[tuple[int, int, float]]]:
    """The maximal segments of each text."""
    known, own = _looked_up(block.word_hashes(lower=True), lexicon.words, lexicon.word_odds)
    odds = np.where(known, own, _looked_up(_stems(block), lexicon.stems, lexicon.stem_odds)[1])
    hits = np.flatnonzero(odds > 0)
    bounds = np.searchsorted(hits, block.words)
    for first, lo, hi in zip(block.words[:-1].tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield maximal_segments(hits[lo:hi] - first, odds[hits[lo:hi]], COST) if hi > lo else []


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each word, and each stem; a stem's rows have no word."""
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for row, block in blocks(_with_words(batch.column(0))):
            all_words, all_stems = block.word_hashes(lower=True), _stems(block)
            for hashes in (all_words, all_stems):
                parts = [np.unique(hashes[a:b]) for a, b in zip(block.words[:-1].tolist(), block.words[1:].tolist(), strict=True)]
                toxic = np.repeat(labels[row : row + block.n] == 1, [len(p) for p in parts])
                keys, which = np.unique(np.concatenate(parts), return_inverse=True)
                counts = [np.bincount(which[side], minlength=len(keys)) for side in (toxic, ~toxic)]
                if hashes is all_words:
                    found, at = np.unique(all_words, return_index=True)
                    columns = [pa.array(found.view(np.int64)), pa.array(all_stems[at].view(np.int64))]
                else:
                    columns = [pa.nulls(len(keys), pa.int64()), pa.array(keys.view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(pa.array(c, pa.int64()) for c in counts)], names=["word", "stem", "toxic", "other"]
                )


def _sorted_odds(rows: list, key: str) -> tuple[np.ndarray, np.ndarray]:
    keys = np.array([r[key] for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([r.odds for r in rows], dtype=float)[order]


def _best_segments(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, block in blocks(_with_words(batch.column(0))):
            n = np.diff(block.words).tolist()
            rows += [(size, [s for *_, s in found]) for size, found in zip(n, _found(block, lexicon), strict=True)]
        sizes, scores = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(sizes, pa.int64()), pa.array(scores, pa.list_(pa.float64()))], names=["label", "n", "scores"]
        )


def _measures(n: int, scores: list[float], decay: float, rate: float) -> tuple[float, float]:
    """Surprise of the best segment and of all significant ones, on a log scale."""
    surprise = decay * np.array(scores or [0.0]) - np.log(rate * max(n, 1))
    return float(np.log1p(max(0.0, surprise.max()))), float(np.log1p(surprise[surprise >= -np.log(SIGNIFICANT)].sum()))


def _decay(odds: np.ndarray, share: np.ndarray) -> float:
    """The extreme-value decay: where the mean of exp(decay * score) over the words of clean text is 1."""
    low, high = 1e-6, 50.0
    rest = max(0.0, 1 - share.sum())
    for _ in range(80):
        middle = (low + high) / 2
        mean = (share * np.exp(np.minimum(middle * odds, 600))).sum() + rest * np.exp(-middle * COST)
        low, high = (low, middle) if mean > 1 else (middle, high)
    return low


def fit_toxic_model(labelled: DataFrame) -> ToxicModel:
    """Fit on a bounded table of text and label (1 is toxic). Only the odds of words and stems and a row of scores per text are collected."""
    labelled = stored(labelled, "labelled-texts")
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), sum(n for label, n in totals.items() if label != 1)
    counts = labelled.mapInArrow(_word_counts, "word long, stem long, toxic long, other long").groupBy("word", "stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    prior_texts = PRIOR * (toxic + other) / (F.col("toxic") + F.col("other"))
    rate_toxic = (F.col("toxic") + PRIOR) / (toxic + prior_texts)
    rate_other = (F.col("other") + PRIOR) / (other + prior_texts)
    odds = F.log(rate_toxic / rate_other)
    counts = stored(counts.select("word", "stem", odds.alias("odds"), "toxic", "other", rate_other.alias("rate")), "word-odds")
    error = F.sqrt(1 / (F.col("toxic") + PRIOR) + 1 / (F.col("other") + PRIOR))
    telling = counts.filter(F.col("odds") > LEAST_ODDS + SURE * error)
    toxic_words, toxic_stems = telling.filter("word is not null"), telling.filter("word is null")
    toxic_stems = stored(toxic_stems.select("stem", "odds"), "toxic-stems")
    # words that other texts hold too are harmless even if their stem is toxic
    harmless = counts.filter("word is not null and other > 0").filter(F.col("odds") <= LEAST_ODDS)
    harmless = harmless.join(toxic_stems.select("stem"), "stem", "left_semi").select("word", F.lit(0.0).alias("odds"))
    best = toxic_words.collect()
    lexicon = Lexicon(*_sorted_odds([*best, *harmless.collect()], "word"), *_sorted_odds(toxic_stems.collect(), "stem"))

    found = labelled.mapInArrow(partial(_best_segments, lexicon=lexicon), "label int, n long, scores array<double>").collect()
    clean = [(r.n, max(r.scores, default=0.0)) for r in found if r.label != 1]
    words = sum(n for n, _ in clean) / max(1, len(clean))
    decay = _decay(np.array([r.odds for r in best]), np.array([r.rate for r in best]) / max(words, 1.0))
    # the likeliest rate, given the decay, of texts whose best segments are these
    rate = len(clean) / max(sum(max(n, 1) * np.exp(-decay * s) for n, s in clean), 1e-300) if clean else 1.0
    measures = np.array([_measures(r.n, r.scores, decay, rate) for r in found]).reshape(-1, 2)
    labels = np.array([r.label == 1 for r in found], dtype=float)
    return ToxicModel(lexicon, decay, rate, fit_logistic(measures, labels))


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicModel) -> Iterator[pa.RecordBatch]:
    segment = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
    for batch in batches:
        measures, passages = [], []
        for _, block in blocks(_with_words(batch.column(1))):
            for n, found in zip(np.diff(block.words).tolist(), _found(block, model.lexicon), strict=True):
                measures.append(_measures(n, [s for *_, s in found], model.decay, model.rate))
                least = (np.log(model.rate * max(n, 1)) - np.log(SIGNIFICANT)) / model.decay
                passages.append([{"first_word": a, "last_word": b, "score": s} for a, b, s in found if s >= least])
        score = model.calibration.score(np.array(measures).reshape(-1, 2))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(score, pa.float64()), pa.array(passages, segment)], names=["doc_id", "score", "passages"]
        )


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The probability that each text is toxic, and its significant passages, learnt from ``labelled`` (text, label).

    Takes doc_id and text and returns doc_id, score and passages (first and last
    word from 0, and score), one row per input row. Null and empty texts have no
    passages. Without labelled rows every score is one half. An empty table
    gives an empty result.
    """
    model = fit_toxic_model(labelled)
    schema = "doc_id long, score double, passages array<struct<first_word long, last_word long, score double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_scored, model=model), schema)
