"""Text quality from how well good and bad text help to compress it.

Two Zstandard dictionaries are made of good and of bad labelled text. A text is
compressed with each; the difference of the sizes, relative to the text's own
size, says which kind it resembles, and their mean how repetitive it is. A
logistic model turns both into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.calibration import Logistic, fit_logistic

#: Bytes of a dictionary unless asked otherwise, and of a text compressed at once, so that the dictionary helps in every part of it.
DICTIONARY_BYTES, PART_BYTES = 1 << 19, 2048
LEVEL, FOLDS = 3, 4


class CompressionModel(NamedTuple):
    bad: bytes
    good: bytes
    calibration: Logistic


@lru_cache(maxsize=2 * FOLDS)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)


def _measures(texts: list[bytes], bad: bytes, good: bytes) -> np.ndarray:
    with_bad, with_good = _compressor(bad), _compressor(good)
    out = np.zeros((len(texts), 4))
    for row, text in zip(out, texts, strict=True):
        b = g = 0
        for at in range(0, len(text), PART_BYTES):
            part = text[at : at + PART_BYTES]
            b += len(with_bad.compress(part))
            g += len(with_good.compress(part))
        size = len(text) + 20
        difference, mean = (b - g) / size, (b + g) / 2 / size
        row[:] = difference, mean, mean * mean, difference * mean
    return out


def _dictionaries(texts: list[bytes], labels: np.ndarray, most: int = DICTIONARY_BYTES) -> tuple[bytes, bytes]:
    """Dictionaries of equal size from bad and good texts, with a stretch from the middle of every text.

    All texts give equally much, as far as they are long enough, so no part of
    the labelled texts is missing.
    """
    kinds = [[t for t, y in zip(texts, labels, strict=True) if y == kind and t] for kind in (0, 1)]
    size = min(most, *(sum(map(len, k)) for k in kinds))
    out = []
    for kind in kinds:
        lengths = np.sort([len(t) for t in kind])
        # what the texts give if each gives at most as much as this one has
        given = np.cumsum(lengths) + lengths * np.arange(len(kind) - 1, -1, -1)
        whole = int(np.searchsorted(given, size, side="right"))
        each = max(1, (size - int(lengths[:whole].sum())) // (len(kind) - whole)) if whole < len(kind) else size
        out.append(b"".join(t[max(0, (len(t) - each) // 2) :][:each] for t in kind).ljust(8))
    return out[0], out[1]


def fit_compression_model(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> CompressionModel:
    """Fit on a bounded table of text and label (1 is good); it is collected.

    The calibration sees each text as compressed with dictionaries made without it.
    """
    rows = labelled.collect()
    texts, labels = [(r.text or "").encode() for r in rows], np.array([r.label for r in rows], dtype=int)
    # by a hash, since what stands late in a dictionary is found more often than what stands early
    order = sorted(range(len(rows)), key=lambda i: (blake2b(texts[i]).digest(), labels[i]))
    texts, labels = [texts[i] for i in order], labels[order]
    fold, measures = np.arange(len(texts)) % FOLDS, np.zeros((len(texts), 4))
    for k in range(FOLDS):
        rest = [t for t, f in zip(texts, fold, strict=True) if f != k]
        measures[fold == k] = _measures([t for t, f in zip(texts, fold, strict=True) if f == k], *_dictionaries(rest, labels[fold != k], dictionary_bytes))
    return CompressionModel(*_dictionaries(texts, labels, dictionary_bytes), fit_logistic(measures, labels))


def _scores(batches: Iterator[pa.RecordBatch], model: CompressionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t.as_py() or "").encode() for t in batch.column(1)]
        score = model.calibration.score(_measures(texts, model.bad, model.good))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], names=["doc_id", "score"])


def compression_scores(docs: DataFrame, labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> DataFrame:
    """The probability that each text is good, learnt from ``labelled`` (text, label).

    Takes doc_id and text and returns doc_id and score, one row per input row.
    ``dictionary_bytes`` bounds each of the two dictionaries: where the labelled texts
    hold more, long ones give a stretch from their middle. The texts to score are
    always compressed whole.
    Null texts count as empty. Without labelled rows every score is one half.
    An empty table gives an empty result.
    """
    model = fit_compression_model(labelled, dictionary_bytes)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(partial(_scores, model=model), "doc_id long, score double")
