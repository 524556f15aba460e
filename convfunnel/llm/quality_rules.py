"""Quality rules whose cutoffs follow each language and source.

Every text gets counts of its words, symbols, repeated lines and repeated
phrases. Two base rules hold everywhere: enough words, and few of them in
repeated phrases. For the other measures there is no fixed cutoff: quantile
sketches of each measure are built per language and source and merged into
sketches per language and for all texts. A text is rejected when a measure lies
far outside the middle half of the texts it belongs with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.tables import stored
from convfunnel.llm.words import SHINGLE_WORDS, blocks, mixed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA = ("n_lines", "n_upper", "n_marks")
#: Each measure with the spread that it has at least, so that texts are not
#: rejected for tiny differences where nearly all texts are alike.
MEASURES = {
    "symbols_per_word": 0.05,
    "marks_per_word": 0.15,
    "upper_per_char": 0.05,
    "chars_per_word": 1.0,
    "repeated_lines": 0.1,
}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
#: ASCII punctuation.
_MARK = np.array([chr(i).isprintable() and not chr(i).isalnum() and 32 < i < 127 for i in range(256)])


def text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by its counts."""
    for batch in batches:
        found = []
        for _, block in blocks(batch.column(batch.num_columns - 1)):
            n = np.diff(block.words)
            starts, ends, text = block.lines()
            lines = np.bincount(text, minlength=block.n)
            same = mixed(block.hashes(starts, ends) + mixed(text.astype(np.uint64)))
            distinct = np.bincount(text[np.unique(same, return_index=True)[1]], minlength=block.n)
            at, windows = block.windows(block.word_hashes())
            of = np.searchsorted(block.words, at, side="right") - 1
            keyed = windows ^ mixed(of.astype(np.uint64))
            order = np.argsort(keyed)
            equal = keyed[order][1:] == keyed[order][:-1]
            repeated = np.zeros(len(keyed), dtype=bool)
            repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
            cover = np.zeros(len(block.starts) + 1, dtype=np.int64)
            np.add.at(cover, at[repeated], 1)
            np.add.at(cover, at[repeated] + SHINGLE_WORDS, -1)
            covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
            found.append(
                np.stack(
                    [
                        n,
                        block.per_text(block.letter & ((block.data & 0xC0) != 0x80)),
                        block.per_text(_SYMBOL[block.data]),
                        lines - distinct,
                        np.diff(covered[block.words]),
                        lines,
                        block.per_text(_UPPER[block.data]),
                        block.per_text(_MARK[block.data]),
                    ]
                )
            )
        counts = np.concatenate(found, axis=1) if found else np.zeros((len(COUNTS + EXTRA), 0), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(x, type=pa.int64()) for x in counts)],
            names=[*batch.schema.names[:-1], *COUNTS, *EXTRA],
        )


def _measures() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "upper_per_char": F.col("n_upper") / chars,
        "chars_per_word": F.col("word_chars") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def cutoffs(measured: DataFrame, reach: float, prior: int) -> DataFrame:
    """One row per language and source: the highest value of each measure that is kept.

    The quartiles come from the group's sketch and from that of its language,
    the latter with the weight of ``prior`` texts.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )
    sketches = stored(sketches, "quality-sketches")
    by_lang = sketches.groupBy(F.col("lang").alias("of")).agg(
        *(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES)
    )

    def at(m: str, q: float) -> Column:
        own, whole = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (m, f"all_{m}"))
        return (own * F.col("n") + whole * prior) / (F.col("n") + prior)

    limits = [
        (at(m, 0.75) + reach * F.greatest(at(m, 0.75) - at(m, 0.25), F.lit(least))).alias(f"most_{m}")
        for m, least in MEASURES.items()
    ]
    joined = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of")))
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def quality_verdicts(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    reach: float = 4.0,
    prior: int = 200,
) -> DataFrame:
    """Counts and verdict of every document.

    Takes doc_id, text, lang and source (other columns are ignored) and returns
    doc_id, the counts, base_failed and kept, one row per input row. A null
    text counts as empty, so it fails the base rules. Null languages and
    sources are groups of their own. An empty table gives an empty result.
    ``reach`` is how many times the middle half's spread a measure may lie
    above it.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS + EXTRA)
    rows = docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(text_counts, schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stored(rows, "quality-counts").withColumns(_measures() | {"base_failed": failed})
    limits = stored(cutoffs(measured.filter("n_words > 0"), reach, prior), "quality-cutoffs")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = reduce(lambda a, b: a & b, (F.col(m) <= F.col(f"most_{m}") for m in MEASURES))
    kept = F.coalesce(~F.col("base_failed") & within, F.lit(False))
    return measured.join(limits, same, "left").select("doc_id", *COUNTS, "base_failed", kept.alias("kept"))
