"""Phrases whose words stand together far more often than apart, mined by sampling.

A phrase can only be frequent if the phrases without its first and without its last
word are. A sample proposes which phrases are frequent. The first pass over the whole
corpus counts, exactly, all phrases whose two parts were proposed: those that are
frequent too, and the border of those that turn out not to be. Where a phrase is
frequent though the sample didn't propose it, longer phrases may have gone uncounted,
so further passes count what it adds, until a pass finds no such phrase.

Proposals are kept as one bit each in a table of fixed size. Two phrases that share a
bit only cause a few more to be counted; the result doesn't depend on it, nor on the
sample.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convfunnel.llm.tables import stored
from convfunnel.llm.words import Block, blocks

#: Share of the documents in the sample, and the least count there for a proposal.
SAMPLE, LEAST_SAMPLED = 0.125, 2
#: The table of proposals has two to this power of bits (16 MB).
TABLE_BITS = 27
#: Phrases whose counts a task adds up before it hands them on.
HELD = 600_000
#: Texts copied at once, and counts handed on at once.
ROWS, SENT = 500, 100_000
#: Parts in which a language's phrases are ranked before the best of all parts are.
PARTS = 64

_TURNS = (0, 21, 42)
_COUNTS = "lang long, a long, b long, c long, n long"

#: A-Z in lower case, what ends a piece as a line feed, and tabs as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\v\f\r")] = 0x0A
_PLAIN[0x09] = 0x20


def _plain_texts(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    data = _PLAIN[np.frombuffer(data or b"", dtype=np.uint8)]
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)


def _plain_blocks(texts: pa.Array) -> Iterator[tuple[int, Block]]:
    """Blocks of plain texts with the row each begins at; only ROWS texts are copied at a time."""
    for at in range(0, len(texts), ROWS):
        for row, block in blocks(_plain_texts(texts.slice(at, ROWS))):
            yield at + row, block


def _language_keys(langs: pa.Array) -> np.ndarray:
    coded = langs.fill_null("und").dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(keys, dtype=np.uint64)[coded.indices.to_numpy()] if keys else np.zeros(0, dtype=np.uint64)


def _turned(words: np.ndarray, place: int) -> np.ndarray:
    by = _TURNS[place]
    return (words << np.uint64(by)) | (words >> np.uint64(64 - by)) if by else words


def _phrase_key() -> Column:
    """The key that tasks give a counted phrase."""
    key = F.col("lang").bitwiseXOR(F.col("a"))
    for name, by in zip("bc", _TURNS[1:], strict=True):
        key = key.bitwiseXOR(F.shiftleft(name, by).bitwiseOR(F.shiftrightunsigned(name, 64 - by)))
    return key


def _proposed(phrases: DataFrame) -> np.ndarray:
    """The table of proposals with the bits of these phrases; its size doesn't depend on theirs."""
    place = F.shiftrightunsigned(_phrase_key(), 64 - TABLE_BITS) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(1 << TABLE_BITS - 3, dtype=np.uint8)
    for row in parts.toLocalIterator():
        table[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return table


def _among(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrases(block: Block, langs: np.ndarray, longest: int, tables: tuple[np.ndarray, ...]) -> Iterator[list[np.ndarray]]:
    """Language, three words (0 for none) and key of all phrases to count, by length.

    The first table holds the proposals, a second one those of the passes before, whose
    phrases aren't counted again. Without any table all phrases count.
    """
    words = block.word_hashes()
    texts = np.repeat(np.arange(block.n), np.diff(block.words))
    lang = langs[texts]
    pieces = np.cumsum(block.data == 0x0A)[block.starts]
    first, keys = np.arange(len(words)), lang ^ words
    none = np.zeros_like(words)
    if len(tables) < 2:
        yield [lang, none, none, none, lang]  # the phrase without words counts a language's words
        yield [lang, words, none, none, keys]
    together = (pieces[1:] == pieces[:-1]) & (texts[1:] == texts[:-1])
    for size in range(2, longest + 1):
        pair = np.flatnonzero(together)
        counts = np.ones(len(pair), dtype=bool)
        for table, wanted in zip(tables, (True, False), strict=False):
            there = _among(keys, table)
            counts &= (there[pair] & there[pair + 1]) == wanted
        first = first[pair]
        keys = keys[pair] ^ _turned(words[first + size - 1], size - 1)
        some = first[counts]
        yield [lang[some], *(words[some + i] if i < size else none[: len(some)] for i in range(3)), keys[counts]]
        together = first[1:] == first[:-1] + 1


def _counted(batches: Iterator[pa.RecordBatch], longest: int, tables: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    held: list[list[np.ndarray]] = []

    def summed() -> Iterator[pa.RecordBatch]:
        _, at, n = np.unique(np.concatenate([h[-1] for h in held]), return_index=True, return_counts=True)
        columns = (np.concatenate([h[i] for h in held])[at].view(np.int64) for i in range(4))
        sums = pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(n, pa.int64())], names=["lang", "a", "b", "c", "n"])
        yield from (sums.slice(i, SENT) for i in range(0, len(n), SENT))

    for batch in batches:
        langs = _language_keys(batch.column(0))
        for row, block in _plain_blocks(batch.column(1)):
            held += _phrases(block, langs[row : row + block.n], longest, tables)
            if sum(len(h[0]) for h in held) >= HELD:
                yield from summed()
                held = []
    if held:
        yield from summed()


def _frequent(docs: DataFrame, least: int, longest: int, tables: tuple[np.ndarray, ...] = ()) -> DataFrame:
    counts = docs.mapInArrow(partial(_counted, longest=longest, tables=tables), _COUNTS)
    # the tasks have added up what they can, so another sum before the shuffle would only need memory
    counts = counts.repartition("lang", "a", "b", "c")
    frequent = counts.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return stored(frequent, "phrase-counts")


def frequent_phrases(docs: DataFrame, least: int, longest: int = 3) -> DataFrame:
    """How often every phrase of up to ``longest`` (3 at most) words stands in lang and text, if ``least`` times or more.

    Returns hashes: lang, the words a, b and c (0 for none), and n.
    """
    sampled = _frequent(docs.sample(SAMPLE, seed=1), LEAST_SAMPLED, longest - 1)
    tables: tuple[np.ndarray, ...] = (_proposed(sampled),)
    found = None
    while True:
        counted = _frequent(docs, least, longest, tables)
        found = counted if found is None else found.unionByName(counted)
        proposed = tables[0] | _proposed(counted)
        if np.array_equal(proposed, tables[0]):
            return found
        tables = (proposed, tables[0])


def _spelled(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words whose bits are in the table, once per batch, with their languages."""
    for batch in batches:
        langs = _language_keys(batch.column(0))
        names = batch.column(0).fill_null("und")
        for row, block in _plain_blocks(batch.column(1)):
            words = block.word_hashes()
            texts = np.repeat(np.arange(row, row + block.n), np.diff(block.words))
            keys = langs[texts] ^ words
            _, at = np.unique(np.where(_among(keys, table), keys, 0), return_index=True)
            at = at[_among(keys[at], table)]
            spelled = [block.data[a:b].tobytes().decode() for a, b in zip(block.starts[at].tolist(), block.ends[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[texts[at]].view(np.int64)), pa.array(words[at].view(np.int64)), names.take(pa.array(texts[at])), pa.array(spelled, pa.string())],
                names=["lang", "word", "language", "spelled"],
            )


def _scored(phrases: DataFrame, inside: int) -> DataFrame:
    """Phrases of two or three words with the counts l and r of their parts at the cut that scores lowest."""
    words, pairs, triples = (phrases.filter(w) for w in ("a != 0 and b = 0", "b != 0 and c = 0", "c != 0"))

    def part(of: DataFrame, name: str, *places: str) -> DataFrame:
        return of.select("lang", *(F.col(o).alias(p) for o, p in zip("abc", places, strict=False)), F.col("n").alias(name))

    def score(left: str, right: str) -> Column:
        n, l, r = (f"cast({c} as decimal(14, 0))" for c in ("n", left, right))  # up to 10**14 words
        return F.expr(f"{n} * {n} * 1000000BD div ({l} * {r})")

    longer = triples.select("lang", "n", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("in"))
    longer = longer.groupBy("lang", "in.a", "in.b").agg(F.max("n").alias("longer"))
    pairs_left = pairs.join(longer, ["lang", "a", "b"], "left").filter(F.coalesce("longer", F.lit(0)) * 100 < F.col("n") * inside)
    twos = pairs_left.join(part(words, "l", "a"), ["lang", "a"]).join(part(words, "r", "b"), ["lang", "b"])
    threes = (
        triples.join(part(words, "l1", "a"), ["lang", "a"])
        .join(part(pairs, "r1", "b", "c"), ["lang", "b", "c"])
        .join(part(pairs, "l2", "a", "b"), ["lang", "a", "b"])
        .join(part(words, "r2", "c"), ["lang", "c"])
        .withColumns({"s1": score("l1", "r1"), "s2": score("l2", "r2")})
    )
    after_first = F.col("s1") <= F.col("s2")
    columns = ["lang", "a", "b", "c", "n", "l", "r", "score"]
    return twos.withColumn("score", score("l", "r")).select(columns).unionByName(
        threes.withColumns(
            {
                "l": F.when(after_first, F.col("l1")).otherwise(F.col("l2")),
                "r": F.when(after_first, F.col("r1")).otherwise(F.col("r2")),
                "score": F.least("s1", "s2"),
            }
        ).select(columns)
    )


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words belong together most.

    Takes text and lang; other columns don't matter. A phrase scores a million times its count squared, over the
    product of its two parts' counts, at the cut where that is least (rounded
    down; ties take the first cut). It must stand ``least`` times or more, and not
    lie in a longer one that stands at least ``inside`` percent as often. Texts are lower-cased
    (A-Z) and end phrases at ``.,;:!?`` and line breaks; a null text is empty, and a null
    lang is ``und``. Returns lang, rank (from 1; equal scores by count, then by
    phrase), phrase, a (its count), l and r (its parts'), n (all words of the
    language) and score. Repeated rows count each time. An empty table gives an
    empty result.
    """
    docs = docs.select(F.col("lang").cast("string"), "text")
    phrases = frequent_phrases(docs, least)
    scored = stored(_scored(phrases, inside), "phrase-scores")
    # phrases that may be among the best, ties included; first within parts, so that no task sorts a whole language
    part = F.pmod(F.xxhash64("a", "b", "c"), F.lit(PARTS))
    for by in (["lang", part], ["lang"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("n"))
        scored = scored.withColumn("place", F.rank().over(order)).filter(F.col("place") <= top).drop("place")
    best = stored(scored, "best-phrases")

    words = best.select("lang", F.explode(F.array("a", "b", "c")).alias("a")).filter("a != 0").distinct()
    table = _proposed(words.withColumns({"b": F.lit(0).cast("long"), "c": F.lit(0).cast("long")}))
    spelled = docs.mapInArrow(partial(_spelled, table=table), "lang long, word long, language string, spelled string")
    spelled = stored(spelled.distinct().join(words.withColumnRenamed("a", "word"), ["lang", "word"], "left_semi"), "phrase-words")
    found = best
    for place in "abc":
        names = spelled.select("lang", F.col("word").alias(place), F.col("spelled").alias(f"{place}_spelled"), *["language"] * (place == "a"))
        found = found.join(names, ["lang", place], "left")
    totals = phrases.filter("a = 0").select("lang", F.col("n").alias("words"))
    found = found.join(totals, "lang").withColumn("phrase", F.concat_ws(" ", "a_spelled", "b_spelled", "c_spelled"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).select(
        F.col("language").alias("lang"), "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score"
    )
