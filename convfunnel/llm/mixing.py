"""Mix sources to target shares by weighted sampling of whole documents.

Every source gets a word budget. As long as the budget holds a complete pass
over the source, every document is taken once more; the rest of the budget is
filled in the order of Efraimidis-Spirakis keys: exponential variates divided by
the documents' quality weights, so better documents tend to come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convfunnel.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Sampling keys are whole numbers of so many bits, searched by digits of DIGIT bits.
KEY_BITS, DIGIT = 48, 12


def symbol_weight(text: Column, words: Column) -> Column:
    """A quality weight from 0.1 to 1 that falls with the symbols per word."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}", ""))
    return F.greatest(F.lit(0.1), 1 / (1 + 4 * symbols / F.greatest(words, F.lit(1))))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Word budget of each source, from one row per source with its size.

    Sources in code point order, null last, take the weights in turn. A budget
    stops at ``max_epochs`` times the source; what is cut off is shared again
    among the others by weight. The common level of budget per weight is the
    highest of those found with the 0, 1, 2, ... soonest filled sources full.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(max_epochs))
    ranked = sizes.withColumn("weight", weight).withColumn("full", full)
    filled = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("full").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    budget = F.sum("source_size").over(everywhere) * F.lit(float(share))
    levels = ranked.withColumn("level", (budget - before) / rest)
    level = F.max("level").over(everywhere)
    return levels.select("source", "source_size", F.least("full", level * F.col("weight")).alias("target"))


def _size_and_key(quality: Column | None, seed: int) -> tuple[Column, Column]:
    """Words of a document, and its place in the order of selection: a whole number of KEY_BITS bits."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = F.coalesce(quality if quality is not None else symbol_weight(F.col("text"), size), F.lit(1.0))
    # 1 - exp(-key) orders documents as the key itself does, within 0 to 1
    key = F.floor((1 - F.pow(chance, 1 / weight)) * F.lit(float(1 << KEY_BITS))).cast("long")
    return size, F.least(key, F.lit((1 << KEY_BITS) - 1))


def _source_bounds(rows: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Where each source's budget ends in the order of its keys, from rows of source, size and key.

    One row per source (``of``): source_size, target, epochs (complete passes),
    low (the stretch of keys in which the rest of the budget ends) and left (what
    is left of it there).
    """

    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9)), F.lit(0)).cast("long")
    left = F.greatest(F.round("target").cast("long") - F.col("epochs") * F.col("source_size"), F.lit(0))
    bounds = targets.withColumn("epochs", epochs).withColumn("left", left).withColumn("low", F.lit(0).cast("long"))
    bounds = stored(bounds.withColumnRenamed("source", "of"), "mix-targets")
    same = F.col("source").eqNullSafe(F.col("of"))

    # find, digit by digit, the stretch of keys in which each source's budget ends
    digits = range(KEY_BITS - DIGIT, KEY_BITS - 3 * DIGIT, -DIGIT)
    for shift in digits:
        inside = F.shiftright("key", shift + DIGIT) == F.shiftright("low", shift + DIGIT)
        sums = rows.join(bounds, same).filter(inside).groupBy("of", F.shiftright("key", shift).alias("digit")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("digit"))
        reached = sums.withColumn("upto", upto - F.col("words")).withColumnRenamed("of", "source")
        last = (
            reached.join(bounds.select("of", "left"), same)
            .filter(F.col("upto") <= F.col("left"))
            .groupBy("of")
            .agg(F.max_by(F.struct("digit", "upto"), "digit").alias("last"))
            .withColumnRenamed("of", "source")
        )
        bounds = stored(
            bounds.join(last, same, "left").select(
                "of", "source_size", "target", "epochs",
                (F.col("left") - F.coalesce("last.upto", F.lit(0))).alias("left"),
                F.coalesce(F.shiftleft("last.digit", shift), F.lit(0)).cast("long").alias("low"),
            ),
            "mix-bounds",
        )

    return bounds


def _place(key: Column | str) -> Column:
    """Negative before the stretch in which a source's budget ends, 0 in it."""
    return F.shiftright(key, KEY_BITS - 2 * DIGIT) - F.shiftright("low", KEY_BITS - 2 * DIGIT)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 11,
) -> DataFrame:
    """How many words of each document the mix takes.

    Takes doc_id, text and source and returns doc_id, size (words), source_size,
    target (the source's budget) and taken, one row per input row. The last
    document that a source's budget reaches is taken in part. ``quality`` is a
    positive weight per row; by default it falls with the share of symbols.
    Null texts have size 0 and nothing is taken of them; null sources form one
    source. The keys are hashes of doc_id and text, so reruns agree, and rows
    that are repeated exactly share a key and follow each other. An empty table
    gives an empty result.
    """
    size, key = _size_and_key(quality, seed)
    rows = stored(docs.select("doc_id", "source", size.alias("size"), key.alias("key")), "mix-keys")
    bounds = _source_bounds(rows, weights, share, max_epochs)
    placed = rows.join(bounds, F.col("source").eqNullSafe(F.col("of"))).withColumn("place", _place("key"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    at_end = placed.filter("place = 0").withColumn("more", F.col("left") - before + F.col("size"))
    others = placed.filter("place <> 0").withColumn("more", F.when(F.col("place") < 0, F.col("size")).otherwise(F.lit(0)))
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", "more"))
    return others.unionByName(at_end).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 11,
) -> DataFrame:
    """The documents of the mix themselves, all columns kept, each repeated as often as it is taken.

    Selects as ``mix_sources`` does, but takes the last document of a budget
    whole if at least half of it fits. Documents without words cost nothing and
    are taken once. Only the sources' bounds are joined, so texts stay where
    they are.
    """
    size, key = _size_and_key(quality, seed)
    rows = stored(docs.select("source", size.alias("size"), key.alias("key")), "mix-keys")
    bounds = _source_bounds(rows, weights, share, max_epochs).select("of", "epochs", "left", "low")
    sized = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("row"), size.alias("size"), key.alias("key"))
    placed = sized.join(bounds, F.col("row.source").eqNullSafe(F.col("of")))
    more = (_place("key") < 0) | ((_place("key") == 0) & (2 * F.col("left") >= F.col("size")))
    times = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("epochs") + more.cast("int")).cast("int")
    return placed.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
