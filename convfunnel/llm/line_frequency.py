"""Drop lines that are boilerplate of their site.

A line is boilerplate where the share of its host's pages that hold it is above
a ratio, so a phrase that is common on one site stays on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.components import connected_components
from convfunnel.llm.tables import fresh_names, stored

#: Pages that share this part of their text in whole lines are near copies; they are found by BANDS keys of ROWS lines each.
ALIKE, BANDS, ROWS = 0.7, 10, 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def near_copies(pages: DataFrame) -> DataFrame:
    """Group pages (node, host, lines with key and length) that are near copies of each other: node and component.

    A band's key is made of lines drawn with a chance in proportion to their
    length, so pages agree on it as far as they share text. The pages of a key
    are compared with its first page.
    """

    def drawn(nth: Column) -> Column:
        def place(line: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(line["key"], nth), 11) + 0.5) / F.lit(float(1 << 53))
            return F.struct((-F.log(uniform) / line["length"]).alias("at"), line["key"].alias("key"))

        return F.array_min(F.transform("lines", place))["key"]

    bands = F.array(*(F.xxhash64("host", F.lit(b), *(drawn(F.lit(b * ROWS + i)) for i in range(ROWS))) for b in range(BANDS)))
    keys = stored(pages.filter(F.size("lines") > 0).select("node", F.explode(bands).alias("band")), "page-bands")
    shared = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first <> last")
    pairs = stored(keys.join(shared.select("band", "first"), "band").filter("first <> node").select("first", "node").distinct(), "page-pairs")
    lines = pages.select("node", "lines")
    both = pairs.join(lines, "node").join(lines.toDF("first", "others"), "first")

    def length(of: Column | str) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda total, x: total + x["length"])

    common = length(F.array_intersect("lines", "others"))
    alike = common >= ALIKE * (length("lines") + length("others") - common)
    return connected_components(both.filter(alike).select(F.col("first").alias("a"), F.col("node").alias("b")))


def site_boilerplate(docs: DataFrame, host: str, max_ratio: float, min_pages: int) -> DataFrame:
    """One row per host that has boilerplate: the host and the hashes of those lines.

    Pages with equal texts and near copies count once, for the total and for each
    line, so a page copied many times doesn't make boilerplate of its own lines. A host has
    at most (lines per page) / ``max_ratio`` such lines.
    """
    filled = F.filter(_lines(F.col("text")), lambda x: F.trim(x) != "")
    keys = F.transform(filled, lambda x: F.struct(_line_key(x).alias("key"), F.length(F.trim(x)).cast("long").alias("length")))
    pages = (
        docs.filter("text is not null")
        .select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), F.array_distinct(keys).alias("lines"))
        .groupBy("host", "page")
        .agg(F.first("lines").alias("lines"))
    )
    node = F.xxhash64(F.col("host").isNull(), "host", "page")
    pages = stored(pages.select("host", node.alias("node"), "lines"), "page-lines")
    pages = pages.join(near_copies(pages), "node", "left").withColumn("page", F.coalesce("component", "node"))
    pages = stored(pages.select("host", "page", F.col("lines.key").alias("lines")), "grouped-pages")
    totals = stored(pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("total")), "page-totals")
    holding = (
        pages.select("host", "page", F.explode("lines").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("holding"))
        .filter(F.col("holding") >= min_pages)
    )
    frequent = holding.join(totals.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of"))).filter(
        F.col("holding") > max_ratio * F.col("total")
    )
    return stored(frequent.select("host", "line"), "frequent-lines").groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_site_boilerplate(
    docs: DataFrame, host: str = "source", max_ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """The documents without their site's boilerplate lines.

    Returns every input row and column; ``text`` loses its boilerplate lines and
    ``dropped_lines`` (int, replaced if the input has it) counts them. Lines are
    compared without surrounding spaces; blank lines stay. A line must be on
    ``min_pages`` pages, so small sites keep their texts. Pages without a host
    form one site. A null text stays null, with 0 dropped lines. An empty table
    gives an empty result.
    """
    site, bad = fresh_names(docs, "site", "site_lines")
    found = stored(site_boilerplate(docs, host, max_ratio, min_pages), "site-boilerplate")
    joined = docs.join(found.toDF(site, bad), F.col(host).eqNullSafe(F.col(site)), "left")
    left = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains(F.col(bad), _line_key(line)) | (F.trim(line) == ""))
    touched = F.col(bad).isNotNull() & F.col("text").isNotNull()
    dropped = F.when(touched, F.size(_lines(F.col("text"))) - F.size(left)).otherwise(F.lit(0))
    text = F.when(touched, F.array_join(left, "\n")).otherwise(F.col("text"))
    return joined.withColumns({"dropped_lines": dropped, "text": text}).drop(site, bad)
