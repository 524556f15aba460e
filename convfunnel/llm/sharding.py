"""Deal documents to shards of equal size that keep linked documents together.

Balanced label propagation: every document starts in a shard of its own hash.
In each round a group of linked documents looks where most of its members are
among the shards with room, and moves there as far as the shard's quota allows.
Linked documents that have no shard after the last round are dealt group by
group. Documents without links fill what is left, so shard sizes differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convfunnel.llm.tables import stored

ROUNDS = 12


def _fraction(*columns: Column | str) -> Column:
    """A hash from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(7), *columns), 11) / F.lit(float(1 << 53))


def _at(values: list[float], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), place + 1)


def _numbered(rows: DataFrame, group: str, total: int, into: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap; no task gets more than a part of a group.

    Rows are dealt to about the square root of ``total`` parts and numbered
    within them; a part's numbers start after those of the parts before it.
    """
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(int(total**0.5) + 1)).cast("int")), "dealt")
    counts = rows.groupBy(group, "part").agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(group).orderBy("part"))
    before = stored(counts.select(group, "part", (upto - F.col("rows")).alias("before")), "part-starts")
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy("row")) - 1
    return rows.withColumn("within", within).join(before, [group, "part"]).withColumn(into, F.col("before") + F.col("within")).drop("part", "within", "before")


def _group_by_group(rows: DataFrame, total: int, quota: float) -> DataFrame:
    """Number rows (row, link) from 0 without a gap as ``place``, each group in one run: large groups first, single rows last."""
    sizes = rows.groupBy("link").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    spread = F.pmod(F.xxhash64("link"), F.lit(int(total**0.5) + 1)) + 1
    sizes = stored(sizes.withColumn("run", F.when(F.col("members") > quota / 10, 0).otherwise(spread).cast("int")), "left-groups")
    runs = sizes.groupBy("run").agg(F.sum("members").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(F.lit(0)).orderBy("run"))
    runs = stored(runs.select("run", (upto - F.col("rows")).alias("from"), upto.alias("upto")), "run-starts")
    linked = runs.agg(F.max("upto")).first()[0] or 0
    within = F.sum("members").over(Window.partitionBy("run").orderBy(F.desc("members"), "link")) - F.col("members")
    starts = stored(sizes.withColumn("within", within).join(runs, "run").select("link", (F.col("from") + F.col("within")).alias("start")), "group-starts")
    members = _numbered(rows.join(starts.select("link"), "link", "left_semi"), "link", total, "member").join(starts, "link")
    single = _numbered(rows.join(starts, "link", "left_anti").select("row", F.lit(0).alias("all")), "all", total, "member")
    return members.select("row", (F.col("start") + F.col("member")).alias("place")).unionByName(
        single.select("row", (F.col("member") + linked).alias("place"))
    )


def settle_linked(rows: DataFrame, shards: int, quota: float) -> DataFrame:
    """Propagate labels among linked rows (row, link). Returns the rows that settled, with their shard."""
    sizes = rows.groupBy("link").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    sizes = stored(sizes, "linked-groups")
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    active = stored(rows.join(sizes, "link").select("row", "link", start.alias("shard")), "linked-rows")
    free = [quota] * shards
    settled = []
    for turn in range(ROUNDS):
        room = _at(free, F.col("shard"))
        here = active.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        # prefer shards that can take the members, then those with most of them
        liking = F.struct((room >= 1).alias("open"), "n", _fraction("link", "shard").alias("tie"))
        wishes = here.groupBy("link").agg(F.sum("n").alias("n"), F.max_by("shard", liking).alias("wish"), F.max(liking).alias("best"))
        wishes = stored(wishes.filter("best.open").select("link", "n", "wish"), "wishes")
        wanted = {r.wish: r.n for r in wishes.groupBy("wish").agg(F.sum("n").alias("n")).collect()}
        if not wanted:
            break
        share = [min(1.0, free[s] / wanted[s]) if s in wanted else 0.0 for s in range(shards)]
        # small groups move as a whole or not at all, large ones as far as there is room
        large = F.col("n") > F.lit(quota / 10)
        draw = F.when(large, _fraction("row", F.lit(turn))).otherwise(_fraction("link", F.lit(turn)))
        moved = active.join(wishes, "link").withColumn("moves", draw < _at(share, F.col("wish")))
        moved = stored(moved.select("row", "link", "shard", "wish", "moves"), "moves")
        settled.append(moved.filter("moves").select("row", F.col("wish").alias("shard")))
        for r in settled[-1].groupBy("shard").count().collect():
            free[r.shard] = max(0.0, free[r.shard] - r["count"])
        active = moved.filter("not moves").select("row", "link", "shard")
        # members whose shard is full look around anew
        again = F.pmod(F.xxhash64("link", F.lit(len(settled))), F.lit(shards)).cast("int")
        active = active.withColumn("shard", F.when(_at(free, F.col("shard")) < 1, again).otherwise(F.col("shard")))
        if active.isEmpty():
            break
    out = rows.select("row").limit(0).withColumn("shard", F.lit(0))
    for part in settled:
        out = out.unionByName(part)
    return stored(out, "settled")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal documents to shards whose row counts differ by one at most, equal texts together where they fit.

    Takes doc_id and text and returns doc_id, size (UTF-8 bytes of the text plus
    8), text_crc32, shard (from 0) and slot (the place in the shard, from 0
    without a gap), one row per input row. A null text counts as empty. A group
    of equal texts larger than a shard fills several. Repeated rows are dealt
    once each. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    settled = settle_linked(rows.select("row", "link"), shards, total / shards)

    placed = stored(_numbered(settled, "shard", total, "slot"), "placed")
    counts = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    kept = [min(counts.get(s, 0), quotas[s]) for s in range(shards)]
    within = placed.filter(F.col("slot") < _at(quotas, F.col("shard"))).select("row", "shard", "slot")
    # what is over a quota or has no shard yet fills the shards that have room, the emptiest first
    rest = stored(rows.select("row", "link").join(within.select("row"), "row", "left_anti"), "left-rows")
    rest = _group_by_group(rest, total, total / shards)
    order = sorted(range(shards), key=lambda s: (kept[s] - quotas[s], s))
    starts = [sum(quotas[s] - kept[s] for s in order[:i]) for i in range(shards)]
    nth = sum((F.col("place") >= start).cast("int") for start in starts[1:]) if shards > 1 else F.lit(0)
    filled = rest.withColumn("nth", nth).withColumn("shard", _at(order, F.col("nth")))
    filled = filled.select("row", "shard", (F.col("place") - _at(starts, F.col("nth")) + _at(kept, F.col("shard"))).alias("slot"))
    both = within.unionByName(filled)
    return rows.join(both, "row").select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long"))
