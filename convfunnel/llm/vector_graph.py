"""Near-duplicate vectors found by searching a robust-pruned flat graph.

Vectors are dealt to overlapping shards around sampled pivots. Each shard builds
a flat proximity graph whose edges are pruned where a shorter way exists, and a
vector's edges from all its shards are united. Then every vector searches the
graph of each of its shards, greedily from the nearest of the shard's medoids and from itself,
and goes on from every vector within range until no more are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convfunnel.llm.components import connected_components
from convfunnel.llm.tables import stored, whole_groups

#: Vectors of a shard at most, shards that a vector joins per split, splits at most, and pivots of one split at most.
SHARD_ROWS, OVERLAP, SPLITS, PIVOTS = 600, 3, 6, 256
#: Vectors of a block, of which a shard that can't be split has several; a task holds two.
BLOCK_ROWS = 1200
#: Nearest vectors looked at for edges, edges kept, and by how much a detour may be longer.
NEAREST, DEGREE, DETOUR = 48, 20, 1.2
#: Best vectors from which a search goes on, medoids among which it starts, and pairs of a query and a vector looked at together.
BEAM, MEDOIDS, SEARCHED = 24, 64, 300_000


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision; all vectors have the same size."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: str, label: str) -> Column:
    """Whether a row can link with others: it has a label and finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _list(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*values, []]), kind))


def _nearest_pivots(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The pivots nearest to each vector, from rows with a shard, its nodes, their vectors and pivots.

    Of pivots that are near each other one is left, so that close vectors stay
    together. Pivot -1 says that too few are left to split the shard.
    """
    for batch in batches:
        for shard, nodes, vectors, pivots in zip(*batch.columns, strict=True):
            some, chosen = (_unit(pivots.values) if pivots.is_valid else np.zeros((0, 1))), []
            for i in range(len(some)):
                if not chosen or (some[chosen] @ some[i]).max() < least - 0.1:
                    chosen.append(i)
            ids = nodes.values.to_numpy()
            near = np.full((len(ids), 1), -1)
            if len(chosen) >= 2 * OVERLAP:
                near = np.argsort(-(_unit(vectors.values) @ some[chosen].T), axis=1, kind="stable")[:, :OVERLAP]
            wide = near.shape[1]
            columns = (np.repeat(ids, wide), np.full(len(ids) * wide, shard.as_py()), near.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "shard", "pivot"])


def overlapping_shards(vectors: DataFrame, least: float) -> DataFrame:
    """Deal vectors (node, shard, vector) to overlapping shards: node, shard and the shard's rows.

    Shards above SHARD_ROWS are split around sampled pivots until they are small
    enough or hold vectors too close together to be split.
    """
    members = vectors.select("node", "shard", F.lit(False).alias("whole"))
    done = None
    for split in range(SPLITS + 1):
        sizes = stored(members.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.max("whole").alias("whole")), "shard-sizes")
        final = (F.col("rows") <= SHARD_ROWS) | F.col("whole") | F.lit(split == SPLITS)
        ready = members.select("node", "shard").join(sizes.filter(final).select("shard", "rows"), "shard")
        done = ready if done is None else done.unionByName(ready)
        large = sizes.filter(~final).select("shard", "rows")
        if large.isEmpty():
            break
        here = members.select("node", "shard").join(large, "shard").join(vectors.select("node", "vector"), "node")
        share = F.least(F.lit(PIVOTS), F.ceil(4 * F.col("rows") / SHARD_ROWS) + 8) / F.col("rows")
        drawn = F.shiftrightunsigned(F.xxhash64("node", F.lit(split)), 11) / F.lit(float(1 << 53)) < share
        pivots = here.filter(drawn).groupBy("shard").agg(F.sort_array(F.collect_list("vector")).alias("pivots"))
        part = F.pmod(F.xxhash64("node"), F.ceil(F.col("rows") / 1000))
        parts = here.groupBy("shard", part.alias("part")).agg(F.collect_list(F.struct("node", "vector")).alias("rows"))
        parts = parts.join(stored(pivots, "pivots"), "shard", "left").select("shard", "rows.node", "rows.vector", "pivots")
        near = parts.mapInArrow(partial(_nearest_pivots, least=least), "node long, shard long, pivot long")
        shard = F.when(F.col("pivot") < 0, F.col("shard")).otherwise(F.xxhash64("shard", "pivot"))
        members = stored(near.select("node", shard.alias("shard"), (F.col("pivot") < 0).alias("whole")), "shard-members")
    return stored(done, "shards")


def pruned_edges(x: np.ndarray) -> np.ndarray:
    """Up to DEGREE edges of each vector, -1 where there are fewer.

    Of the nearest vectors, one is taken if no vector taken before it offers a
    detour that is shorter even when stretched by DETOUR.
    """
    n = len(x)
    wide = min(NEAREST, n - 1)
    edges = np.full((n, DEGREE), -1)
    if wide < 1:
        return edges
    for at in range(0, n, 256):
        rows = np.arange(at, min(n, at + 256))
        similar = x[rows] @ x.T
        similar[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-similar, wide - 1, axis=1)[:, :wide]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, axis=1), axis=1, kind="stable"), axis=1)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(similar, near, axis=1)))
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ijd,ikd->ijk", x[near], x[near])))
        left, taken = np.ones(near.shape, dtype=bool), np.zeros(len(rows), dtype=int)
        for j in range(wide):
            take = np.flatnonzero(left[:, j] & (taken < DEGREE))
            edges[rows[take], taken[take]] = near[take, j]
            taken[take] += 1
            left[take] &= DETOUR * between[take, j] > far[take]
    return edges


def _graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges of every vector within its shard, in both directions."""
    for table in whole_groups(batches, "task"):
        task, node = table["task"].to_numpy(), table["node"].to_numpy()
        for rows in np.split(np.arange(len(task)), np.flatnonzero(np.diff(task)) + 1):
            edges = pruned_edges(_unit(table["vector"].combine_chunks().slice(rows[0], len(rows))))
            a, b = np.nonzero(edges >= 0)[0], edges[edges >= 0]
            ends = np.unique(np.concatenate([np.stack([a, b], axis=1), np.stack([b, a], axis=1)]), axis=0)
            lists = np.split(node[rows][ends[:, 1]], np.searchsorted(ends[:, 0], np.arange(1, len(rows))))
            yield pa.RecordBatch.from_arrays([pa.array(node[rows]), _list(lists, pa.int64())], names=["node", "edges"])


def range_search(
    queries: np.ndarray, starts: list[np.ndarray], x: np.ndarray, bounds: np.ndarray, edges: np.ndarray, least: float
) -> np.ndarray:
    """Similarities of queries to the vectors that a search from ``starts`` met, -2 for the others.

    The edges of vector i are those from ``bounds[i]`` to ``bounds[i + 1]``.
    All queries advance together. A search goes on from its BEAM best vectors
    and from every vector within range.
    """
    met = np.full((len(queries), len(x)), -2.0)
    expanded = np.zeros(met.shape, dtype=bool)
    q = np.concatenate([np.flatnonzero(s >= 0) for s in starts])
    at = np.concatenate([s[s >= 0] for s in starts])
    while len(q):
        flat = np.unique(q * len(x) + at)
        flat = flat[met.ravel()[flat] == -2]
        q, at = np.divmod(flat, len(x))
        for lo in range(0, len(q), 1 << 16):
            a, b = q[lo : lo + (1 << 16)], at[lo : lo + (1 << 16)]
            met[a, b] = np.einsum("ij,ij->i", queries[a], x[b])
        best = np.partition(met, -BEAM, axis=1)[:, -BEAM] if len(x) > BEAM else np.full(len(met), -1.5)
        go = ~expanded & (met > -2) & (met >= np.minimum(best, least)[:, None])
        expanded |= go
        q, at = np.nonzero(go)
        n = bounds[at + 1] - bounds[at]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q, at = np.repeat(q, n), edges[np.repeat(bounds[at], n) + nth]
    return met


def medoids(x: np.ndarray) -> np.ndarray:
    """The vector nearest to the mean of each of up to MEDOIDS clusters around evenly chosen vectors."""
    seeds = np.unique(np.linspace(0, len(x) - 1, MEDOIDS).astype(int))
    of = np.argmax(x @ x[seeds].T, axis=1)
    means = np.zeros((len(seeds), x.shape[1]))
    np.add.at(means, of, x)
    near = np.einsum("ij,ij->i", x, means[of])
    order = np.lexsort((-near, of))
    return order[np.unique(of[order], return_index=True)[1]]


def _padded(lists: pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks()
    n = np.diff(lists.offsets.to_numpy())
    out = np.full((len(n), max(1, n.max(initial=0))), -1)
    out[np.arange(out.shape[1]) < n[:, None]] = lists.flatten().to_numpy()
    return out


def _searched(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links that the queries of a task find among its members: their number, and a vector linked with each through them."""
    for whole in whole_groups(batches, "task"):
        for rows in np.split(np.arange(len(whole)), np.flatnonzero(np.diff(whole["task"].to_numpy())) + 1):
            table = whole.slice(rows[0], len(rows))
            node, copies, shard = (table[c].to_numpy() for c in ("node", "copies", "shard"))
            x, shards = _unit(table["vector"]), _padded(table["shards"])
            member, query = (np.flatnonzero(table[c].to_numpy(zero_copy_only=False)) for c in ("member", "query"))
            member = member[np.argsort(node[member])]
            if len(rows) < 2 or not len(member) or not len(query):
                continue
            lists = table["edges"].combine_chunks().take(pa.array(member))
            ends = lists.flatten().to_numpy()
            edges = np.minimum(np.searchsorted(node[member], ends), len(member) - 1)
            here = node[member][edges] == ends
            bounds = np.concatenate(([0], np.cumsum(here)))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            edges = edges[here]
            own = np.minimum(np.searchsorted(node[member], node), len(member) - 1)
            own = np.where(node[member][own] == node, own, -1)
            middle = medoids(x[member])
            links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
            pairs = []
            for some in np.array_split(query, -(-len(query) * len(member) // SEARCHED)):
                near = np.argsort(-(x[some] @ x[member][middle].T), axis=1, kind="stable")[:, :3]
                met = range_search(x[some], [*middle[near].T, own[some]], x[member], bounds, edges, least)
                q, at = np.nonzero(met >= least)
                q, at = some[q], member[at]
                q, at = q[node[q] != node[at]], at[node[q] != node[at]]
                # a pair that meets in several shards counts in the first of them
                first = np.full(len(q), np.iinfo(np.int64).max)
                for i in range(shards.shape[1]):
                    both = (shards[q, i][:, None] == shards[at]).any(axis=1) & (shards[q, i] != -1)
                    first = np.where(both, np.minimum(first, shards[q, i]), first)
                counts = first == shard[q]
                np.add.at(links, q[counts], copies[at[counts]])
                pairs.append((q, at))
            q, at = (np.concatenate(p) for p in zip(*pairs, strict=True))
            while True:
                before = root.copy()
                np.minimum.at(root, q, root[at])
                np.minimum.at(root, at, root[q])
                root = root[root]
                if (root == before).all():
                    break
            linked = np.flatnonzero((links > 0) | (root != np.arange(len(rows))))
            columns = (node[linked], links[linked], node[root[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "links", "root"])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``least``.

    Takes vec_id, embedding and label and returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id reachable by links) and
    kept (whether it is that vector), one row per input row. Vectors of
    different sizes aren't compared. A missing label, and a vector that is
    null, empty, all zero or not finite, links with nothing, nor does a row
    without vec_id, which is kept. Rows that repeat a vec_id count as copies. An
    empty table gives an empty result.

    Equal vectors are merged first. Where vectors are too close together to be split
    over shards, the vectors of one block search another block in each task.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    can_link = usable("embedding", "label") & F.col("vec_id").isNotNull()
    groups = rows.filter(can_link).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    start = F.xxhash64("label", F.size("embedding"))
    nodes = stored(groups.select("node", "copies", "label", F.col("embedding").alias("vector"), start.alias("shard")), "vectors")

    parts = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    shards = overlapping_shards(nodes.select("node", "shard", "vector"), least).withColumn("parts", parts)
    shards = shards.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = shards.join(nodes.select("node", "copies", "vector"), "node")
    build = dealt.select(F.xxhash64("shard", "part").alias("task"), "node", "vector").repartition("task").sortWithinPartitions("task")
    edges = build.mapInArrow(_graphs, "node long, edges array<long>")
    united = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    joined = shards.groupBy("node").agg(F.sort_array(F.collect_set("shard")).alias("shards"))
    known = stored(united.join(joined, "node"), "graph")

    # each block searches every block of its shard; a row comes as a query, as a member, or as both within its own block
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    search = dealt.join(known, "node").withColumn("other", other).withColumn("query", F.explode(F.array(F.lit(True), F.lit(False))))
    search = search.filter("query or part <> other").withColumn("member", ~F.col("query") | (F.col("part") == F.col("other")))
    from_part, in_part = (F.when(F.col("query"), x).otherwise(y) for x, y in ((F.col("part"), F.col("other")), (F.col("other"), F.col("part"))))
    search = search.select(
        F.xxhash64("shard", from_part, in_part).alias("task"), "node", "copies", "shard", "vector", "shards", "query", "member",
        F.when(F.col("member"), F.col("edges")).alias("edges"),
    )
    search = search.repartition("task").sortWithinPartitions("task")
    found = stored(search.mapInArrow(partial(_searched, least=least), "node long, links long, root long"), "links")

    same = rows.filter(can_link).join(nodes.select("label", F.col("vector").alias("embedding"), "node", "copies"), ["label", "embedding"])
    same = stored(same.select("vec_id", "node", "copies"), "vector-nodes")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    pairs = found.select(F.col("root").alias("a"), F.col("node").alias("b"))
    components = connected_components(pairs.unionByName(same.select(F.col("node").alias("a"), F.col("vec_id").alias("b"))))
    counted = same.join(links, "node", "left").join(components.withColumnRenamed("node", "of"), F.col("vec_id") == F.col("of"), "left")
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    counted = counted.select("vec_id", n_links, F.coalesce("component", "vec_id").alias("component_id"))
    alone = rows.filter(~can_link).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    kept = F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True))
    return counted.unionByName(alone).withColumn("kept", kept)


def _exact_links(batches: Iterator[pa.RecordBatch], sample: dict[tuple, tuple[np.ndarray, np.ndarray]], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for vector, label, vec_id in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(0).to_pylist(), strict=True):
            ids, queries = sample.get((label, len(vector)), (None, None))
            if ids is not None:
                close = ids[(queries @ _unit(pa.array([vector.as_py()])).ravel() >= least) & (ids != vec_id)]
                yield pa.RecordBatch.from_arrays([pa.array(close, pa.int64())], names=["vec_id"])


def audited_recall(vectors: DataFrame, found: DataFrame, least: float = 0.93, sample: int = 500) -> tuple[float | None, int]:
    """The share found of the links of sampled vectors, and how many links these have by comparison with all vectors.

    Where ``sample`` vectors have fewer links than that, eight times as many are
    drawn. Without any link there is no share.
    """
    rows = vectors.select("vec_id", "embedding", "label").filter(usable("embedding", "label") & F.col("vec_id").isNotNull())
    for size in (sample, 8 * sample):
        chosen = found.filter("vec_id is not null").orderBy(F.xxhash64("vec_id")).limit(size).select("vec_id", "n_links")
        picked = rows.join(F.broadcast(chosen), "vec_id").collect()
        groups: dict[tuple, list] = {}
        for r in picked:
            groups.setdefault((r.label, len(r.embedding)), []).append(r)
        queries = {k: (np.array([r.vec_id for r in g]), _unit(pa.array([r.embedding for r in g]))) for k, g in groups.items()}
        exact = rows.mapInArrow(partial(_exact_links, sample=queries, least=least), "vec_id long").count()
        if exact >= sample:
            break
    return (sum(r.n_links for r in picked) / exact if exact else None), exact
