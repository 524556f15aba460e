"""Near-duplicate documents by SetSketch registers.

A document's distinct five-word shingles get a sketch: for each register the
least of the shingles' exponential variates, kept as a whole power of BASE. Equal
registers are likely for similar sets, so documents that agree on a band of
registers become candidates. The joint likelihood of two candidates' sketches rules
out pairs that are clearly too different. Only what is left forms groups, within
which full sets are compared.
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
from convfunnel.llm.words import blocks, mixed

#: Documents that share 85% of their shingles agree on one of 28 bands of six
#: registers with a probability of 0.999999.
BANDS, ROWS = 28, 6
REGISTERS = BANDS * ROWS
#: Registers grow by one where the minimum falls by this factor; RATE is the exponential rate of a shingle.
#: With so fine a base, unrelated documents agree on a band with a chance below 1e-20.
BASE, RATE = 1.001, 20.0
REGISTER = np.dtype("<u2")
#: Pairs whose likeliest similarity is under the threshold by this much are told apart by their sketches alone; over four standard errors.
MARGIN = 0.15
#: Documents of one group whose full sets, and documents of one band whose sketches, are compared in one task with as many others.
GROUP_BLOCK, BAND_BLOCK = 150, 4000

_FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def sketch(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of each non-empty set, given all sets one after the other and where each begins."""
    least = np.empty((REGISTERS, len(bounds)), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        np.minimum.reduceat(shingles * factor, bounds, out=least[i])
    uniform = ((least >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    powers = np.floor(1 - np.log(-np.log1p(-uniform) / RATE) / np.log(BASE))
    return np.ascontiguousarray(np.clip(powers, 0, 65535).astype(REGISTER).T)


def may_be_similar(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of a set and others, given their registers and sizes, is at least ``least``.

    The log-likelihood of the counts of greater, smaller and equal registers is
    concave in the similarity, so the sign of its slope at ``least`` decides.
    """
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u
    top = np.minimum(u / v, v / u)
    at = np.minimum(least, top * (1 - 1e-9))
    scale, log_base = (BASE - 1) / BASE, np.log(BASE)

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = 1 - scale * np.maximum(x, 1e-12)
        return -np.log(rest) / log_base, scale / (rest * log_base)

    greater, d_greater = chance(u - v * at)
    smaller, d_smaller = chance(v - u * at)
    equal = np.maximum(1 - greater - smaller, 1e-12)
    slope = -more * v * d_greater / greater - less * u * d_smaller / smaller
    slope += (others.shape[1] - more - less) * (v * d_greater + u * d_smaller) / equal
    return (slope >= 0) & (top >= least)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a text, by the size, fingerprint and registers of its shingle set."""
    for batch in batches:
        sizes, prints, registers = [], [], []
        for _, block in blocks(batch.column(batch.num_columns - 1)):
            shingles, bounds = block.shingle_sets()
            n = np.diff(bounds)
            filled = np.flatnonzero(n)
            sizes.append(n)
            found = np.full(block.n, None, dtype=object)
            marks = np.full(block.n, None, dtype=object)
            if len(filled):
                at = bounds[filled]
                sums = np.stack([np.add.reduceat(shingles, at), np.add.reduceat(mixed(shingles), at), n[filled].astype(np.uint64)], axis=1)
                for i, x, y in zip(filled.tolist(), sketch(shingles, at), sums, strict=True):
                    found[i], marks[i] = x.tobytes(), y.tobytes()
            registers.append(found)
            prints.append(marks)
        columns = [np.concatenate(x) if x else [] for x in (sizes, prints, registers)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True))],
            names=[*batch.schema.names[:-1], "n_shingles", "fingerprint", "registers"],
        )


def likely_links(registers: np.ndarray, sizes: np.ndarray, side: np.ndarray, least: float) -> np.ndarray:
    """A representative for each set, equal where sets are linked through pairs whose sketches allow a similarity of ``least``.

    Where two sides are given, only pairs across them are compared.
    """
    root = np.arange(len(sizes))
    two = side.min() != side.max()
    for i in range(len(sizes) - 1):
        others = i + 1 + np.flatnonzero((root[i + 1 :] != root[i]) & ((side[i + 1 :] != side[i]) if two else True))
        if len(others):
            others = others[may_be_similar(registers[i], sizes[i], registers[others], sizes[others], least)]
        if len(others):
            merged = np.unique(root[[i, *others.tolist()]])
            root[np.isin(root, merged)] = merged[0]
    return root


def _registers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), REGISTER).reshape(-1, REGISTERS)


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Likely links between nodes that share a band, as few as connect them."""
    for table in whole_groups(batches, "task"):
        task, node, side, sizes = (table[c].to_numpy() for c in ("task", "node", "part", "n_shingles"))
        registers = _registers(table["registers"])
        root = np.arange(len(task))
        cuts = np.flatnonzero(np.diff(task)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(task)], strict=True):
            root[lo:hi] = lo + likely_links(registers[lo:hi], sizes[lo:hi], side[lo:hi], least)
        moved = np.flatnonzero(root != np.arange(len(task)))
        yield pa.RecordBatch.from_arrays([pa.array(node[x], pa.int64()) for x in (root[moved], moved)], names=["a", "b"])


def linked_within(
    shingles: np.ndarray, bounds: np.ndarray, registers: np.ndarray, side: np.ndarray, percent: int
) -> np.ndarray:
    """A representative for each set, equal where sets are linked through pairs at least ``percent`` alike.

    Where two sides are given, only pairs across them are compared, since the
    sides are each compared within themselves elsewhere.
    """
    n = len(bounds) - 1
    root = np.arange(n)
    sizes = np.diff(bounds)
    ids = np.unique(shingles, return_inverse=True)[1]
    marked = np.zeros(len(shingles), dtype=np.int64)
    two = side.min() != side.max()
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        close = (root[others] != root[i]) & ((side[others] != side[i]) if two else True)
        close &= 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        others = others[close]
        if len(others):
            others = others[may_be_similar(registers[i], sizes[i], registers[others], sizes[others], percent / 100 - MARGIN)]
        if not len(others):
            continue
        mine = ids[bounds[i] : bounds[i + 1]]
        marked[mine] = 1
        if len(others) * 4 < n:
            both = np.array([marked[ids[bounds[j] : bounds[j + 1]]].sum() for j in others.tolist()])
        else:
            both = np.add.reduceat(marked[ids], bounds[:-1])[others]
        marked[mine] = 0
        alike = others[100 * both >= percent * (sizes[others] + sizes[i] - both)]
        if len(alike):
            merged = np.unique(root[[i, *alike.tolist()]])
            root[np.isin(root, merged)] = merged[0]
    return root


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between nodes of a group, as few as connect what is alike."""
    for table in whole_groups(batches, "task"):
        task, node = table["task"].to_numpy(), table["node"].to_numpy()
        side = table["part"].to_numpy()
        registers = _registers(table["registers"])
        cuts = np.flatnonzero(np.diff(task)) + 1
        a, b = [], []
        sets: list[np.ndarray] = []
        for _, block in blocks(table["text"]):
            shingles, bounds = block.shingle_sets()
            sets += [shingles[x:y] for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(task)], strict=True):
            if hi - lo < 2:
                continue
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in sets[lo:hi]])))
            root = linked_within(np.concatenate(sets[lo:hi]), bounds, registers[lo:hi], side[lo:hi], percent)
            moved = np.flatnonzero(root != np.arange(hi - lo))
            a.append(node[lo:hi][root[moved]])
            b.append(node[lo:hi][moved])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], names=["a", "b"])


def _block_tasks(rows: DataFrame, group: str) -> DataFrame:
    """Deal the nodes of each group to tasks: every two of the group's ``parts`` blocks meet in one, each block also alone."""
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pair = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    tasks = rows.withColumn("part", part).withColumn("other", other).withColumn("task", pair)
    return tasks.drop(group, "parts", "other").repartition("task").sortWithinPartitions("task")


def _parts(block: int) -> Column:
    return F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts")


def candidate_groups(classes: DataFrame, percent: int) -> DataFrame:
    """Group nodes that agree on a band of registers and are likely to be similar, directly or through others.

    Takes node, n_shingles and registers and returns node and component. Bands
    shared by the same nodes, as most bands of a pair of copies are, count once.
    """
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    width = ROWS * REGISTER.itemsize
    keys = classes.select("node", "registers", band.alias("band")).select(
        "node", F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("key")
    )
    keys = stored(keys, "band-keys")
    members = (F.min("node").alias("first"), F.max("node").alias("last"), F.bit_xor(F.xxhash64("node")).alias("all"))
    shared = keys.groupBy("key").agg(_parts(BAND_BLOCK), F.count(F.lit(1)).alias("n"), *members).filter("n > 1")
    shared = stored(shared.groupBy("n", "first", "last", "all").agg(F.min("key").alias("key"), F.first("parts").alias("parts")), "shared-bands")
    rows = keys.join(shared.select("key", "parts"), "key").join(classes.select("node", "n_shingles", "registers"), "node")
    likely = _block_tasks(rows, "key").mapInArrow(partial(_likely, least=percent / 100 - MARGIN), "a long, b long")
    return connected_components(likely)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that share at least ``percent`` % of their shingles, directly or through others.

    Takes doc_id and text and returns doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether it is that document), one
    row per input row. Words are compared with A-Z lowered; a document of one to
    four words is one shingle. Documents without words link with nothing. Rows
    without a doc_id are not compared: they keep a null component and are kept.
    Rows that share a doc_id count as one document and share its decision. An
    empty table gives an empty result.

    Documents with equal shingle sets are merged before any comparison. Sketches
    are compared among the documents that share a band, and only likely pairs form
    groups, so unrelated documents aren't grouped. The texts of a group meet in one
    task up to GROUP_BLOCK documents; larger groups are compared block by block in
    many tasks.
    """
    schema = "doc_id long, n_shingles long, fingerprint binary, registers binary"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(rows.mapInArrow(_sketches, schema), "sketches")
    known = sketches.filter("doc_id is not null and fingerprint is not null")
    classes = known.groupBy("fingerprint").agg(*(F.first(c).alias(c) for c in ("n_shingles", "registers")), F.min("doc_id").alias("node"))
    classes = stored(classes, "sketch-classes")

    groups = candidate_groups(classes, percent)
    sizes = stored(groups.groupBy("component").agg(_parts(GROUP_BLOCK)), "group-sizes")
    members = stored(groups.join(sizes, "component").join(classes.select("node", "registers"), "node"), "group-members")
    tasks = _block_tasks(rows.join(members, F.col("doc_id") == F.col("node")).drop("doc_id"), "component")
    links = tasks.mapInArrow(partial(_links, percent=percent), "a long, b long")

    same = known.select("doc_id", "fingerprint").join(classes.select("fingerprint", "node"), "fingerprint")
    found = connected_components(links.unionByName(same.select(F.col("node").alias("a"), F.col("doc_id").alias("b"))))
    joined = sketches.join(found, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
