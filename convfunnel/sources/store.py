"""Tables whose parts are replaced atomically, day-sharded tables, and the ledger kept in them.

Layout: ``<root>/<table>/<key>=<value>/slot=<0 or 1>/part-*.parquet`` and
``<root>/<table>/_manifests/<number>.json``. The newest manifest says which slot of
which part counts, so a write that was cut off is never seen.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.schema import DAY_COLUMN, LEDGER_SCHEMA, USER


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme that Spark resolves it to."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


class PartedTable:
    """A Parquet table in parts, one per value of ``key``; parts are replaced as a whole or not at all.

    Every part has two slots, and a write fills the one that readers don't use. The
    new parts count, all at once, when a manifest with the next number names them.
    After a stop at any point readers see the old parts, and the next write
    replaces the remains. With ``within``, the files of a part are divided
    by that column, so that readers who filter on it open only what they need.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, within: str | None = None):
        self.spark, self.root, self.key, self.within = spark, root.rstrip("/"), key, within
        self._manifests = f"{self.root}/_manifests"

    def _latest(self) -> tuple[int, dict]:
        fs, folder = _hadoop_path(self.spark, self._manifests)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not number:
            return 0, {"parts": {}}
        stream = fs.open(_hadoop_path(self.spark, f"{self._manifests}/{number}.json")[1])
        try:
            return number, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, number: int, manifest: dict) -> None:
        """Write the manifest aside and rename it; fails if another writer took the number."""
        fs, aside = _hadoop_path(self.spark, f"{self._manifests}/{uuid.uuid4().hex}.tmp")
        out = fs.create(aside, False)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        jvm = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm, "Options$Rename"), 0)
        target = jvm.Path(f"{self._manifests}/{number}.json")
        files = jvm.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(fs.makeQualified(aside), fs.makeQualified(target), options)

    def parts(self) -> list[str]:
        """The values of ``key`` that have been written, in order; a part without rows counts."""
        return sorted(self._latest()[1]["parts"])

    def _folder(self, part: str, slot: int) -> str:
        return f"{self.root}/{self.key}={part}/slot={slot}"

    def replace_part(self, rows: DataFrame, part: str) -> None:
        """Replace one part by ``rows``, which don't hold the key; its schema is kept even without rows."""
        number, manifest = self._latest()
        slot = int(manifest["parts"].get(part) == 0)
        rows.write.mode("overwrite").parquet(self._folder(part, slot))
        manifest["parts"][part] = slot
        self._publish(number + 1, manifest)

    def replace_parts(self, rows: DataFrame, filled: Iterable[str], empty: Iterable[str] = ()) -> None:
        """Replace several parts at once by ``rows``, which hold the key as a string.

        ``filled`` lists the parts that have rows, ``empty`` those to be left without.
        """
        number, manifest = self._latest()
        parts, filled = manifest["parts"], list(filled)
        slots = {part: int(parts.get(part) == 0) for part in filled}
        if filled:
            second = [part for part in filled if slots[part]]
            slot = F.when(F.col(self.key).isin(second), 1).otherwise(0) if second else F.lit(0)
            rows.withColumn("slot", slot).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                self.key, "slot", *[self.within] * (self.within is not None)
            ).parquet(self.root)
        parts.update(slots | dict.fromkeys(empty))
        self._publish(number + 1, manifest)

    def read(self, schema: T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of all parts, or of those given, with the key as last column; no other part's files are listed."""
        slots = self._latest()[1]["parts"]
        wanted = slots if parts is None else [part for part in parts if part in slots]
        folders = [self._folder(part, slots[part]) for part in wanted if slots[part] is not None]
        full = T.StructType([*schema.fields, T.StructField(self.key, T.StringType())])
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*folders).select(*full.names)


# Day of the shard that only gives an empty table its schema on disk.
SCHEMA_DAY = "00000000"


class ShardStore:
    """A folder of day-sharded tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = uuid.uuid4().hex[:12]

    def work_path(self, name: str) -> str:
        """A place for an intermediate table of this run only; no other run overwrites it."""
        return f"{self.root}/_work/{self._run}/{name}"

    def remove_work(self) -> None:
        """Remove this run's intermediate tables; frames that read them can't be used afterwards."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_work/{self._run}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, table: str, key: str = DAY_COLUMN) -> PartedTable:
        return PartedTable(self.spark, f"{self.root}/{table}", key)

    def days(self, table: str) -> list[str]:
        """Days whose shard was written to its end, in date order."""
        return [day for day in self.table(table).parts() if day != SCHEMA_DAY]

    def init_table(self, table: str, schema: T.StructType) -> None:
        """Create an empty table unless it exists; one file without rows holds its schema."""
        if not self.table(table).parts():
            self.write_shard(self.spark.createDataFrame([], schema), table, SCHEMA_DAY, schema)

    def write_shard(self, df: DataFrame, table: str, day: str, schema: T.StructType) -> None:
        """Replace the shard of ``day`` with ``df`` (projected onto ``schema``)."""
        self.table(table).replace_part(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), day)

    def write_shards(self, rows: DataFrame, table: str, days: Sequence[str], schema: T.StructType) -> None:
        """Replace the shards of all ``days`` at once from ``rows``, which hold ``partition_day``.

        Days without rows get an empty shard, so stale rows never survive a rerun.
        """
        columns = [F.col(f.name).cast(f.dataType) for f in schema.fields]
        out = rows.where(F.col(DAY_COLUMN).isin(list(days))).select(*columns, DAY_COLUMN)
        work = self.work_path(f"shards-{table}-{uuid.uuid4().hex[:8]}")
        out.write.parquet(work)
        staged = self.spark.read.schema(out.schema).parquet(work)
        filled = {row[0] for row in staged.select(DAY_COLUMN).distinct().collect()}
        self.table(table).replace_parts(staged, filled, set(days) - filled)

    def read(self, table: str, schema: T.StructType, days: Iterable[str] | None = None) -> DataFrame:
        """Every shard of ``table``, or those of ``days``, with their ``partition_day``.

        Only a missing table or shard reads as empty; any other read error propagates.
        """
        return self.table(table).read(schema, days)

    def read_shard(self, table: str, day: str, schema: T.StructType) -> DataFrame:
        return self.read(table, schema, [day])


class Ledger:
    """Users already reported, one shard per run day.

    The ledger is an optional ``base`` DataFrame of ``(user_id, partition_day)``
    rows (for example an imported table) overlaid by the shards written to the
    store: a shard written for a day replaces the base rows of that day. Users whose
    clicks were sent outside the daily runs are kept in shards of their own, which
    no run replaces.
    """

    TABLE, EXTRA = "ledger", "ledger_extra"

    def __init__(self, store: ShardStore, base: DataFrame | None = None):
        self.store = store
        self.base = base

    def written_days(self) -> list[str]:
        return self.store.days(self.TABLE)

    def extra(self) -> DataFrame:
        return self.store.read(self.EXTRA, LEDGER_SCHEMA).select(USER, DAY_COLUMN)

    def add_extra(self, users: DataFrame, day: str) -> None:
        """Record users for good, as reported on ``day``."""
        known = self.store.read_shard(self.EXTRA, day, LEDGER_SCHEMA).select(USER)
        self.store.write_shard(known.unionByName(users.select(USER)).distinct(), self.EXTRA, day, LEDGER_SCHEMA)

    def outside(self, days: Iterable[str]) -> DataFrame:
        """What the ledger holds apart from the shards that runs of ``days`` write."""
        return self._of_runs().where(~F.col(DAY_COLUMN).isin(list(days))).unionByName(self.extra())

    def shards(self) -> DataFrame:
        return self._of_runs().unionByName(self.extra())

    def _of_runs(self) -> DataFrame:
        written = self.store.read(self.TABLE, LEDGER_SCHEMA).select(USER, DAY_COLUMN)
        if self.base is None:
            return written
        days = self.written_days()
        base = self.base.select(F.col(USER).cast("string"), F.col(DAY_COLUMN).cast("string"))
        if days:
            base = base.where(~F.col(DAY_COLUMN).isin(days))
        return base.unionByName(written)

    def before(self, day: str) -> DataFrame:
        """Shards dated strictly before ``day``: the ones that suppress a run of ``day``."""
        return self.shards().where(F.col(DAY_COLUMN) < F.lit(day))

    def write(self, users: DataFrame, day: str) -> None:
        self.store.write_shard(users, self.TABLE, day, LEDGER_SCHEMA)

    def last_day(self) -> str | None:
        """The newest shard day, i.e. the last completed run; a shard without users counts."""
        given = None if self.base is None else self.base.agg(F.max(DAY_COLUMN)).first()[0]
        return max([*self.written_days(), *([given] if given else [])], default=None)
