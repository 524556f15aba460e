"""Stored tables that hold one current state per key, updated batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.sources.store import ShardStore

BUCKET = "bucket"
# Number of the share of a bucket that a row belongs to; a task merges whole shares.
SHARE = "share"
SHARES = 8


class KeyedTable:
    """A table divided into buckets by the hash of a key; a batch rewrites only the buckets that it touches.

    ``merge(rows, column)`` reduces rows of the table and of a batch to the current ones. The
    rows are already divided by ``column``, which follows from the key: grouping by both
    needs no further shuffle, and the column must stay. ``merge`` must
    give the same whether it is applied to all rows at once or to parts and then to
    what is left of them, repeats included; then a replayed batch changes nothing.
    ``buckets`` must stay as it was when the table got its first rows; choose it so that a bucket suits one task.
    """

    def __init__(
        self, store: ShardStore, name: str, schema: T.StructType, key: str, merge: Callable[[DataFrame, str], DataFrame], buckets: int = 64
    ):
        self.table = store.table(name, BUCKET)
        self.schema, self.key, self.merge, self.buckets = schema, key, merge, buckets

    def _bucket(self) -> F.Column:
        return F.concat_ws("-", F.lit(self.buckets), F.pmod(F.xxhash64(self.key), F.lit(self.buckets)))

    def apply(self, batch: DataFrame) -> None:
        """Bring the table up to date with a batch of rows in its schema; ``batch`` is read twice."""
        held = next(iter(self.table.parts()), f"{self.buckets}-")
        if held.split("-")[0] != str(self.buckets):
            raise ValueError(f"the table was made with {held.split('-')[0]} buckets, not {self.buckets}")
        touched = [row[0] for row in batch.select(self._bucket().alias("b")).distinct().collect()]
        if not touched:
            return
        rows = self.table.read(self.schema, touched).select(*self.schema.names).unionByName(batch.select(*self.schema.names))
        divided = rows.withColumn(SHARE, F.pmod(F.xxhash64(self.key), F.lit(self.buckets * SHARES))).repartition(SHARE)
        merged = self.merge(divided, SHARE).drop(SHARE)
        self.table.replace_parts(merged.withColumn(BUCKET, self._bucket()), touched)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """All rows, or those in the buckets of the ``keys`` given, a superset of the keys' own rows."""
        parts: Iterable[str] | None = None
        if keys is not None:
            parts = [row[0] for row in keys.select(self._bucket().alias("b")).distinct().collect()]
        return self.table.read(self.schema, parts).select(*self.schema.names)
