"""Reading a folder of input tables, and the default run parameters."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.functions.time import parse_day, utc_instant
from convfunnel.schema import (
    CLICK,
    CONVERSION_ID,
    CONVERSION_LOG_TYPES,
    REGIONS,
    DAY_COLUMN,
    EVENT_COLUMNS,
    MODIFIED,
    RUN_START_UTC_HOUR,
    SOURCE,
    USER,
)
from convfunnel.session import ensure_utc, store_root
from convfunnel.sources.conversions import (
    latest_versions,
    read_table,
    require_columns,
    table_path,
    valid_user,
)
from convfunnel.sources.store import Ledger, ShardStore

# Default run day and backfill range of the runnable jobs.
DEFAULT_DAY = "20240114"
DEFAULT_FIRST_DAY = "20240108"
DEFAULT_LAST_DAY = "20240114"
DEFAULT_ENV = "prod"

# Table-name prefix of the regional conversion logs.
LOG_PREFIX = "conversions_"

LEDGER_TABLE_TYPES = {USER: T.StringType(), DAY_COLUMN: T.StringType()}


def run_start(day: str) -> datetime:
    """When the scheduled run of ``day`` starts: 19:00 UTC (06:00 Sydney daylight time)."""
    return parse_day(day) + timedelta(hours=RUN_START_UTC_HOUR)


class Inputs:
    """The input tables of one folder, read lazily with their required columns checked."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self._tables: dict[str, DataFrame] = {}

    def sources(
        self, columns: Iterable[str] = EVENT_COLUMNS, visible_at: datetime | None = None
    ) -> dict[str, DataFrame]:
        """The regional logs, one DataFrame each; with ``visible_at``, only rows written by then."""
        columns = list(columns)
        needed = columns + ([MODIFIED] if visible_at is not None and MODIFIED not in columns else [])
        sources = {region: self._checked(region, needed) for region in REGIONS}
        if visible_at is not None:
            cutoff = utc_instant(visible_at)
            sources = {r: df.where(F.col(MODIFIED) <= cutoff) for r, df in sources.items()}
        return sources

    def _checked(self, region: str, columns: list[str]) -> DataFrame:
        name = f"{LOG_PREFIX}{region}"
        return require_columns(self.table(name), {c: CONVERSION_LOG_TYPES[c] for c in columns}, name)

    def log(
        self,
        columns: Iterable[str] = EVENT_COLUMNS,
        visible_at: datetime | None = None,
        with_source: bool = True,
    ) -> DataFrame:
        """All regional logs as one scan; with ``with_source``, ``source`` names each row's table.

        Each table's columns are checked first; the tables are then read
        together with the checked schema, so the plan has one scan node rather
        than a union of four. ``source`` comes from the path of the file a row
        was read from. Without ``with_source`` the file metadata is not
        referenced at all: once referenced, the scan produces it for every row
        even where no later step reads it. Repeated rows stay.
        """
        columns = list(columns)
        needed = columns + ([MODIFIED] if visible_at is not None and MODIFIED not in columns else [])
        for region in REGIONS:
            self._checked(region, needed)
        schema = T.StructType([T.StructField(c, CONVERSION_LOG_TYPES[c]) for c in needed])
        paths = [table_path(self.tables_dir, f"{LOG_PREFIX}{r}") for r in REGIONS]
        scan = self.spark.read.schema(schema).parquet(*paths)
        if visible_at is not None:
            scan = scan.where(F.col(MODIFIED) <= utc_instant(visible_at))
        if not with_source:
            return scan.select(*[F.col(c) for c in columns])
        file_path = F.col("_metadata.file_path")
        source = F.lit(None).cast("string")
        for region in reversed(REGIONS):
            table = f"/{LOG_PREFIX}{region}.parquet"
            hit = file_path.endswith(table) | file_path.contains(table + "/")
            source = F.when(hit, F.lit(region)).otherwise(source)
        return scan.select(source.alias(SOURCE), *[F.col(c) for c in columns])

    def events(self, visible_at: datetime | None = None, with_source: bool = False) -> DataFrame:
        """The consolidated event log of valid users; ``source`` only when asked for."""
        return self.log(EVENT_COLUMNS, visible_at, with_source).where(valid_user())

    def latest_events(self) -> DataFrame:
        """The event log of valid users over the latest version of each conversion."""
        sources = self.sources([CONVERSION_ID, MODIFIED, *EVENT_COLUMNS])
        return latest_versions(sources).where(valid_user())

    def raw(self, columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
        """All rows of all sources with a ``source`` column, no user filter."""
        return self.log(columns)

    def history(self, visible_at: datetime | None = None) -> DataFrame:
        """User and click of every row ever written, for the ledger update."""
        return self.log([USER, CLICK], visible_at, with_source=False)

    def ledger_table(self) -> DataFrame:
        df = self.table("ledger_users")
        return require_columns(df, LEDGER_TABLE_TYPES, "ledger_users").select(USER, DAY_COLUMN)

    def table(self, name: str) -> DataFrame:
        """A table of the folder; read (and its footer parsed) once per ``Inputs``."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.tables_dir, name)
        return self._tables[name]

    def store(self, label: str) -> ShardStore:
        return ShardStore(self.spark, store_root(self.spark, label))

    def ledger(self, store: ShardStore) -> Ledger:
        """The given ledger shards overlaid by the shards this store holds."""
        return Ledger(store, self.ledger_table())
