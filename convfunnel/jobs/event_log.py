"""One stored event log, divided by event day, that grows by the rows written each day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.functions.time import parse_day
from convfunnel.jobs.inputs import Inputs
from convfunnel.schema import CONVERSION_LOG_TYPES, DEFAULT_RULES, MODIFIED, SOURCE, TS
from convfunnel.sources.conversions import valid_user
from convfunnel.sources.store import PartedTable, ShardStore

ARRIVAL_DAY, EVENT_DAY = "arrival_day", "event_day"
STORED_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE, T.StringType()),
        T.StructField(EVENT_DAY, T.DateType()),
        *(T.StructField(c, t) for c, t in CONVERSION_LOG_TYPES.items()),
    ]
)


def stored_log(store: ShardStore) -> PartedTable:
    """A part holds the rows written on one day, its files those of one event day."""
    return PartedTable(store.spark, f"{store.root}/event_log", ARRIVAL_DAY, within=EVENT_DAY)


def ingest_event_log(spark: SparkSession, tables_dir: str, last: str | None = None, at_once: int = 31) -> DataFrame:
    """Add the rows of every arrival day after the log's newest one, up to ``last``; returns the whole log.

    Arrival days are taken in order, up to ``at_once`` in one write, and each is added as a
    whole or not at all. So call this for days that have ended. All rows of the four
    logs stay, copies and rows without a valid user included; a late row goes to its own event day.
    """
    inputs = Inputs(spark, tables_dir)
    log = stored_log(inputs.store("ingest_event_log"))
    rows = inputs.log(list(CONVERSION_LOG_TYPES), with_source=True)
    arrival = F.date_format(MODIFIED, "yyyyMMdd")
    days = sorted(row[0] for row in inputs.log([MODIFIED], with_source=False).select(arrival).distinct().collect())
    newest = max(log.parts(), default="")
    days = [day for day in days if day > newest and (last is None or day <= last)]
    for i in range(0, len(days), at_once):
        some = days[i : i + at_once]
        ended = F.lit(parse_day(some[-1]) + timedelta(days=1))
        written = rows.where((F.col(MODIFIED) >= F.lit(parse_day(some[0]))) & (F.col(MODIFIED) < ended))
        divided = written.withColumns({ARRIVAL_DAY: arrival, EVENT_DAY: F.to_date(TS)})
        log.replace_parts(divided.repartition(ARRIVAL_DAY, EVENT_DAY), some)
    return log.read(STORED_SCHEMA).select(*STORED_SCHEMA.names)


def window_events(store: ShardStore, day: str, lookback: timedelta = DEFAULT_RULES.lookback) -> DataFrame:
    """Stored rows of valid users that the run of ``day`` needs; only the window's event days are opened."""
    first, last = (parse_day(day) - lookback).date(), parse_day(day).date()
    rows = stored_log(store).read(STORED_SCHEMA)
    return rows.where(F.col(EVENT_DAY).between(F.lit(first), F.lit(last)) & valid_user())
