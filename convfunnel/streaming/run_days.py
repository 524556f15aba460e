"""Closing run days as the conversion log streams in.

Run day ``D`` closes at its scheduled start (``D`` 19:00 UTC). A row is visible
to ``D`` when it was written by then. Each micro-batch is staged as a table
(keyed by batch id, so a replayed batch overwrites itself). The arrival
watermark is the newest write time that every region has reached, so a late
region holds days open, and every day whose close time it has passed is closed
by a batch computation over the staged rows visible to it. A closed day's output
shard doubles as the record that it is closed, so a restarted query neither
repeats nor skips a day. Days still open when the input ends are only
provisional: they are returned, but not recorded as closed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.functions.time import parse_day
from convfunnel.operators.funnel import FIRST_RUN, LAST_RUN
from convfunnel.schema import MODIFIED, REGIONS, RUN_START_UTC_HOUR, SOURCE, TS
from convfunnel.sources.store import path_exists

EVENT_DAY = "event_day"


def close_time(day: str) -> datetime:
    return parse_day(day) + timedelta(hours=RUN_START_UTC_HOUR)


def visible_to_run_day(run_day_col: str = "run_day") -> F.Column:
    """``write time <= run_day 19:00 UTC`` for a ``yyyyMMdd`` run-day column."""
    close = F.to_timestamp(F.concat(F.col(run_day_col), F.lit(f"{RUN_START_UTC_HOUR:02d}")), "yyyyMMddHH")
    return F.col(MODIFIED) <= close


def written_in_time(events: DataFrame) -> DataFrame:
    """Events with the span of their run days cut to those that start after the row was written."""
    day, start = 86_400 * 1_000_000, RUN_START_UTC_HOUR * 3_600_000_000
    first = F.ceil((F.unix_micros(MODIFIED) - F.lit(start)) / F.lit(float(day))).cast("int")
    seen = events.where(F.col(MODIFIED).isNotNull()).withColumn(FIRST_RUN, F.greatest(FIRST_RUN, first))
    return seen.where(F.col(FIRST_RUN) <= F.col(LAST_RUN))


class DayCloser:
    """``foreachBatch`` handler that stages rows and closes run days in order.

    ``close(days, staged)`` computes and writes the outputs of ``days`` (in
    date order) from ``staged``, the rows staged so far; ``closed_days()``
    lists the days already closed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        days: Sequence[str],
        close: Callable[[list[str], DataFrame], None],
        closed_days: Callable[[], list[str]],
        stream_schema: T.StructType,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.days = list(days)
        self.close = close
        self.closed_days = closed_days
        self.schema = T.StructType(
            [T.StructField("batch_id", T.LongType())]
            + list(stream_schema.fields)
            + [T.StructField(EVENT_DAY, T.StringType())]
        )

    @property
    def staged_path(self) -> str:
        return f"{self.root}/staged"

    @property
    def marks_path(self) -> str:
        return f"{self.root}/watermarks"

    def staged(self) -> DataFrame:
        """Every staged row; ``event_day`` partitions let a day's window prune the rest."""
        if not path_exists(self.spark, self.staged_path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.staged_path)

    def watermark(self) -> datetime | None:
        if not path_exists(self.spark, self.marks_path):
            return None
        marks = self.spark.read.parquet(self.marks_path).groupBy(SOURCE).agg(F.max("mark").alias("mark"))
        row = marks.where(F.col("mark").isNotNull()).agg(
            F.count(F.lit(1)).alias("regions"),
            F.date_format(F.min("mark"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m"),
        ).first()
        if row["regions"] < len(REGIONS):
            return None
        return datetime.strptime(row["m"], "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn(EVENT_DAY, F.date_format(F.col(TS), "yyyyMMdd"))
        staged.write.mode("overwrite").partitionBy(EVENT_DAY).parquet(
            f"{self.staged_path}/batch_id={batch_id}"
        )
        batch.groupBy(SOURCE).agg(F.max(MODIFIED).alias("mark")).write.mode("overwrite").parquet(
            f"{self.marks_path}/batch_id={batch_id}"
        )
        mark = self.watermark()
        if mark is not None:
            self._close_until(mark)

    def _close_until(self, mark: datetime) -> None:
        due = [d for d in self.open_days() if close_time(d) <= mark]
        if due:
            self.close(due, self.staged())

    def open_days(self) -> list[str]:
        closed = set(self.closed_days())
        return [d for d in self.days if d not in closed]


def staged_window_rows(staged: DataFrame, days: Sequence[str], lookback: timedelta) -> DataFrame:
    """Staged rows whose event day can fall in the window of one of ``days``."""
    lo = (parse_day(min(days)) - lookback).strftime("%Y%m%d")
    hi = max(days)
    return staged.where(F.col(EVENT_DAY).between(lo, hi))

