"""Hourly event counts per source and activity, with a lateness limit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.functions.time import epoch_micros
from convfunnel.schema import ACTIVITY, MODIFIED, SOURCE, TS


def hourly_counts(stream: DataFrame, lateness: timedelta = timedelta(hours=48)) -> DataFrame:
    """Per (source, UTC hour, activity): rows written within ``lateness`` after the
    hour ended (``events``), and later ones (``late_dropped``).

    Lateness is judged on each row's own write time, so the counts do not depend
    on the order in which files arrive. The aggregation state holds one row per
    group, which grows with the hours covered, not with the data volume.
    """
    hour = F.date_trunc("hour", F.col(TS))
    limit = epoch_micros(hour) + F.lit((timedelta(hours=1) + lateness) // timedelta(microseconds=1))
    on_time = epoch_micros(MODIFIED) <= limit
    return (
        stream.where(F.col(TS).isNotNull())
        .groupBy(SOURCE, hour.alias("hour"), ACTIVITY)
        .agg(
            F.count(F.when(on_time, 1)).alias("events"),
            F.count(F.when(~on_time | F.col(MODIFIED).isNull(), 1)).alias("late_dropped"),
        )
    )
