"""Resolving reported clicks back to the users that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.schema import CLICK, USER


def reported_users(history: DataFrame, reported_clicks: DataFrame) -> DataFrame:
    """Every non-NULL user ever seen with one of the reported click ids.

    ``history`` is the raw union of all sources over all time (no window and no
    placeholder filter); ``reported_clicks`` has a ``gclid`` column. A user who
    merely shares a reported click is recorded, and a NULL click reports nobody.
    Only two columns of the history are read; the click set is deduplicated
    before the semi-join so Spark can broadcast it when it is small.
    """
    clicks = (
        reported_clicks.where(F.col("gclid").isNotNull())
        .select(F.col("gclid").alias(CLICK))
        .distinct()
    )
    return (
        history.select(USER, CLICK)
        .where(F.col(USER).isNotNull() & F.col(CLICK).isNotNull())
        .join(clicks, CLICK, "left_semi")
        .select(USER)
        .distinct()
    )
