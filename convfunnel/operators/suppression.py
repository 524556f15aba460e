"""Leaving out users that an earlier ledger shard already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.schema import USER


def suppress_reported(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of ``df`` whose user is in no ledger row (exact match).

    NULL ledger users match nothing. The ledger grows with every run day, and
    an anti-join can only broadcast its right side, so a direct anti-join
    against the ledger would shuffle the whole ledger once it outgrows the
    broadcast threshold. Instead the ledger is first semi-joined with the
    distinct users of ``df`` (the small side, which Spark broadcasts when its
    size allows), leaving at most one row per candidate user; the anti-join
    then runs against that small set.
    """
    candidates = df.select(USER).where(F.col(USER).isNotNull()).distinct()
    hits = ledger.select(USER).join(candidates, USER, "left_semi").distinct()
    return df.join(hits, USER, "left_anti")


def suppress_reported_strict(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """``user NOT IN (ledger users)`` with SQL's null semantics.

    A single NULL ledger user makes the predicate unknown for every row, so the
    result is empty; otherwise this equals :func:`suppress_reported`. The NULL
    test is a one-row probe (``limit(1)``), so only a bounded side is broadcast.
    """
    has_null = F.broadcast(ledger.where(F.col(USER).isNull()).select(F.lit(1).alias("_n")).limit(1))
    return suppress_reported(df, ledger).join(has_null, how="left_anti")

