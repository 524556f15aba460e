"""Secondary click ids parsed from request strings, and the merged latest-time set."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.functions.clicks import secondary_click_id
from convfunnel.operators.funnel import DAY_USER_KEYS, FIRST_RUN, LAST_RUN, RUN_DAY, USER_KEYS
from convfunnel.schema import DEFAULT_RULES, REQUEST, TS, USER


def extract_secondary_click_ids(
    window: DataFrame, activations: DataFrame, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Parsed ids of every window row of an activated key, with that row's own time.

    Rows before the sign-up and of any activity count; rows without an id are
    dropped, repeats stay. The parse runs before the semi-join so that only
    rows carrying an id are shuffled. Returns ``keys..., msclkid, ts``.
    """
    parsed = (
        window.select(*keys, TS, secondary_click_id(REQUEST).alias("msclkid"))
        .where(F.col("msclkid").isNotNull())
    )
    return parsed.join(activations.select(*keys), list(keys), "left_semi").select(
        *keys, "msclkid", F.col(TS).alias("ts")
    )


def secondary_ids_by_run_day(
    events: DataFrame, activations: DataFrame, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """What :func:`extract_secondary_click_ids` gives for each run day: ``run_day, user_id, msclkid, ts``.

    ``events`` come from :func:`~convfunnel.operators.funnel.events_with_run_days`. An
    event that counts for a run day has its last one at most ``lookback`` later, so
    activations are joined by user and last run day: each event is shuffled once, and
    no user's events gather in one task.
    """
    parsed = (
        events.select(USER, TS, secondary_click_id(REQUEST).alias("msclkid"), FIRST_RUN, LAST_RUN)
        .where(F.col("msclkid").isNotNull())
    )
    day = F.unix_date(F.to_date(RUN_DAY, "yyyyMMdd"))
    last_runs = F.explode(F.sequence(day, day + F.lit(lookback.days)))
    activated = activations.select(*DAY_USER_KEYS, day.alias("_day"), last_runs.alias(LAST_RUN))
    return (
        parsed.join(activated, [USER, LAST_RUN])
        .where(F.col(FIRST_RUN) <= F.col("_day"))
        .select(*DAY_USER_KEYS, "msclkid", F.col(TS).alias("ts"))
    )


def latest_per_click(
    clicks: DataFrame, secondary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Latest time per id over attribution clicks and secondary ids, as one bag.

    All NULL ids form one group. ``by`` adds leading grouping columns, e.g.
    ``run_day``. Returns ``by..., click_id, latest_at``.
    """
    primary = clicks.select(*by, F.col("click").alias("click_id"), F.col("activated_at").alias("t"))
    parsed = secondary.select(*by, F.col("msclkid").alias("click_id"), F.col("ts").alias("t"))
    return (
        primary.unionByName(parsed)
        .groupBy(*by, "click_id")
        .agg(F.max("t").alias("latest_at"))
    )
