"""The repeat-activation funnel: window, anchors, follow-ups, activations, clicks.

One monitoring account can hold a large share of all rows, so no step gathers a
user's rows in one task: aggregates combine map-side, publishes are summed per
hour before they are joined by user, and raw rows are only joined by user and
time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convfunnel.functions.time import day_bounds, micros_between, parse_day
from convfunnel.schema import ACTIVITY, CLICK, DATE, DEFAULT_RULES, TS, USER, FunnelRules

RUN_DAY = "run_day"
# First and last run day, as days since 1970, that an event counts for.
FIRST_RUN, LAST_RUN = "first_run", "last_run"
USER_KEYS: tuple[str, ...] = (USER,)
DAY_USER_KEYS: tuple[str, ...] = (RUN_DAY, USER)

_DAY_MICROS = 86_400 * 1_000_000


def in_window(day: str, lookback: timedelta = DEFAULT_RULES.lookback) -> Column:
    """``D - lookback <= ts <= D``; a NULL time is outside."""
    lo, hi = day_bounds(day, lookback)
    return F.col(TS).between(lo, hi)


def trailing_window(
    events: DataFrame, day: str, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """The run day's slice of the event log, both bounds included.

    The bounds fold to literals, so the range reaches the Parquet scan.
    """
    return events.where(in_window(day, lookback))


def _epoch_day(day: str) -> int:
    return (parse_day(day).date() - parse_day("19700101").date()).days


def events_with_run_days(
    events: DataFrame, first: str, last: str, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Each event once, with the first and last run day of ``[first, last]`` whose window holds it.

    A row at time ``t`` belongs to the run days ``D`` with ``t <= D <= t + lookback``,
    at most ``lookback + 1`` days in a row. Only rows inside the span of all windows are read.
    """
    lo, _ = day_bounds(first, lookback)
    _, hi = day_bounds(last, lookback)
    span = events.where(F.col(TS).between(lo, hi))
    micros = F.unix_micros(F.col(TS))
    lookback_micros = lookback // timedelta(microseconds=1)
    # Earliest run day: the first midnight at or after t; latest: the last midnight
    # at or before t + lookback. Both clipped to the requested range.
    lo_day = F.greatest(F.ceil(micros / F.lit(float(_DAY_MICROS))).cast("int"), F.lit(_epoch_day(first)))
    hi_day = F.least(
        F.floor((micros + F.lit(lookback_micros)) / F.lit(float(_DAY_MICROS))).cast("int"),
        F.lit(_epoch_day(last)),
    )
    return span.where(lo_day <= hi_day).withColumns({FIRST_RUN: lo_day, LAST_RUN: hi_day})


def _per_run_day(df: DataFrame) -> DataFrame:
    """Each row once per run day that it counts for, with ``run_day`` (yyyyMMdd)."""
    days = F.sequence(F.date_from_unix_date(FIRST_RUN), F.date_from_unix_date(LAST_RUN))
    exploded = df.withColumn("_run_date", F.explode(days)).drop(FIRST_RUN, LAST_RUN)
    return exploded.withColumn(RUN_DAY, F.date_format("_run_date", "yyyyMMdd")).drop("_run_date")


def window_for_days(
    events: DataFrame, first: str, last: str, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Each event once per run day of ``[first, last]`` whose window holds it, with ``run_day``."""
    return _per_run_day(events_with_run_days(events, first, last, lookback))


def for_run_days(events: DataFrame, days: Sequence[str]) -> DataFrame:
    """The events of :func:`events_with_run_days` that count for at least one of ``days``."""
    numbers = [_epoch_day(day) for day in days]
    if max(numbers) - min(numbers) < len(set(numbers)):  # no gaps
        return events.where((F.col(FIRST_RUN) <= max(numbers)) & (F.col(LAST_RUN) >= min(numbers)))
    return events.where(F.exists(F.sequence(FIRST_RUN, LAST_RUN), lambda day: day.isin(numbers)))


def _counts_for_run_day() -> Column:
    return F.unix_date(F.to_date(RUN_DAY, "yyyyMMdd")).between(F.col(FIRST_RUN), F.col(LAST_RUN))


def signup_anchors(
    window: DataFrame, rules: FunnelRules = DEFAULT_RULES, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Earliest sign-up per key inside the window: ``keys..., anchor``."""
    return (
        window.where(F.col(ACTIVITY) == F.lit(rules.signup_activity))
        .groupBy(*keys)
        .agg(F.min(TS).alias("anchor"))
    )


def _hour(column: str) -> Column:
    return F.floor(F.unix_micros(column) / F.lit(3_600_000_000)).cast("int")


def _publish_summary() -> tuple[Column, ...]:
    return (
        F.min(TS).alias("first_publish"),
        F.max(TS).alias("last_publish"),
        F.count(DATE).alias("dated"),
        F.count(F.lit(1)).alias("publishes"),
    )


def publish_stats(
    window: DataFrame,
    anchors: DataFrame,
    rules: FunnelRules = DEFAULT_RULES,
    keys: Sequence[str] = USER_KEYS,
) -> DataFrame:
    """Qualifying publishes (strictly after the anchor) summarised per key.

    Returns ``keys..., anchor, first_publish, last_publish, dated, publishes``
    where ``dated`` counts rows with a non-NULL conversion date and
    ``publishes`` counts all qualifying rows, repeats included. Publishes are
    summed per hour before the join, which then gets at most one row per key and
    hour of the window, however many publishes a user has.
    """
    publishes = window.where(F.col(ACTIVITY) == F.lit(rules.publish_activity)).select(
        *keys, TS, DATE, _hour(TS).alias("_hour")
    )
    summary = _publish_summary()
    anchor_hours = anchors.withColumn("_anchor_hour", _hour("anchor"))
    # Hours after the anchor's hour count whole; only that hour needs its rows one by one.
    later = (
        publishes.groupBy(*keys, "_hour")
        .agg(*summary)
        .join(anchor_hours, list(keys))
        .where(F.col("_hour") > F.col("_anchor_hour"))
    )
    same_hour = (
        publishes.join(anchor_hours.withColumnRenamed("_anchor_hour", "_hour"), [*keys, "_hour"])
        .where(F.col(TS) > F.col("anchor"))
        .groupBy(*keys, "_hour", "anchor")
        .agg(*summary)
    )
    columns = [*keys, "anchor", "first_publish", "last_publish", "dated", "publishes"]
    return (
        later.select(*columns)
        .unionByName(same_hour.select(*columns))
        .groupBy(*keys)
        .agg(
            F.min("anchor").alias("anchor"),
            F.min("first_publish").alias("first_publish"),
            F.max("last_publish").alias("last_publish"),
            F.sum("dated").alias("dated"),
            F.sum("publishes").alias("publishes"),
        )
    )


def followup_summary(stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Keys with at least ``min_count`` dated qualifying publishes."""
    return stats.where(F.col("dated") >= F.lit(rules.min_count))


def activated(stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Keys whose last qualifying publish is strictly more than ``min_gap`` after the first."""
    gap = rules.min_gap // timedelta(microseconds=1)
    return followup_summary(stats, rules).where(
        micros_between("last_publish", "first_publish") > F.lit(gap)
    )


def repeat_activations(
    window: DataFrame, rules: FunnelRules = DEFAULT_RULES, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Activated keys with ``anchor`` and ``activated_at`` (the last qualifying publish)."""
    stats = publish_stats(window, signup_anchors(window, rules, keys), rules, keys)
    return activated(stats, rules).select(
        *keys, "anchor", F.col("last_publish").alias("activated_at")
    )


def attribute_clicks(
    window: DataFrame, activations: DataFrame, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Distinct click ids of every window event at the activation instant.

    Any activity counts and a NULL click is a value of its own. The join key is
    ``(keys, time)``, so even a very heavy user's rows spread over partitions.
    Returns ``keys..., click, activated_at``.
    """
    instants = activations.select(*keys, F.col("activated_at").alias(TS))
    return (
        window.select(*keys, TS, CLICK)
        .join(instants, [*keys, TS])
        .select(*keys, F.col(CLICK).alias("click"), F.col(TS).alias("activated_at"))
        .distinct()
    )


def activations_by_run_day(events: DataFrame, days: Sequence[str], rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """What :func:`repeat_activations` gives for each of ``days``: ``run_day, user_id, activated_at``.

    ``events`` come from :func:`events_with_run_days`. They are shuffled once each, not once
    per run day: only a user's sign-ups and hourly sums meet all its run days, in one task
    that gets at most a few rows per hour of the range.
    """
    events = for_run_days(events, days)
    runs = [FIRST_RUN, LAST_RUN]
    signups = events.where(F.col(ACTIVITY) == F.lit(rules.signup_activity))
    earliest = signups.groupBy(USER, *runs).agg(F.min(TS).alias("anchor")).repartition(USER)
    anchors = _per_run_day(earliest).where(F.col(RUN_DAY).isin(list(days))).groupBy(*DAY_USER_KEYS).agg(F.min("anchor").alias("anchor"))
    anchors = anchors.withColumn("_anchor_hour", _hour("anchor"))
    publishes = events.where(F.col(ACTIVITY) == F.lit(rules.publish_activity)).select(USER, TS, DATE, *runs, _hour(TS).alias("_hour"))
    hourly = publishes.groupBy(USER, "_hour", *runs).agg(*_publish_summary())
    # Of the anchor's own hour only the publishes after the anchor count. Their sums are for
    # one run day, and pass as the next hour's, so that they join the later hours.
    run_day = F.unix_date(F.to_date(RUN_DAY, "yyyyMMdd"))
    same_hour = (
        publishes.join(anchors.withColumnRenamed("_anchor_hour", "_hour"), [USER, "_hour"])
        .where(_counts_for_run_day() & (F.col(TS) > F.col("anchor")))
        .groupBy(USER, (F.col("_hour") + 1).alias("_hour"), run_day.alias(FIRST_RUN), run_day.alias(LAST_RUN))
        .agg(*_publish_summary())
    )
    stats = (
        hourly.unionByName(same_hour)
        .join(anchors, USER)
        .where(_counts_for_run_day() & (F.col("_hour") > F.col("_anchor_hour")))
        .groupBy(*DAY_USER_KEYS)
        .agg(F.min("first_publish").alias("first_publish"), F.max("last_publish").alias("last_publish"), F.sum("dated").alias("dated"))
    )
    return activated(stats, rules).select(*DAY_USER_KEYS, F.col("last_publish").alias("activated_at"))


def clicks_by_run_day(events: DataFrame, activations: DataFrame) -> DataFrame:
    """What :func:`attribute_clicks` gives for each run day: ``run_day, user_id, click, activated_at``.

    ``events`` come from :func:`events_with_run_days` and are shuffled once each.
    """
    instants = activations.select(*DAY_USER_KEYS, F.col("activated_at").alias(TS))
    return (
        events.select(USER, TS, CLICK, FIRST_RUN, LAST_RUN)
        .join(instants, [USER, TS])
        .where(_counts_for_run_day())
        .select(*DAY_USER_KEYS, F.col(CLICK).alias("click"), F.col(TS).alias("activated_at"))
        .distinct()
    )
