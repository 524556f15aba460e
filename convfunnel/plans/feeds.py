"""Feed A (primary clicks), feed B (merged click ids) and the ledger update.

Feed A: click ids and activation times of repeat-activated users that no
earlier ledger shard reported. Feed B: the latest time per primary or
secondary click id of all repeat-activated users, with constant conversion
fields; it ignores the ledger. The ledger shard of a day: every user ever seen
with a click that feed A reports that day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.functions.time import epoch_micros, format_at_offset
from convfunnel.operators.funnel import (
    USER_KEYS,
    attribute_clicks,
    repeat_activations,
    trailing_window,
)
from convfunnel.operators.ledger import reported_users
from convfunnel.operators.secondary import extract_secondary_click_ids, latest_per_click
from convfunnel.operators.suppression import suppress_reported
from convfunnel.schema import (
    DEFAULT_RULES,
    MERGED_CONVERSION_NAME,
    MERGED_TIME_OFFSET_HOURS,
    FunnelRules,
)


@dataclass
class DayFunnel:
    """The shared part of both feeds for one run day."""

    window: DataFrame
    activations: DataFrame  # user_id, anchor, activated_at
    clicks: DataFrame  # user_id, click, activated_at


def day_funnel(events: DataFrame, day: str, rules: FunnelRules = DEFAULT_RULES) -> DayFunnel:
    window = trailing_window(events, day, rules.lookback)
    activations = repeat_activations(window, rules)
    return DayFunnel(window, activations, attribute_clicks(window, activations))


def primary_feed_rows(
    clicks: DataFrame, ledger_before: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Feed A rows from attributed clicks: suppressed users out, then the user dropped.

    Two users with the same click and instant give two equal rows. ``by`` keeps
    leading columns such as ``run_day``.
    """
    kept = clicks if ledger_before is None else suppress_reported(clicks, ledger_before)
    return kept.select(
        *by, F.col("click").alias("gclid"), epoch_micros("activated_at").alias("timestampMicros")
    )


def primary_click_feed(
    events: DataFrame,
    ledger_before: DataFrame | None,
    day: str,
    rules: FunnelRules = DEFAULT_RULES,
) -> DataFrame:
    """Feed A for ``day`` from a consolidated event log and the shards dated before it."""
    return primary_feed_rows(day_funnel(events, day, rules).clicks, ledger_before)


def merged_feed_rows(
    latest: DataFrame,
    by: Sequence[str] = (),
    name: str = MERGED_CONVERSION_NAME,
    offset_hours: int = MERGED_TIME_OFFSET_HOURS,
) -> DataFrame:
    """Feed B rows from latest times per id: constant name, time at a fixed offset.

    Formatting comes after the maximum: at a fixed offset the latest formatted
    time equals the formatted latest time, and a string maximum would force a
    sort-based aggregate.
    """
    return latest.select(
        *by,
        F.col("click_id").alias("Microsoft_Click_ID"),
        F.lit(name).alias("Conversion_Name"),
        format_at_offset("latest_at", offset_hours).alias("Conversion_Time"),
        F.lit(None).cast(T.DoubleType()).alias("Conversion_Value"),
        F.lit(None).cast(T.StringType()).alias("Conversion_Currency"),
    )


def merged_latest(funnel: DayFunnel, keys: Sequence[str] = USER_KEYS) -> DataFrame:
    secondary = extract_secondary_click_ids(funnel.window, funnel.activations, keys)
    by = [k for k in keys if k not in USER_KEYS]
    return latest_per_click(funnel.clicks, secondary, by)


def merged_click_feed(events: DataFrame, day: str, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Feed B for ``day``; no ledger applies."""
    return merged_feed_rows(merged_latest(day_funnel(events, day, rules)))


def ledger_update(history: DataFrame, feed_a: DataFrame) -> DataFrame:
    """The ledger shard for a day: users ever seen with a click of that day's feed A."""
    return reported_users(history, feed_a)
