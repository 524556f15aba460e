"""Many run days in one job, with the ledger folded forward a day at a time.

Everything that does not depend on the ledger is computed once for the whole
range: each event carries the span of the (at most eight) run days whose window
holds it, and the funnel is summed per ``(run_day, user_id)``. Only the
suppression is sequential: the users of day ``D``'s feed A enter the ledger
and suppress all later days. That fold runs on the small per-day candidate
sets, each step written before the next so a stop loses at most one day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convfunnel.operators import funnel as fn
from convfunnel.operators.secondary import latest_per_click, secondary_ids_by_run_day
from convfunnel.plans import feeds
from convfunnel.schema import (
    CLICK,
    DAY_COLUMN,
    DEFAULT_RULES,
    FEED_A_SCHEMA,
    FEED_B_SCHEMA,
    LEDGER_SCHEMA,
    USER,
    FunnelRules,
)
from convfunnel.sources.store import Ledger, ShardStore, path_exists

FEED_A = "feed_a"
FEED_B = "feed_b"


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and read it back: cuts lineage and survives lost executors."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_day(spark: SparkSession, df: DataFrame, path: str, day: str) -> DataFrame:
    """One ``run_day`` partition of a table written by :func:`materialize`."""
    part = f"{path}/{fn.RUN_DAY}={day}"
    if not path_exists(spark, part):
        return spark.createDataFrame([], df.drop(fn.RUN_DAY).schema)
    return spark.read.schema(df.drop(fn.RUN_DAY).schema).parquet(part)


@dataclass
class RangeFunnel:
    """Per-day funnel results of a range, written under ``work``."""

    events: DataFrame  # each event once, with its first and last run day
    activations: DataFrame  # run_day, user_id
    clicks: DataFrame  # run_day, user_id, click, activated_at


def range_funnel(
    events: DataFrame, days: Sequence[str], work: str, rules: FunnelRules = DEFAULT_RULES
) -> RangeFunnel:
    """Attributed clicks of every one of ``days``, written once.

    Every activated user has a row at its activation instant, so the
    activations are the distinct ``(run_day, user)`` of the clicks.
    """
    events = fn.for_run_days(fn.events_with_run_days(events, min(days), max(days), rules.lookback), days)
    acts = fn.activations_by_run_day(events, days, rules)
    clicks = materialize(fn.clicks_by_run_day(events, acts), f"{work}/clicks", [fn.RUN_DAY])
    return RangeFunnel(events, clicks.select(*fn.DAY_USER_KEYS).distinct(), clicks)


def range_merged_feed(funnel: RangeFunnel) -> DataFrame:
    """Feed B rows of every day of the range, with ``run_day``."""
    secondary = secondary_ids_by_run_day(funnel.events, funnel.activations)
    latest = latest_per_click(funnel.clicks, secondary, by=[fn.RUN_DAY])
    return feeds.merged_feed_rows(latest, by=[fn.RUN_DAY])


def click_users(history: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct ``(click, user)`` pairs of all history for the candidate clicks of a range.

    Each day's ledger update then reads this small table instead of all history.
    """
    candidates = clicks.where(F.col("click").isNotNull()).select(F.col("click").alias(CLICK)).distinct()
    return (
        history.select(USER, CLICK)
        .where(F.col(USER).isNotNull() & F.col(CLICK).isNotNull())
        .join(candidates, CLICK, "left_semi")
        .distinct()
    )


def fold_ledger(
    store: ShardStore,
    ledger: Ledger,
    days: Sequence[str],
    day_clicks: Callable[[str], DataFrame],
    day_click_users: Callable[[str], DataFrame],
    after_day: Callable[[str, DataFrame], None] | None = None,
) -> None:
    """For each day in order: feed A against the ledger before it, then its ledger shard.

    ``day_clicks(D)`` gives the attributed clicks of ``D`` and
    ``day_click_users(D)`` the ``(click, user)`` pairs a ledger update of ``D``
    may use. Feed A is written first and the ledger shard is computed from the
    written feed, as the daily run does.
    """
    for day in days:
        feed = feeds.primary_feed_rows(day_clicks(day), ledger.before(day))
        store.write_shard(feed, FEED_A, day, FEED_A_SCHEMA)
        written = store.read_shard(FEED_A, day, FEED_A_SCHEMA)
        reported = (
            written.where(F.col("gclid").isNotNull()).select(F.col("gclid").alias(CLICK)).distinct()
        )
        users = day_click_users(day).join(reported, CLICK, "left_semi").select(USER).distinct()
        ledger.write(users, day)
        if after_day is not None:
            after_day(day, written.drop(DAY_COLUMN))


def feed_a_rows(store: ShardStore, days: Sequence[str]) -> DataFrame:
    """Feed A shards of ``days`` with their run day."""
    return (
        store.read(FEED_A, FEED_A_SCHEMA, days)
        .select(F.col(DAY_COLUMN).alias(fn.RUN_DAY), "gclid", "timestampMicros")
    )


def feed_b_rows(store: ShardStore, days: Sequence[str]) -> DataFrame:
    cols = [f.name for f in FEED_B_SCHEMA.fields]
    return (
        store.read(FEED_B, FEED_B_SCHEMA, days)
        .select(F.col(DAY_COLUMN).alias(fn.RUN_DAY), *cols)
    )


def write_shards_by_day(
    store: ShardStore, table: str, rows: DataFrame, days: Sequence[str], schema
) -> None:
    """Replace the shards of all ``days`` from ``rows`` (with ``run_day``) at once."""
    store.write_shards(rows.withColumnRenamed(fn.RUN_DAY, DAY_COLUMN), table, days, schema)


def solve_suppression(
    prior: DataFrame,
    clicks: DataFrame,
    pairs: DataFrame,
    work: str,
    max_rounds: int,
    visible: Callable[[], "F.Column"] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Which candidates of every day a sequential ledger fold suppresses, all days at once.

    ``prior`` holds ledger rows (``user_id, partition_day``) from outside the
    range, ``clicks`` the attributed clicks of every range day (``run_day,
    user_id, click, activated_at``) and ``pairs`` the ``(click, user)`` pairs of
    history (optionally with ``first_written`` and a ``visible`` predicate over
    ``run_day`` and ``first_written``).

    A candidate of day ``D`` is suppressed when its user is in a prior shard
    dated before ``D`` or in the ledger shard of an earlier range day, and the
    shard of day ``d`` is every user sharing a non-NULL click with the
    unsuppressed candidates of ``d``. Influence only flows to later days, so
    these equations have one solution; iterating them for all days together
    reaches it after as many rounds as the longest chain of cross-day effects
    (usually two or three, never more than the number of days plus one), each
    round a few jobs over the small candidate tables. Returns ``(suppressed,
    shards)``: ``run_day, user_id`` pairs.
    """
    users = materialize(clicks.select(fn.RUN_DAY, USER).distinct(), f"{work}/candidates")
    prior_users = prior.select(USER, F.col(DAY_COLUMN).alias("_shard_day"))

    def suppressed_by(shards: DataFrame) -> DataFrame:
        return (
            users.join(shards, USER)
            .where(F.col("_shard_day") < F.col(fn.RUN_DAY))
            .select(fn.RUN_DAY, USER)
            .distinct()
        )

    suppressed = materialize(suppressed_by(prior_users), f"{work}/suppressed-0")
    shards = None
    for round_no in range(1, max_rounds + 1):
        kept = clicks.join(suppressed, [fn.RUN_DAY, USER], "left_anti")
        reported = kept.where(F.col("click").isNotNull()).select(fn.RUN_DAY, F.col("click").alias(CLICK)).distinct()
        joined = reported.join(pairs, CLICK)
        if visible is not None:
            joined = joined.where(visible())
        shards = materialize(joined.select(fn.RUN_DAY, USER).distinct(), f"{work}/shards-{round_no}")
        ledger_rows = prior_users.unionByName(shards.select(USER, F.col(fn.RUN_DAY).alias("_shard_day")))
        updated = materialize(suppressed_by(ledger_rows), f"{work}/suppressed-{round_no}")
        # Settled when no pair is in exactly one of the two sets (one job).
        a = updated.withColumn("_new", F.lit(True))
        b = suppressed.withColumn("_old", F.lit(True))
        same = (
            a.join(b, [fn.RUN_DAY, USER], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
            .isEmpty()
        )
        suppressed = updated
        if same:
            return suppressed, shards
    raise RuntimeError(f"ledger suppression did not settle within {max_rounds} rounds")


def run_range(
    store: ShardStore,
    ledger: Ledger,
    days: Sequence[str],
    clicks: DataFrame,
    pairs: DataFrame,
    work: str,
    visible: Callable[[], "F.Column"] | None = None,
) -> None:
    """Feed A and ledger shards of ``days`` as a sequential daily fold would write them."""
    prior = materialize(ledger.outside(days), f"{work}/prior")
    suppressed, shards = solve_suppression(prior, clicks, pairs, work, len(days) + 1, visible)
    kept = clicks.join(suppressed, [fn.RUN_DAY, USER], "left_anti")
    feed = feeds.primary_feed_rows(kept, None, by=[fn.RUN_DAY])
    write_shards_by_day(store, FEED_A, feed, days, FEED_A_SCHEMA)
    write_shards_by_day(store, Ledger.TABLE, shards, days, LEDGER_SCHEMA)
