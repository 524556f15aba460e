"""Funnel analytics: how users move through the repeat-activation test, per day or range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convfunnel.functions.time import day_bounds, epoch_micros, format_at_offset, hours_between
from convfunnel.operators import funnel as fn
from convfunnel.operators.suppression import suppress_reported
from convfunnel.schema import (
    ACTIVITY,
    DAY_COLUMN,
    DEFAULT_RULES,
    MERGED_TIME_OFFSET_HOURS,
    SOURCE,
    TS,
    USER,
    FunnelRules,
)


def activation_latency(stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Hours from sign-up to first and to last qualifying publish, per activated key."""
    acts = fn.activated(stats, rules)
    keys = [c for c in stats.columns if c in (fn.RUN_DAY, USER)]
    return acts.select(
        *keys,
        "anchor",
        "first_publish",
        F.col("last_publish").alias("activated_at"),
        hours_between("first_publish", "anchor").alias("hours_to_first"),
        hours_between("last_publish", "anchor").alias("hours_to_activation"),
    )


def publish_count_histogram(stats: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """How many activated users made each number of qualifying publishes."""
    return (
        fn.activated(stats, rules)
        .groupBy(F.col("publishes"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def tied_activation_clicks(clicks: DataFrame) -> DataFrame:
    """Activated users with two or more distinct clicks (NULL counts as one) at the instant."""
    return (
        clicks.groupBy(USER)
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.max(F.col("click").isNull()).alias("null_click"),
        )
        .where(F.col("clicks") >= 2)
    )


def secondary_id_collisions(secondary: DataFrame) -> DataFrame:
    """Secondary ids parsed for two or more distinct users."""
    per_user = secondary.groupBy("msclkid", USER).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.groupBy("msclkid")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("rows"))
        .where(F.col("users") >= 2)
    )


def activations_by_region(window: DataFrame, activations: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Per source, the activated users with a publish row there at the activation instant."""
    instants = activations.select(USER, F.col("activated_at").alias(TS))
    return (
        window.where(F.col(ACTIVITY) == F.lit(rules.publish_activity))
        .select(USER, TS, SOURCE)
        .join(instants, [USER, TS])
        .select(SOURCE, USER)
        .distinct()
        .groupBy(SOURCE)
        .agg(F.count(F.lit(1)).alias("users"))
    )


def _ledger_of(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ledger rows of the candidates' users only.

    The semi-join's small side (distinct candidate users) can be broadcast, so
    the ever-growing ledger is scanned rather than shuffled or aggregated whole.
    """
    users = candidates.select(USER).where(F.col(USER).isNotNull()).distinct()
    return ledger.select(USER, DAY_COLUMN).join(users, USER, "left_semi")


def suppressed_activations(activations: DataFrame, ledger_before: DataFrame) -> DataFrame:
    """Activated users an earlier shard already reported, with the first such shard day."""
    firsts = (
        _ledger_of(ledger_before, activations)
        .groupBy(USER)
        .agg(F.min(DAY_COLUMN).alias("first_reported_day"))
    )
    return activations.join(firsts, USER).select(USER, "activated_at", "first_reported_day")


def null_click_activations(clicks: DataFrame, ledger_before: DataFrame) -> DataFrame:
    """Unsuppressed activated users whose only click at the instant is NULL."""
    kept = suppress_reported(clicks, ledger_before)
    return (
        kept.groupBy(USER)
        .agg(F.count("click").alias("non_null"), F.max("activated_at").alias("activated_at"))
        .where(F.col("non_null") == 0)
        .select(USER, "activated_at")
    )


def ledger_overreach(ledger_shard: DataFrame, activations: DataFrame, ledger_before: DataFrame) -> DataFrame:
    """Users a day's ledger shard records without being that day's unsuppressed activations."""
    reported = suppress_reported(activations.select(USER), ledger_before)
    return ledger_shard.select(USER).join(reported, USER, "left_anti")


def feed_b_id_kinds(clicks: DataFrame, secondary: DataFrame) -> DataFrame:
    """Feed B ids by origin: attribution click only, request string only, or both."""
    ids = clicks.select(F.col("click").alias("id"), F.lit(1).alias("p"), F.lit(0).alias("s")).unionByName(
        secondary.select(F.col("msclkid").alias("id"), F.lit(0).alias("p"), F.lit(1).alias("s"))
    )
    flags = ids.groupBy("id").agg(F.max("p").alias("p"), F.max("s").alias("s"))
    kind = F.when((F.col("p") == 1) & (F.col("s") == 1), "both").when(F.col("p") == 1, "primary").otherwise(
        "secondary"
    )
    return flags.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("ids"))


def feed_reconciliation(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Each primary click of feed A with its feed A time and its feed B time (UTC+11 text)."""
    a = (
        feed_a.where(F.col("gclid").isNotNull())
        .groupBy("gclid")
        .agg(F.max("timestampMicros").alias("micros"))
        .select(
            "gclid",
            format_at_offset(F.timestamp_micros("micros"), MERGED_TIME_OFFSET_HOURS).alias("feed_a_time"),
        )
    )
    b = feed_b.where(F.col("Microsoft_Click_ID").isNotNull()).select(
        F.col("Microsoft_Click_ID").alias("gclid"), F.col("Conversion_Time").alias("feed_b_time")
    )
    return a.join(b, "gclid", "left")


def parameter_sweep(
    events: DataFrame,
    day: str,
    lookbacks: Sequence[int] = (3, 7, 14),
    gaps_hours: Sequence[int] = (12, 24, 48),
    min_counts: Sequence[int] = (2, 3),
    rules: FunnelRules = DEFAULT_RULES,
) -> DataFrame:
    """Activated-user counts for every (lookback, gap, repeat count) point, in one pass.

    Each event is tagged with the lookbacks whose window holds it; the funnel is
    grouped by ``(lookback, user)`` once, and the gap and count thresholds are
    evaluated as conditional counts over the per-user summaries.
    """
    lo, hi = day_bounds(day, timedelta(days=max(lookbacks)))
    tagged = events.where(F.col(TS).between(lo, hi))
    reach = F.array(
        *[F.when(F.col(TS) >= day_bounds(day, timedelta(days=lb))[0], F.lit(lb)) for lb in lookbacks]
    )
    tagged = tagged.withColumn("lookback_days", F.explode(F.filter(reach, lambda x: x.isNotNull())))
    keys = ("lookback_days", USER)
    stats = fn.publish_stats(tagged, fn.signup_anchors(tagged, rules, keys), rules, keys)
    span = F.unix_micros("last_publish") - F.unix_micros("first_publish")
    points = []
    for gap in gaps_hours:
        for count in min_counts:
            hit = (F.col("dated") >= count) & (span > F.lit(gap * 3_600 * 1_000_000))
            points.append((gap, count, F.count(F.when(hit, 1)).alias(f"n_{gap}_{count}")))
    per_lookback = stats.groupBy("lookback_days").agg(*[p[2] for p in points])
    spine = events.sparkSession.createDataFrame([(lb,) for lb in lookbacks], "lookback_days int")
    filled = spine.join(per_lookback, "lookback_days", "left")
    stacked = ", ".join(f"{gap}, {count}, coalesce(n_{gap}_{count}, 0L)" for gap, count, _ in points)
    return filled.selectExpr(
        "lookback_days",
        f"stack({len(points)}, {stacked}) as (min_gap_hours, min_count, activated_users)",
    ).select(
        F.col("lookback_days").cast("int"),
        F.col("min_gap_hours").cast("int"),
        F.col("min_count").cast("int"),
        F.col("activated_users").cast("bigint"),
    )


def late_activation_changes(run_time: DataFrame, full: DataFrame) -> DataFrame:
    """Users whose activation differs between the run-time view and the complete data."""
    a = run_time.select(USER, F.col("activated_at").alias("run_time_at"))
    b = full.select(USER, F.col("activated_at").alias("full_at"))
    both = a.join(b, USER, "full_outer")
    change = (
        F.when(F.col("run_time_at").isNull(), "gained")
        .when(F.col("full_at").isNull(), "lost")
        .when(F.col("run_time_at") != F.col("full_at"), "moved")
    )
    return both.select(USER, change.alias("change"), "run_time_at", "full_at").where(
        F.col("change").isNotNull()
    )


def funnel_counts(window_days: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Per run day: distinct users at each step of the funnel."""
    keys = fn.DAY_USER_KEYS
    anchors = fn.signup_anchors(window_days, rules, keys)
    stats = fn.publish_stats(window_days, anchors, rules, keys)
    gap = rules.min_gap // timedelta(microseconds=1)
    window_users = window_days.select(*keys).distinct().groupBy(fn.RUN_DAY).agg(
        F.count(F.lit(1)).alias("window_users")
    )
    signup_users = anchors.groupBy(fn.RUN_DAY).agg(F.count(F.lit(1)).alias("signup_users"))
    repeat = F.col("dated") >= rules.min_count
    act = repeat & ((F.unix_micros("last_publish") - F.unix_micros("first_publish")) > F.lit(gap))
    steps = stats.groupBy(fn.RUN_DAY).agg(
        F.count(F.lit(1)).alias("publish_users"),
        F.count(F.when(repeat, 1)).alias("repeat_users"),
        F.count(F.when(act, 1)).alias("activated_users"),
    )
    return window_users.join(signup_users, fn.RUN_DAY, "left").join(steps, fn.RUN_DAY, "left")


def cohort_activation(events: DataFrame, activations_by_day: DataFrame, rules: FunnelRules = DEFAULT_RULES) -> DataFrame:
    """Per sign-up cohort day: users, and those activated within the week after sign-up."""
    cohorts = (
        events.where(F.col(ACTIVITY) == F.lit(rules.signup_activity))
        .groupBy(USER)
        .agg(F.to_date(F.min(TS)).alias("cohort_day"))
    )
    lookback_days = rules.lookback.days
    hits = (
        activations_by_day.select(USER, F.to_date(F.col(fn.RUN_DAY), "yyyyMMdd").alias("run_date"))
        .join(cohorts, USER)
        .where(F.col("run_date").between(F.col("cohort_day"), F.date_add("cohort_day", lookback_days)))
        .select(USER)
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    return (
        cohorts.join(hits, USER, "left")
        .groupBy("cohort_day")
        .agg(F.count(F.lit(1)).alias("signups"), F.count("hit").alias("activated"))
    )


def latency_quantiles(latency_by_day: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("hours_to_activation", [0.5, 0.9, 0.99], accuracy)
    return latency_by_day.groupBy(fn.RUN_DAY).agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        fn.RUN_DAY, "users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def ledger_scope_diff(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed A rows that suppressing by every shard drops but suppressing by earlier shards keeps.

    ``clicks`` are the attributed clicks of a range (``run_day, user_id,
    click, activated_at``) and ``ledger`` all shards after the range was run.
    A row of day ``D`` is kept by the earlier-shards scope when its user is in
    no shard dated before ``D``, and dropped by the all-shards scope when its
    user is in any shard, so the difference is the rows whose user's first
    shard is dated ``D`` or later: typically the day's own shard, written from
    that very feed, which is why a rerun under the all-shards scope loses them.
    The ledger is reduced to one row per user before the join.
    """
    firsts = _ledger_of(ledger, clicks).groupBy(USER).agg(F.min(DAY_COLUMN).alias("first_shard_day"))
    return (
        clicks.join(firsts, USER)
        .where(F.col("first_shard_day") >= F.col(fn.RUN_DAY))
        .select(
            fn.RUN_DAY,
            USER,
            F.col("click").alias("gclid"),
            epoch_micros("activated_at").alias("timestampMicros"),
            "first_shard_day",
        )
    )


def ledger_compaction(ledger: DataFrame) -> DataFrame:
    """One row per reported user: first and last shard day, and the number of shards."""
    return (
        ledger.select(USER, DAY_COLUMN)
        .distinct()
        .groupBy(USER)
        .agg(
            F.min(DAY_COLUMN).alias("first_day"),
            F.max(DAY_COLUMN).alias("last_day"),
            F.count(F.lit(1)).alias("shards"),
        )
    )


def ledger_shard_sizes(ledger: DataFrame) -> DataFrame:
    """Per shard: its distinct users, and those in no earlier shard."""
    pairs = ledger.select(USER, DAY_COLUMN).distinct()
    firsts = pairs.groupBy(USER).agg(F.min(DAY_COLUMN).alias("first_day"))
    return (
        pairs.join(firsts, USER)
        .groupBy(DAY_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count(F.when(F.col("first_day") == F.col(DAY_COLUMN), 1)).alias("new_users"),
        )
    )

