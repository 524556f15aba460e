"""Audit and analytics jobs: each reads the input tables and returns a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convfunnel.functions.time import day_range, next_day
from convfunnel.jobs.inputs import DEFAULT_DAY, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, Inputs, run_start
from convfunnel.operators import funnel as fn
from convfunnel.operators.secondary import extract_secondary_click_ids
from convfunnel.plans import analytics as an
from convfunnel.plans import audits as au
from convfunnel.plans import feeds
from convfunnel.plans.user_groups import linked_users
from convfunnel.schema import CLICK, CONVERSION_LOG_TYPES, DAY_COLUMN, USER
from convfunnel.sources.conversions import valid_user

# ---------------------------------------------------------------- audits


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).raw(list(CONVERSION_LOG_TYPES))


def cross_source_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully equal rows occurring more than once, within or across regional tables."""
    return au.cross_source_duplicate_events(_raw(spark, tables_dir))


def user_source_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid users have rows in one, two, three or four regional tables."""
    return au.user_source_spread(_raw(spark, tables_dir))


def late_conversions_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written too late for every daily run whose window covers them."""
    return au.late_conversions_missed(_raw(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of write delay per regional table."""
    return au.arrival_lag_quantiles(_raw(spark, tables_dir))


def conversion_restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion ids written in several versions."""
    return au.conversion_restatement_audit(_raw(spark, tables_dir))


def request_string_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of secondary-id parsing per regional table."""
    return au.request_string_parse_audit(_raw(spark, tables_dir))


def activity_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity names that miss a funnel name only by case or white space."""
    return au.activity_name_audit(_raw(spark, tables_dir))


def invalid_user_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of missing, placeholder, empty and padded user ids per table."""
    return au.invalid_user_share(_raw(spark, tables_dir))


def top_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest valid users of each UTC day."""
    return au.top_users_per_day(_raw(spark, tables_dir))


def conversion_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish rows whose conversion date is missing or not their UTC day."""
    return au.conversion_date_mismatch(_raw(spark, tables_dir))


def shared_click_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click ids seen with more than one user over all history."""
    return au.shared_click_users(_raw(spark, tables_dir))


def linked_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid users grouped by shared clicks over all history, with each group's smallest user and size."""
    inputs = Inputs(spark, tables_dir)
    pairs = inputs.history().where(valid_user() & F.col(CLICK).isNotNull())
    return linked_users(pairs, inputs.store("linked_user_groups").work_path("groups"))


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily distinct users of each funnel activity."""
    return au.approx_distinct_users_per_day(_raw(spark, tables_dir))


def approx_click_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct primary and secondary click ids per regional table."""
    return au.approx_click_cardinality(_raw(spark, tables_dir))


# ---------------------------------------------------------------- one run day


def _window(spark: SparkSession, tables_dir: str, day: str, with_source: bool = False) -> DataFrame:
    return fn.trailing_window(Inputs(spark, tables_dir).events(with_source=with_source), day)


def _stats(window: DataFrame) -> DataFrame:
    return fn.publish_stats(window, fn.signup_anchors(window))


def activation_latency(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hours from sign-up to first and last qualifying publish of each activated user."""
    return an.activation_latency(_stats(_window(spark, tables_dir, day)))


def publish_count_histogram(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distribution of qualifying publishes among activated users."""
    return an.publish_count_histogram(_stats(_window(spark, tables_dir, day)))


def tied_activation_clicks(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Activated users with several distinct clicks at the activation instant."""
    return an.tied_activation_clicks(feeds.day_funnel(Inputs(spark, tables_dir).events(), day).clicks)


def secondary_id_collisions(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Secondary ids parsed for more than one activated user."""
    window = _window(spark, tables_dir, day)
    return an.secondary_id_collisions(extract_secondary_click_ids(window, fn.repeat_activations(window)))


def activations_by_region(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Regional tables holding the activating publish of each activated user."""
    window = _window(spark, tables_dir, day, with_source=True)
    return an.activations_by_region(window, fn.repeat_activations(window))


def _ledger_before(inputs: Inputs, day: str) -> DataFrame:
    return inputs.ledger_table().where(F.col(DAY_COLUMN) < F.lit(day))


def suppressed_activations(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Activated users held back from feed A because an earlier shard reported them."""
    inputs = Inputs(spark, tables_dir)
    acts = fn.repeat_activations(fn.trailing_window(inputs.events(), day))
    return an.suppressed_activations(acts, _ledger_before(inputs, day))


def null_click_activations(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Unsuppressed activated users whose only click at the instant is NULL."""
    inputs = Inputs(spark, tables_dir)
    clicks = feeds.day_funnel(inputs.events(), day).clicks
    return an.null_click_activations(clicks, _ledger_before(inputs, day))


def ledger_overreach(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Users the day's ledger shard records although they did not activate that day."""
    inputs = Inputs(spark, tables_dir)
    funnel = feeds.day_funnel(inputs.events(), day)
    before = _ledger_before(inputs, day)
    shard = feeds.ledger_update(inputs.history(), feeds.primary_feed_rows(funnel.clicks, before))
    return an.ledger_overreach(shard, funnel.activations, before)


def feed_b_id_kinds(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Feed B ids by origin: attribution click, request string, or both."""
    funnel = feeds.day_funnel(Inputs(spark, tables_dir).events(), day)
    return an.feed_b_id_kinds(funnel.clicks, extract_secondary_click_ids(funnel.window, funnel.activations))


def feed_reconciliation(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every primary click of feed A with its feed A time and its feed B time."""
    inputs = Inputs(spark, tables_dir)
    funnel = feeds.day_funnel(inputs.events(), day)
    feed_a = feeds.primary_feed_rows(funnel.clicks, _ledger_before(inputs, day))
    feed_b = feeds.merged_feed_rows(feeds.merged_latest(funnel))
    return an.feed_reconciliation(feed_a, feed_b)


def activation_parameter_sweep(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Activated-user counts over a grid of lookback, gap and repeat-count settings."""
    return an.parameter_sweep(Inputs(spark, tables_dir).events(), day)


def late_activation_changes(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Users whose activation differs between run-time data and complete data."""
    inputs = Inputs(spark, tables_dir)
    run_time = fn.repeat_activations(fn.trailing_window(inputs.events(run_start(day)), day))
    full = fn.repeat_activations(fn.trailing_window(inputs.events(), day))
    return an.late_activation_changes(run_time, full)


# ---------------------------------------------------------------- ranges


def activation_funnel_counts(
    spark: SparkSession, tables_dir: str, first: str = DEFAULT_FIRST_DAY, last: str = DEFAULT_LAST_DAY
) -> DataFrame:
    """Per run day of a range: distinct users reaching each funnel step."""
    window = fn.window_for_days(Inputs(spark, tables_dir).events(), first, last)
    counts = an.funnel_counts(window)
    spine = spark.createDataFrame([(d,) for d in day_range(first, last)], f"{fn.RUN_DAY} string")
    cols = ["window_users", "signup_users", "publish_users", "repeat_users", "activated_users"]
    return spine.join(counts, fn.RUN_DAY, "left").select(
        fn.RUN_DAY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def approx_activation_latency_quantiles(
    spark: SparkSession, tables_dir: str, first: str = DEFAULT_FIRST_DAY, last: str = DEFAULT_LAST_DAY
) -> DataFrame:
    """Approximate quantiles of sign-up-to-activation hours per run day of a range."""
    window = fn.window_for_days(Inputs(spark, tables_dir).events(), first, last)
    keys = fn.DAY_USER_KEYS
    stats = fn.publish_stats(window, fn.signup_anchors(window, keys=keys), keys=keys)
    return an.latency_quantiles(an.activation_latency(stats))


def signup_cohort_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sign-up cohort day: new users, and those activated in the week after."""
    inputs = Inputs(spark, tables_dir)
    events = inputs.events()
    signups = events.where(F.col("floodlightActivity") == F.lit(fn.DEFAULT_RULES.signup_activity))
    bounds = signups.agg(
        F.date_format(F.min("conversionTimestamp"), "yyyyMMdd").alias("lo"),
        F.date_format(F.max("conversionTimestamp"), "yyyyMMdd").alias("hi"),
    ).first()
    if bounds["lo"] is None:
        empty = spark.createDataFrame([], f"{fn.RUN_DAY} string, {USER} string")
        return an.cohort_activation(events, empty)
    first, last = bounds["lo"], next_day(bounds["hi"], fn.DEFAULT_RULES.lookback.days)
    window = fn.window_for_days(events, first, last)
    acts = fn.repeat_activations(window, keys=fn.DAY_USER_KEYS)
    return an.cohort_activation(events, acts)


# ---------------------------------------------------------------- ledger


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reported user with its first and last shard day and shard count."""
    return an.ledger_compaction(Inputs(spark, tables_dir).ledger_table())


def ledger_shard_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger shard: users, and users in no earlier shard."""
    return an.ledger_shard_sizes(Inputs(spark, tables_dir).ledger_table())
