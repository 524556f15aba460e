"""Data-quality audits of the conversion logs: why rows count or do not count.

All audits read every row of every source (no window) and are plain grouped
aggregates, which Spark combines map-side before shuffling, so a heavy user
or a hot value never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convfunnel.functions.clicks import secondary_click_id
from convfunnel.functions.time import epoch_micros
from convfunnel.schema import (
    ACTIVITY,
    CLICK,
    CONVERSION_ID,
    CONVERSION_LOG_TYPES,
    DATE,
    INVALID_USER,
    MODIFIED,
    PUBLISH_ACTIVITY,
    REQUEST,
    SECONDARY_CLICK_PARAM,
    SIGNUP_ACTIVITY,
    REGIONS,
    SOURCE,
    TS,
    USER,
)
from convfunnel.sources.conversions import valid_user

ALL_COLUMNS = list(CONVERSION_LOG_TYPES)

# Any run of white space, Unicode spaces such as the no-break space included.
_SPACE_RUN = r"[\s\p{Z}]+"


def utc_day(ts: str = TS) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(F.col(ts))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def cross_source_duplicate_events(raw: DataFrame) -> DataFrame:
    """Groups of fully equal rows (NULL equals NULL) with at least two copies.

    Each row's sources are gathered as bits, so the full rows are shuffled once,
    after copies are combined map-side.
    """
    source_bit = F.coalesce(*[F.when(F.col(SOURCE) == r, F.lit(1 << i)) for i, r in enumerate(REGIONS)])
    return (
        raw.groupBy(*ALL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.bit_count(F.bit_or(source_bit)).alias("sources"))
        .where(F.col("copies") >= 2)
        .select(CONVERSION_ID, TS, USER, "copies", F.col("sources").cast("long").alias("sources"))
    )


def user_source_spread(raw: DataFrame) -> DataFrame:
    """How many valid users have rows in one, two, three or four sources."""
    return (
        raw.where(valid_user())
        .select(USER, SOURCE)
        .distinct()
        .groupBy(USER)
        .agg(F.count(F.lit(1)).alias("sources"))
        .groupBy("sources")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def late_conversions_missed(raw: DataFrame, lookback_days: int = 7, run_start_hour: int = 19) -> DataFrame:
    """Rows written after the start of the last run whose window covers their time.

    The last covering run day of time ``t`` is the latest midnight at or before
    ``t + lookback``; its run starts at ``run_start_hour`` UTC.
    """
    day_micros = 86_400 * 1_000_000
    reach = epoch_micros(TS) + F.lit(lookback_days * day_micros)
    last_day_start = F.floor(reach / F.lit(float(day_micros))).cast("long") * F.lit(day_micros)
    deadline = last_day_start + F.lit(run_start_hour * 3_600 * 1_000_000)
    return (
        raw.where(F.col(TS).isNotNull() & (epoch_micros(MODIFIED) > deadline))
        .groupBy(SOURCE, ACTIVITY)
        .agg(F.count(F.lit(1)).alias("missed"))
    )


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Seconds between event time and write time of each row with both."""
    lag = (epoch_micros(MODIFIED) - epoch_micros(TS)).cast("double") / F.lit(1e6)
    return raw.where(F.col(TS).isNotNull() & F.col(MODIFIED).isNotNull()).select(
        SOURCE, lag.alias("lag")
    )


def arrival_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival lag per source (rank error about 1/accuracy)."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        arrival_lags(raw)
        .groupBy(SOURCE)
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(SOURCE, "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def conversion_restatement_audit(raw: DataFrame) -> DataFrame:
    """Conversion ids written in more than one distinct version."""
    versions = raw.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(CONVERSION_ID)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("rows"),
            F.min(MODIFIED).alias("first_modified"),
            F.max(MODIFIED).alias("last_modified"),
        )
        .where(F.col("versions") >= 2)
    )


def request_outcome(request: str = REQUEST, param: str = SECONDARY_CLICK_PARAM) -> Column:
    """How parsing a request string fares: null, match, empty, other_case or absent."""
    col = F.col(request)
    marker = F.lit(f"{param}=")
    return (
        F.when(col.isNull(), "null")
        .when(secondary_click_id(col, param).isNotNull(), "match")
        .when(F.instr(col, f"{param}=") > 0, "empty")
        .when(F.instr(F.lower(col), F.lower(marker)) > 0, "other_case")
        .otherwise("absent")
    )


def request_string_parse_audit(raw: DataFrame) -> DataFrame:
    return raw.groupBy(SOURCE, request_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def normalized_activity(col: Column) -> Column:
    """Trimmed, white-space-collapsed, lower-case activity name."""
    return F.lower(F.trim(F.regexp_replace(col, _SPACE_RUN, " ")))


def activity_name_audit(raw: DataFrame, canonical: tuple[str, ...] = (SIGNUP_ACTIVITY, PUBLISH_ACTIVITY)) -> DataFrame:
    """Activity names that miss a canonical name only by case or white space."""
    names = raw.groupBy(ACTIVITY).agg(F.count(F.lit(1)).alias("rows"))
    norm = normalized_activity(F.col(ACTIVITY))
    resembles = F.lit(None).cast("string")
    for name in reversed(canonical):
        resembles = F.when(norm == F.lit(name.lower()), F.lit(name)).otherwise(resembles)
    return (
        names.select(ACTIVITY, resembles.alias("canonical"), "rows")
        .where(F.col("canonical").isNotNull() & (F.col(ACTIVITY) != F.col("canonical")))
    )


def invalid_user_share(raw: DataFrame) -> DataFrame:
    """Per source and UTC day: rows, and rows with NULL, placeholder, empty or padded users."""
    user = F.col(USER)
    stripped = F.regexp_replace(user, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return raw.groupBy(SOURCE, utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(user.isNull()).alias("null_users"),
        _count_if(user == F.lit(INVALID_USER)).alias("undefined_users"),
        _count_if(user == F.lit("")).alias("empty_users"),
        _count_if((user != F.lit("")) & (user != stripped)).alias("padded_users"),
    )


def top_users_per_day(raw: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """The ``top`` busiest valid users of each UTC day, ties by user id.

    Rows are counted per (day, user) first. Ranking then runs in two steps so
    that no task sorts all users of a busy day: the best ``top`` of each
    (day, hash bucket of the user) survive, and only those few per bucket are
    ranked per day. The overall top ``top`` are always among the survivors.
    """
    counts = (
        raw.where(valid_user() & F.col(TS).isNotNull())
        .groupBy(utc_day().alias("day"), USER)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.desc("rows"), F.asc(USER)]
    bucket = F.pmod(F.xxhash64(USER), F.lit(buckets))
    local = Window.partitionBy("day", "_bucket").orderBy(*order)
    survivors = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= top)
    )
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("day", "rank", USER, "rows")


def conversion_date_mismatch(raw: DataFrame, activity: str = PUBLISH_ACTIVITY) -> DataFrame:
    """Publish rows per source and UTC day whose conversion date is missing or another day."""
    rows = raw.where((F.col(ACTIVITY) == F.lit(activity)) & F.col(TS).isNotNull())
    day = utc_day()
    return rows.groupBy(SOURCE, day.alias("utc_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col(DATE).isNull()).alias("null_dates"),
        _count_if(F.col(DATE).isNotNull() & (F.col(DATE) != day)).alias("other_dates"),
    )


def shared_click_users(raw: DataFrame) -> DataFrame:
    """Click ids seen with at least two distinct non-NULL users over all history.

    First and last seen span every row of the click, whatever its user.
    """
    pairs = (
        raw.where(F.col(CLICK).isNotNull())
        .groupBy(CLICK, USER)
        .agg(F.min(TS).alias("lo"), F.max(TS).alias("hi"))
    )
    return (
        pairs.groupBy(CLICK)
        .agg(F.count(USER).alias("users"), F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))
        .where(F.col("users") >= 2)
        .select(F.col(CLICK).alias("click"), "users", "first_seen", "last_seen")
    )


def _sketch_value(col: Column) -> Column:
    """An injective, never-empty encoding: HLL sketches skip empty strings, but '' is a value here."""
    return F.concat(F.lit("#"), col)


def approx_distinct_users_per_day(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct valid users per UTC day and funnel activity.

    Uses mergeable HLL sketches: small sets stay exact (the sketch keeps
    individual coupons until it fills), large ones have about
    ``1.04 / sqrt(2 ** lg_config_k)`` relative error.
    """
    activity = (
        F.when(F.col(ACTIVITY) == F.lit(SIGNUP_ACTIVITY), "signup")
        .when(F.col(ACTIVITY) == F.lit(PUBLISH_ACTIVITY), "publish")
    )
    rows = raw.where(valid_user() & F.col(TS).isNotNull()).select(
        utc_day().alias("day"), activity.alias("activity"), USER
    )
    return (
        rows.where(F.col("activity").isNotNull())
        .groupBy("day", "activity")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value(F.col(USER)), lg_config_k)).alias("users"))
    )


def approx_click_cardinality(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct primary and secondary click ids per source, all history."""
    return raw.groupBy(SOURCE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value(F.col(CLICK)), lg_config_k)).alias("primary_ids"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(_sketch_value(secondary_click_id(REQUEST)), lg_config_k)
        ).alias("secondary_ids"),
    )
