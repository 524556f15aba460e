"""Jobs over a range of run days: backfill, resume, and the reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convfunnel.functions.time import day_range, epoch_micros, next_day
from convfunnel.jobs.inputs import DEFAULT_ENV, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, Inputs
from convfunnel.operators.funnel import RUN_DAY
from convfunnel.plans import analytics as an
from convfunnel.plans import backfill as bf
from convfunnel.jobs import daily
from convfunnel.jobs.streaming import current_conversions, run_visible_days
from convfunnel.operators.ledger import reported_users
from convfunnel.schema import DAY_COLUMN, EVENT_COLUMNS, FEED_A_SCHEMA, FEED_B_SCHEMA, MODIFIED, USER
from convfunnel.sources.conversions import valid_user
from convfunnel.sources.store import Ledger, ShardStore


def run_days(
    inputs: Inputs,
    store: ShardStore,
    ledger: Ledger,
    days: Sequence[str],
    day_by_day: bool = False,
    exports_env: str | None = None,
) -> DataFrame | None:
    """Feed A, ledger and feed B shards for ``days``, as consecutive daily runs write them.

    The funnel of all days is computed in one pass over the events. The ledger
    is then carried forward either for all days at once (the default, a few
    jobs whatever the number of days) or, with ``day_by_day``, one day at a
    time with each day's shards written before the next day starts. ``days``
    need not be consecutive: a day's run sees the shards of every earlier day,
    whichever job wrote them. With ``exports_env`` each day's feed A is also
    exported as NDJSON, and feed B of the store's newest day as the fixed-name
    CSV, so that rerunning an older day leaves the newest export in place.
    Returns the written attributed clicks of ``days`` (``run_day, user_id,
    click, activated_at``), or None when there are no days.
    """
    days = sorted(days)
    if not days:
        return None
    spark = inputs.spark
    work = store.work_path(f"range-{days[0]}-{days[-1]}")
    funnel = bf.range_funnel(inputs.events(), days, work)
    clicks = funnel.clicks
    pairs = bf.materialize(bf.click_users(inputs.history(), clicks), f"{work}/click_users")
    # Feed B comes first: a day's ledger shard says that all its shards are there.
    bf.write_shards_by_day(store, bf.FEED_B, bf.range_merged_feed(funnel), days, FEED_B_SCHEMA)
    if day_by_day:
        bf.fold_ledger(
            store,
            ledger,
            days,
            day_clicks=lambda d: bf.read_day(spark, funnel.clicks, f"{work}/clicks", d),
            day_click_users=lambda d: pairs,
        )
    else:
        bf.run_range(store, ledger, days, clicks, pairs, work)
    if exports_env is not None:
        for day in days:
            feed = store.read_shard(bf.FEED_A, day, FEED_A_SCHEMA).drop(DAY_COLUMN)
            daily.export_feed_a(store, feed, day, exports_env)
        if days[-1] == store.days(bf.FEED_B)[-1]:
            daily.export_feed_b(store, store.read_shard(bf.FEED_B, days[-1], FEED_B_SCHEMA).drop(DAY_COLUMN))
    return clicks


def backfill_range(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Feed A of every day of ``[first, last]`` as consecutive daily runs give it.

    Each day's ledger shard is carried into later days; a range day's shard
    replaces a given shard of the same day. Returns ``run_day, gclid,
    timestampMicros``; equal rows stay.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("backfill_range")
    days = day_range(first, last)
    run_days(inputs, store, inputs.ledger(store), days)
    return bf.feed_a_rows(store, days)


def publish_outbound_files(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
    env: str = DEFAULT_ENV,
) -> DataFrame:
    """Backfill a range and publish what receivers pick up: an NDJSON file per day and one CSV file.

    Each is one plain file in the store's ``outbound`` folder, replaced when it is
    published again. The CSV holds feed B of the last day. Returns ``kind,
    run_day, file, rows``.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("publish_outbound_files")
    days = day_range(first, last)
    run_days(inputs, store, inputs.ledger(store), days)
    files = []
    for day in days:
        feed = store.read_shard(bf.FEED_A, day, FEED_A_SCHEMA).drop(DAY_COLUMN)
        files.append(("ndjson", day, daily.export_feed_a(store, feed, day, env, single_file=True)))
    merged = store.read_shard(bf.FEED_B, last, FEED_B_SCHEMA)
    files.append(("csv", last, daily.export_feed_b(store, merged.drop(DAY_COLUMN), single_file=True)))
    written = bf.feed_a_rows(store, days).select(F.lit("ndjson").alias("kind"), RUN_DAY)
    written = written.unionByName(merged.select(F.lit("csv").alias("kind"), F.col(DAY_COLUMN).alias(RUN_DAY)))
    counts = written.groupBy("kind", RUN_DAY).agg(F.count(F.lit(1)).alias("rows"))
    files = [(kind, day, path.rsplit("/", 1)[1]) for kind, day, path in files]
    named = spark.createDataFrame(files, f"kind string, {RUN_DAY} string, file string")
    return named.join(counts, ["kind", RUN_DAY], "left").select("kind", RUN_DAY, "file", F.coalesce("rows", F.lit(0)).alias("rows"))


def catch_up_feed(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Clicks of a range that its daily runs never sent because rows arrived late.

    First the range is run on what each day's run could see. Then all rows count:
    a user without any sent click gives the clicks of the first day that has some.
    Every user seen with a returned click enters the ledger for good, as reported on
    ``last``, so neither later runs nor further calls send them again. Returns ``run_day, user_id, gclid,
    timestampMicros``.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("catch_up_feed")
    ledger, days, work = inputs.ledger(store), day_range(first, last), store.work_path("catch-up")
    run_visible_days(store, ledger, days, inputs.log([*EVENT_COLUMNS, MODIFIED], with_source=False))
    earlier = inputs.ledger_table().where((F.col(DAY_COLUMN) < first) & F.col(USER).isNotNull()).select(USER)
    earlier = earlier.unionByName(ledger.extra().select(USER))
    reported = earlier.unionByName(reported_users(inputs.history(), bf.feed_a_rows(store, days))).distinct()
    clicks = bf.range_funnel(inputs.events(), days, work).clicks.where("click is not null")
    missed = bf.materialize(clicks.join(reported, USER, "left_anti"), f"{work}/missed")
    first_day = missed.groupBy(USER).agg(F.min(RUN_DAY).alias(RUN_DAY))
    found = missed.join(first_day, [USER, RUN_DAY], "left_semi").select(
        RUN_DAY, USER, F.col("click").alias("gclid"), epoch_micros("activated_at").alias("timestampMicros")
    )
    found = bf.materialize(found.distinct(), f"{work}/found")
    ledger.add_extra(reported_users(inputs.history(), found), last)
    return found


def retract_conversions(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Clicks that the daily runs of a range sent, but that the log as it stands no longer supports.

    Each day is run on what it could see. A click it sent is upheld if the current
    versions of all conversions still give some user that click at the same activation
    time; restated, copied and late rows can change that. Returns the distinct
    ``run_day, gclid, timestampMicros`` to withdraw.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("retract_conversions")
    days, work = day_range(first, last), store.work_path("retract")
    run_visible_days(store, inputs.ledger(store), days, inputs.log([*EVENT_COLUMNS, MODIFIED], with_source=False))
    sent = bf.feed_a_rows(store, days).where("gclid is not null").distinct()
    current = current_conversions(spark, tables_dir, store).read().where(valid_user())
    clicks = bf.range_funnel(current.select(*EVENT_COLUMNS), days, work).clicks
    upheld = clicks.select(RUN_DAY, F.col("click").alias("gclid"), epoch_micros("activated_at").alias("timestampMicros"))
    return sent.join(upheld, [RUN_DAY, "gclid", "timestampMicros"], "left_anti")


def resume_backfill(spark: SparkSession, tables_dir: str, last: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Continue a stopped backfill from the day after the newest ledger shard up to ``last``.

    The given ledger's newest shard marks where the backfill started; shards
    this job already wrote (in a durable store) mark its progress, so
    restarting it with the same ``last`` continues where it stopped and
    returns the same rows as one uninterrupted run.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("resume_backfill")
    ledger = inputs.ledger(store)
    start = inputs.ledger_table().agg(F.max("partition_day")).first()[0]
    if start is None or start >= last:
        return spark.createDataFrame([], bf.feed_a_rows(store, [last]).schema)
    done = ledger.last_day()
    remaining = day_range(next_day(done), last) if done < last else []
    run_days(inputs, store, ledger, remaining, day_by_day=True)
    return bf.feed_a_rows(store, day_range(next_day(start), last))


def ledger_scope_diff(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Per day of a backfilled range: feed A rows that an all-shards ledger scope would lose.

    The range is backfilled with the earlier-shards scope (a day is suppressed
    only by shards dated before it). Rerunning a day with every shard as the
    ledger would also drop the users of that day's own and later shards; this
    returns those rows with their user and first shard day: ``run_day,
    user_id, gclid, timestampMicros, first_shard_day``.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("ledger_scope_diff")
    ledger = inputs.ledger(store)
    clicks = run_days(inputs, store, ledger, day_range(first, last))
    if clicks is None:
        clicks = spark.createDataFrame([], f"{RUN_DAY} string, user_id string, click string, activated_at timestamp")
    return an.ledger_scope_diff(clicks, ledger.shards())


def merged_feed_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Feed B of every day of a range, one shard per day; days are independent."""
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("merged_feed_backfill")
    days = day_range(first, last)
    work = store.work_path(f"merged-{first}-{last}")
    funnel = bf.range_funnel(inputs.events(), days, work)
    bf.write_shards_by_day(store, bf.FEED_B, bf.range_merged_feed(funnel), days, FEED_B_SCHEMA)
    return bf.feed_b_rows(store, days)


def feed_a_daily_changes(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Per run day of a backfill: feed rows, NULL-click rows and click ids new to the range."""
    rows = backfill_range(spark, tables_dir, first, last)
    firsts = (
        rows.where(F.col("gclid").isNotNull())
        .groupBy("gclid")
        .agg(F.min(RUN_DAY).alias(RUN_DAY))
        .groupBy(RUN_DAY)
        .agg(F.count(F.lit(1)).alias("new_gclids"))
    )
    per_day = rows.groupBy(RUN_DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("gclid").isNull(), 1)).alias("null_rows"),
    )
    spine = spark.createDataFrame([(d,) for d in day_range(first, last)], f"{RUN_DAY} string")
    return (
        spine.join(per_day, RUN_DAY, "left")
        .join(firsts, RUN_DAY, "left")
        .select(
            RUN_DAY,
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
            F.coalesce("new_gclids", F.lit(0)).cast("bigint").alias("new_gclids"),
        )
    )


def reported_click_history(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """For each click id a backfill reports: first and last day, days and rows."""
    rows = backfill_range(spark, tables_dir, first, last)
    return (
        rows.where(F.col("gclid").isNotNull())
        .groupBy("gclid")
        .agg(
            F.min(RUN_DAY).alias("first_day"),
            F.max(RUN_DAY).alias("last_day"),
            F.count_distinct(RUN_DAY).alias("days"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def feed_b_repeat_reporting(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_FIRST_DAY,
    last: str = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Ids feed B sends on several days, since it keeps no ledger: days, first and last."""
    rows = merged_feed_backfill(spark, tables_dir, first, last)
    return rows.groupBy("Microsoft_Click_ID").agg(
        F.count_distinct(RUN_DAY).alias("days"),
        F.min(RUN_DAY).alias("first_day"),
        F.max(RUN_DAY).alias("last_day"),
    )
