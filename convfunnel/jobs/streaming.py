"""Streaming jobs: run days closed as the log arrives, and hourly activity counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.functions.time import day_range
from convfunnel.jobs.inputs import Inputs
from convfunnel.operators import funnel as fn
from convfunnel.plans import backfill as bf
from convfunnel.schema import ACTIVITY, CLICK, CONVERSION_ID, DATE, DAY_COLUMN, DEFAULT_RULES, MODIFIED, SOURCE, TS, USER
from convfunnel.sources.conversions import valid_user
from convfunnel.sources.store import Ledger, ShardStore
from convfunnel.streaming.activity_counts import hourly_counts
from convfunnel.streaming.current_conversions import merge_frequent, newest_versions
from convfunnel.streaming.keyed_tables import KeyedTable
from convfunnel.streaming.run_days import EVENT_DAY, DayCloser, staged_window_rows, visible_to_run_day, written_in_time
from convfunnel.streaming.sources import LOG_SCHEMA, stream_conversions

ACTIVATION_DAYS = ("20231202", "20240301")
SUPPRESSED_DAYS = ("20240101", "20240301")

ACTIVATIONS = "activations"
ACTIVATION_SCHEMA = T.StructType([T.StructField(USER, T.StringType()), T.StructField("activated_at", T.TimestampType())])


def _visible_events(log: DataFrame, days: list[str]) -> DataFrame:
    """Valid users' events in the windows of ``days``, each with the span of run days that see it."""
    if EVENT_DAY in log.columns:  # staged rows are partitioned by it
        log = staged_window_rows(log, days, DEFAULT_RULES.lookback)
    return written_in_time(fn.events_with_run_days(log.where(valid_user()), days[0], days[-1], DEFAULT_RULES.lookback))


# Columns that closing a day reads; the others are not staged.
STAGED = (SOURCE, USER, ACTIVITY, TS, CLICK, DATE, MODIFIED)
# New files per region in one micro-batch at most.
MAX_FILES = 1000


def _drive(spark: SparkSession, tables_dir: str, store: ShardStore, name: str, days, close, closed) -> DayCloser:
    """Run the stream to the end of the available input, closing days as it goes."""
    stream = stream_conversions(spark, tables_dir, max_files=MAX_FILES).select(*STAGED)
    closer = DayCloser(spark, f"{store.root}/_streams/{name}", days, close, closed, stream.schema)
    query = (
        stream.writeStream.foreachBatch(closer)
        .option("checkpointLocation", f"{store.root}/_streams/{name}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return closer


def streaming_activation_feed(
    spark: SparkSession,
    tables_dir: str,
    first: str = ACTIVATION_DAYS[0],
    last: str = ACTIVATION_DAYS[1],
) -> DataFrame:
    """Repeat activations of every run day, each computed on the rows visible at its close.

    Days that the input has not yet passed are provisional: a later call over
    more input computes them anew.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("streaming_activation_feed")
    days = day_range(first, last)

    def activations(due: list[str], staged: DataFrame) -> DataFrame:
        acts = fn.activations_by_run_day(_visible_events(staged, due), due)
        return acts.select(USER, "activated_at", F.col(fn.RUN_DAY).alias(DAY_COLUMN))

    def close(due: list[str], staged: DataFrame) -> None:
        store.write_shards(activations(due, staged), ACTIVATIONS, due, ACTIVATION_SCHEMA)

    closer = _drive(spark, tables_dir, store, "activation_feed", days, close, lambda: store.days(ACTIVATIONS))
    out = store.read(ACTIVATIONS, ACTIVATION_SCHEMA, days)
    open_days = closer.open_days()
    if open_days:
        provisional = activations(open_days, closer.staged())
        out = out.unionByName(bf.materialize(provisional, store.work_path("provisional")))
    return out.select(F.col(DAY_COLUMN).alias(fn.RUN_DAY), USER, "activated_at")


def run_visible_days(store: ShardStore, ledger: Ledger, due: list[str], log: DataFrame) -> None:
    """Feed A and ledger shards of days, each computed on the rows written when its run started."""
    work = store.work_path(f"visible-{due[0]}")
    events = _visible_events(log, due)
    acts = bf.materialize(fn.activations_by_run_day(events, due), f"{work}/activations")
    clicks = bf.materialize(fn.clicks_by_run_day(events, acts), f"{work}/clicks", [fn.RUN_DAY])
    candidates = clicks.where(F.col("click").isNotNull()).select(F.col("click").alias(CLICK)).distinct()
    pairs = bf.materialize(
        log.where(F.col(USER).isNotNull() & F.col(CLICK).isNotNull())
        .join(candidates, CLICK, "left_semi")
        .groupBy(CLICK, USER)
        .agg(F.min(MODIFIED).alias(MODIFIED)),
        f"{work}/click_users",
    )
    # A day's ledger update sees the pairs written by its close.
    bf.run_range(store, ledger, due, clicks, pairs, work, visible=lambda: visible_to_run_day(fn.RUN_DAY))


def streaming_suppressed_feed(
    spark: SparkSession,
    tables_dir: str,
    first: str = SUPPRESSED_DAYS[0],
    last: str = SUPPRESSED_DAYS[1],
) -> DataFrame:
    """Feed A emitted as each run day closes, with its ledger shard folded into the state.

    The state is the ledger: the given shards plus one shard per closed day,
    kept as a table so it survives restarts. Days that the input has not yet
    passed are provisional: their rows are returned, but their shards do not
    enter the ledger.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("streaming_suppressed_feed")
    ledger = inputs.ledger(store)
    days = day_range(first, last)

    def close(due: list[str], staged: DataFrame) -> None:
        run_visible_days(store, ledger, due, staged)

    def closed() -> list[str]:
        wanted = set(days)
        return [d for d in store.days("ledger") if d in wanted]

    closer = _drive(spark, tables_dir, store, "suppressed_feed", days, close, closed)
    open_days = closer.open_days()
    rows = bf.feed_a_rows(store, [d for d in days if d not in open_days])
    if open_days:
        provisional = ShardStore(spark, store.work_path("provisional"))
        run_visible_days(provisional, Ledger(provisional, ledger.shards()), open_days, closer.staged())
        rows = rows.unionByName(bf.feed_a_rows(provisional, open_days))
    return rows


def _apply_stream(stream: DataFrame, store: ShardStore, name: str, apply) -> None:
    """Hand every new micro-batch to ``apply`` until the available input is used up."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: apply(batch))
        .option("checkpointLocation", f"{store.root}/_streams/{name}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_conversions(spark: SparkSession, tables_dir: str, store: ShardStore) -> KeyedTable:
    """The store's table of current conversions, brought up to date with the rows that arrived since."""

    def apply(batch: DataFrame) -> None:
        table.apply(merge_frequent(batch, store.work_path(f"current-{uuid.uuid4().hex[:8]}")))

    table = KeyedTable(store, "current_conversions", LOG_SCHEMA, CONVERSION_ID, newest_versions)
    stream = stream_conversions(spark, tables_dir, max_files=MAX_FILES).select(*LOG_SCHEMA.names)
    _apply_stream(stream, store, "current_conversions", apply)
    return table


def streaming_current_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every conversion, kept in one table as the log arrives.

    Each micro-batch rewrites the buckets of the conversions that it holds, so outdated
    versions don't stay in the table, and a replayed batch changes nothing.
    """
    return current_conversions(spark, tables_dir, Inputs(spark, tables_dir).store("streaming_current_conversions")).read()


CLICK_USER_SCHEMA = T.StructType(
    [T.StructField("click", T.StringType()), T.StructField(USER, T.StringType()), T.StructField("first_written", T.TimestampType())]
)


def click_users(spark: SparkSession, tables_dir: str, store: ShardStore) -> KeyedTable:
    """The store's table of (click, user) pairs, brought up to date with the rows that arrived since."""

    def earliest(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by, "click", USER).agg(F.min("first_written").alias("first_written"))

    table = KeyedTable(store, "click_users", CLICK_USER_SCHEMA, "click", earliest)
    stream = stream_conversions(spark, tables_dir, max_files=MAX_FILES).where(F.col(CLICK).isNotNull() & F.col(USER).isNotNull())
    pairs = stream.select(F.col(CLICK).alias("click"), USER, F.col(MODIFIED).alias("first_written"))
    _apply_stream(pairs, store, "click_users", lambda batch: table.apply(earliest(batch)))
    return table


def click_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which users were seen with which ad click, and since when, kept current as the log arrives.

    With it, a day's ledger update reads the buckets of the day's clicks instead of all history.
    """
    return click_users(spark, tables_dir, Inputs(spark, tables_dir).store("click_user_index")).read()


def streaming_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts per source and activity from the log read as a stream."""
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("streaming_activity_counts")
    result = f"{store.root}/activity_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (
        hourly_counts(stream_conversions(spark, tables_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{store.root}/_streams/activity_counts/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(result)
