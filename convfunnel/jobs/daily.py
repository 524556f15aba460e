"""Jobs for one run day: funnel steps, both feeds, the ledger update and a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convfunnel.operators import funnel as fn
from convfunnel.operators.secondary import extract_secondary_click_ids as _extract
from convfunnel.operators.secondary import latest_per_click as _latest
from convfunnel.operators.suppression import suppress_reported as _suppress
from convfunnel.operators.suppression import suppress_reported_strict
from convfunnel.plans import feeds
from convfunnel.schema import (
    CLICK,
    DAY_COLUMN,
    DEFAULT_RULES,
    EVENT_LOG_SCHEMA,
    FEED_A_SCHEMA,
    FEED_B_SCHEMA,
    LEDGER_SCHEMA,
    USER,
)
from convfunnel.sources.exports import (
    export_csv,
    export_ndjson,
    outbound_file_name,
    publish_as_file,
    read_csv,
    read_ndjson,
)
from convfunnel.jobs.inputs import DEFAULT_DAY, DEFAULT_ENV, Inputs, run_start
from convfunnel.jobs.streaming import click_users
from convfunnel.sources.store import Ledger, ShardStore

FEED_A = "feed_a"
FEED_B = "feed_b"
MERGED_CSV_NAME = "merged_click_feed.csv"


def _event_columns(df: DataFrame) -> DataFrame:
    return df.select(*EVENT_LOG_SCHEMA.fieldNames())


def consolidate_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four regional logs, schema-checked, as one event log of valid users."""
    return _event_columns(Inputs(spark, tables_dir).events(with_source=True))


def trailing_window_slice(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Valid-user rows of the seven days up to ``day`` (both bounds included)."""
    events = Inputs(spark, tables_dir).events(with_source=True)
    return _event_columns(fn.trailing_window(events, day))


def suppress_reported(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The run day's window without users of ledger shards dated before it."""
    inputs = Inputs(spark, tables_dir)
    window = fn.trailing_window(inputs.events(with_source=True), day)
    ledger = inputs.ledger_table().where(F.col(DAY_COLUMN) < F.lit(day))
    return _event_columns(_suppress(window, ledger))


def signup_anchors(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Each valid user's earliest sign-up inside the window of ``day``."""
    window = fn.trailing_window(Inputs(spark, tables_dir).events(), day)
    return fn.signup_anchors(window).select(USER, "anchor")


def _stats(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    window = fn.trailing_window(Inputs(spark, tables_dir).events(), day)
    return fn.publish_stats(window, fn.signup_anchors(window))


def followup_summary(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Span and dated count of qualifying publishes, for users with at least two dated ones."""
    return fn.followup_summary(_stats(spark, tables_dir, day)).select(
        USER, "first_publish", "last_publish", "dated"
    )


def repeat_activations(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Users activated on ``day`` with their anchor and activation time; no ledger."""
    window = fn.trailing_window(Inputs(spark, tables_dir).events(), day)
    return fn.repeat_activations(window)


def attribute_clicks(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct click ids of activated users' events at the activation instant."""
    return feeds.day_funnel(Inputs(spark, tables_dir).events(), day).clicks


def extract_secondary_click_ids(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Secondary ids parsed from activated users' window rows, each with its own time."""
    window = fn.trailing_window(Inputs(spark, tables_dir).events(), day)
    return _extract(window, fn.repeat_activations(window))


def latest_per_click(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Latest time per primary or secondary id of the day, before formatting."""
    funnel = feeds.day_funnel(Inputs(spark, tables_dir).events(), day)
    return _latest(funnel.clicks, _extract(funnel.window, funnel.activations))


def stored_funnel(inputs: Inputs, store: ShardStore, day: str, events: DataFrame | None = None) -> feeds.DayFunnel:
    """The day's attributed clicks, written once under the store's work area.

    Every activated user has at least one row at its activation instant, so
    the activations are the distinct users of this table and need no second
    job. Both feeds and the ledger read it. Writing it also keeps the ledger
    anti-join on the attributed clicks: left in one plan, Catalyst would push
    it below the funnel onto the raw window rows, which costs an extra shuffle
    of the window whenever the ledger is too big to broadcast.
    """
    spark = inputs.spark
    funnel = feeds.day_funnel(inputs.events() if events is None else events, day, DEFAULT_RULES)
    path = store.work_path(f"{day}/clicks")
    funnel.clicks.write.parquet(path)
    clicks = spark.read.schema(funnel.clicks.schema).parquet(path)
    activations = clicks.select(USER, "activated_at").distinct()
    return feeds.DayFunnel(funnel.window, activations, clicks)


def _write_feed_a(store: ShardStore, feed: DataFrame, day: str) -> DataFrame:
    store.write_shard(feed, FEED_A, day, FEED_A_SCHEMA)
    return store.read_shard(FEED_A, day, FEED_A_SCHEMA).drop(DAY_COLUMN)


def primary_click_feed(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Feed A for ``day``: written as the day's shard and returned from it.

    Only ledger shards dated before ``day`` suppress, so rerunning a day gives
    the same feed.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("primary_click_feed")
    clicks = stored_funnel(inputs, store, day).clicks
    return _write_feed_a(store, feeds.primary_feed_rows(clicks, inputs.ledger(store).before(day)), day)


def primary_click_feed_all_shards(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Feed A where every ledger shard suppresses, including ``day``'s own and later ones."""
    inputs = Inputs(spark, tables_dir)
    clicks = stored_funnel(inputs, inputs.store("primary_click_feed_all_shards"), day).clicks
    return feeds.primary_feed_rows(clicks, inputs.ledger_table())


def strict_not_in_suppression(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Feed A with ``NOT IN`` semantics: one NULL ledger user before ``day`` empties it."""
    inputs = Inputs(spark, tables_dir)
    clicks = stored_funnel(inputs, inputs.store("strict_not_in_suppression"), day).clicks
    ledger = inputs.ledger_table().where(F.col(DAY_COLUMN) < F.lit(day))
    return feeds.primary_feed_rows(suppress_reported_strict(clicks, ledger), None)


def as_of_primary_click_feed(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Feed A from the rows already written when the scheduled run of ``day`` started."""
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("as_of_primary_click_feed")
    clicks = stored_funnel(inputs, store, day, inputs.events(visible_at=run_start(day))).clicks
    ledger = inputs.ledger_table().where(F.col(DAY_COLUMN) < F.lit(day))
    return feeds.primary_feed_rows(clicks, ledger)


def written_feed_a(inputs: Inputs, store: ShardStore, day: str) -> DataFrame:
    """Feed A as the run of ``day`` wrote it.

    If the store has no shard of that day, it is written first from the rows that
    the scheduled run saw; an existing shard is never computed anew.
    """
    if day not in store.days(FEED_A):
        clicks = stored_funnel(inputs, store, day, inputs.events(visible_at=run_start(day))).clicks
        ledger = inputs.ledger_table().where(F.col(DAY_COLUMN) < F.lit(day))
        _write_feed_a(store, feeds.primary_feed_rows(clicks, ledger), day)
    return store.read_shard(FEED_A, day, FEED_A_SCHEMA).drop(DAY_COLUMN)


def primary_click_feed_deduplicated(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Feed A computed after collapsing copies and restatements to each conversion's latest version.

    Set beside feed A, it shows how repeated rows change who activates and when:
    copies inflate the dated-publish count, restatements can move an event.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("primary_click_feed_deduplicated")
    clicks = stored_funnel(inputs, store, day, inputs.latest_events()).clicks
    ledger = inputs.ledger_table().where(F.col(DAY_COLUMN) < F.lit(day))
    return feeds.primary_feed_rows(clicks, ledger)


def merged_click_feed(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Feed B for ``day``: written as the day's shard and returned from it."""
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("merged_click_feed")
    funnel = stored_funnel(inputs, store, day)
    store.write_shard(feeds.merged_feed_rows(feeds.merged_latest(funnel)), FEED_B, day, FEED_B_SCHEMA)
    return store.read_shard(FEED_B, day, FEED_B_SCHEMA).drop(DAY_COLUMN)


def _update_ledger(inputs: Inputs, store: ShardStore, ledger: Ledger, day: str, click_index: bool = False) -> DataFrame:
    """Write feed A for ``day``, then the ledger shard from the written feed."""
    clicks = stored_funnel(inputs, store, day).clicks
    feed = _write_feed_a(store, feeds.primary_feed_rows(clicks, ledger.before(day)), day)
    ledger.write(feeds.ledger_update(_click_history(inputs, store, feed, click_index), feed), day)
    return store.read_shard(Ledger.TABLE, day, LEDGER_SCHEMA)


def _click_history(inputs: Inputs, store: ShardStore, feed: DataFrame, click_index: bool) -> DataFrame:
    """User and click of every row ever written, or the indexed pairs that can hold a click of ``feed``."""
    if not click_index:
        return inputs.history()
    pairs = click_users(inputs.spark, inputs.tables_dir, store).read(feed.select(F.col("gclid").alias("click")))
    return pairs.select(USER, F.col("click").alias(CLICK))


def ledger_update(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, click_index: bool = False) -> DataFrame:
    """The ledger shard of ``day``: every user ever seen with a click of that day's feed A.

    With ``click_index`` the users come from the store's table of clicks and users,
    which first takes in the files added to the logs since its last use. That needs
    a durable store, and logs that grow by new files and never rewrite old ones.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("ledger_update")
    return _update_ledger(inputs, store, inputs.ledger(store), day, click_index).select(USER)


def replace_ledger_shard(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The whole ledger after shard ``day`` is replaced by the day's ledger update."""
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("replace_ledger_shard")
    ledger = inputs.ledger(store)
    _update_ledger(inputs, store, ledger, day)
    return ledger.shards().select(USER, DAY_COLUMN)


def bootstrap_empty_state(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """First run on an empty store: create the empty typed tables, then feed A for ``day``.

    A missing ledger reads as empty, so nobody is suppressed; any other read
    error fails the job.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("bootstrap_empty_state")
    store.init_table(Ledger.TABLE, LEDGER_SCHEMA)
    store.init_table(FEED_A, FEED_A_SCHEMA)
    ledger = Ledger(store)
    clicks = stored_funnel(inputs, store, day).clicks
    return _write_feed_a(store, feeds.primary_feed_rows(clicks, ledger.before(day)), day)


def export_feed_a(store: ShardStore, feed: DataFrame, day: str, env: str, single_file: bool = False) -> str:
    """Write feed A under the name that the uploader expects: a folder of parts, or one plain file in ``outbound``."""
    name = outbound_file_name("CM", env, day)
    if not single_file:
        return export_ndjson(feed, f"{store.root}/exports/outbound/{name}")
    part = export_ndjson(feed, store.work_path(f"ndjson-{day}"), single_file=True)
    return publish_as_file(feed.sparkSession, part, f"{store.root}/outbound/{name}")


def export_feed_b(store: ShardStore, feed: DataFrame, single_file: bool = False) -> str:
    """Write feed B as CSV: a folder of parts, or one plain file in ``outbound``."""
    if not single_file:
        return export_csv(feed, f"{store.root}/exports/merged/{MERGED_CSV_NAME}")
    part = export_csv(feed, store.work_path("csv"), single_file=True)
    return publish_as_file(feed.sparkSession, part, f"{store.root}/outbound/{MERGED_CSV_NAME}")


def export_primary_ndjson(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, env: str = DEFAULT_ENV
) -> DataFrame:
    """Feed A of ``day`` exported as NDJSON named by environment and day, read back."""
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("export_primary_ndjson")
    clicks = stored_funnel(inputs, store, day).clicks
    feed = _write_feed_a(store, feeds.primary_feed_rows(clicks, inputs.ledger(store).before(day)), day)
    return read_ndjson(spark, export_feed_a(store, feed, day, env), FEED_A_SCHEMA)


def export_merged_csv(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Feed B of ``day`` exported as a headerless five-field CSV, read back."""
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("export_merged_csv")
    funnel = stored_funnel(inputs, store, day)
    store.write_shard(feeds.merged_feed_rows(feeds.merged_latest(funnel)), FEED_B, day, FEED_B_SCHEMA)
    feed = store.read_shard(FEED_B, day, FEED_B_SCHEMA).drop(DAY_COLUMN)
    return read_csv(spark, export_feed_b(store, feed), FEED_B_SCHEMA)


def run_day(
    inputs: Inputs,
    store: ShardStore,
    ledger: Ledger,
    day: str,
    env: str = DEFAULT_ENV,
    click_index: bool = False,
    single_files: bool = False,
) -> dict[str, str]:
    """One scheduled run: feed A shard, its NDJSON export, the ledger shard from the
    written feed A, feed B shard and its CSV export. Returns where the exports are.

    The funnel is computed once and written as an intermediate table, which both
    feeds read; the writes are ordered so that a stop between any two of them is
    repaired by rerunning the day.
    """
    funnel = stored_funnel(inputs, store, day)
    feed_a = _write_feed_a(store, feeds.primary_feed_rows(funnel.clicks, ledger.before(day)), day)
    ndjson = export_feed_a(store, feed_a, day, env, single_files)
    ledger.write(feeds.ledger_update(_click_history(inputs, store, feed_a, click_index), feed_a), day)
    store.write_shard(feeds.merged_feed_rows(feeds.merged_latest(funnel)), FEED_B, day, FEED_B_SCHEMA)
    feed_b = store.read_shard(FEED_B, day, FEED_B_SCHEMA).drop(DAY_COLUMN)
    csv = export_feed_b(store, feed_b, single_files)
    return {"ndjson": ndjson, "csv": csv}


def output_counts(inputs: Inputs, store: ShardStore, day: str, outputs: dict[str, str]) -> DataFrame:
    """Rows written per output, counted from what was written."""
    spark = inputs.spark
    readers = {
        "feed_a": lambda: store.read_shard(FEED_A, day, FEED_A_SCHEMA),
        "ndjson": lambda: read_ndjson(spark, outputs["ndjson"], FEED_A_SCHEMA),
        "ledger": lambda: store.read_shard(Ledger.TABLE, day, LEDGER_SCHEMA),
        "feed_b": lambda: store.read_shard(FEED_B, day, FEED_B_SCHEMA),
        "csv": lambda: read_csv(spark, outputs["csv"], FEED_B_SCHEMA),
    }
    counts = [
        read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, read in readers.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def daily_run(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    env: str = DEFAULT_ENV,
    click_index: bool = False,
    single_files: bool = False,
) -> DataFrame:
    """One scheduled run of ``day``; returns the rows written per output.

    ``click_index`` is as in ``ledger_update``. With ``single_files`` each export is
    one plain file in the store's ``outbound`` folder, for receivers that take no folders.
    The run's intermediate tables are removed at its end.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("daily_run")
    ledger = inputs.ledger(store)
    try:
        outputs = run_day(inputs, store, ledger, day, env, click_index, single_files)
    finally:
        store.remove_work()
    return output_counts(inputs, store, day, outputs)
