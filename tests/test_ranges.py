"""Multi-day jobs against consecutive daily runs, and the ledger carried between days."""

import tempfile
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import types as T

from convfunnel.functions.time import day_range
from convfunnel.jobs import backfill, daily
from convfunnel.jobs.inputs import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, Inputs
from convfunnel.operators import funnel as fn
from convfunnel.plans import backfill as bf
from convfunnel.plans import feeds
from convfunnel.schema import CONVERSION_LOG_TYPES, FEED_B_SCHEMA, LEDGER_SCHEMA, REGIONS
from convfunnel.sources.store import Ledger, ShardStore


def shards(spark, root, table, schema, days):
    store = ShardStore(spark, root)
    return {d: Counter(tuple(r)[:-1] for r in store.read_shard(table, d, schema).collect()) for d in days}


def sequential_runs(spark, folder, days):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.convfunnel.store", root)
    try:
        for day in days:
            daily.daily_run(spark, folder, day).collect()
    finally:
        spark.conf.unset("spark.convfunnel.store")
    return root


def test_backfill_equals_consecutive_daily_runs(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    days = day_range(DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY)
    rows = Counter(tuple(r) for r in backfill.backfill_range(spark, folder).collect())
    seq = sequential_runs(spark, folder, days)
    seq_a = shards(spark, seq, "feed_a", daily.FEED_A_SCHEMA, days)
    assert rows == Counter((d, *r) for d in days for r in seq_a[d].elements())
    for table, schema in (("ledger", LEDGER_SCHEMA), ("feed_b", FEED_B_SCHEMA)):
        assert shards(spark, store, table, schema, days) == shards(spark, seq, table, schema, days)


def test_resume_after_a_stop_gives_the_same_rows(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    backfill.resume_backfill(spark, folder, "20240103").collect()  # stopped after 20240103
    resumed = Counter(tuple(r) for r in backfill.resume_backfill(spark, folder, "20240106").collect())
    fresh_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.convfunnel.store", fresh_root)
    whole = Counter(tuple(r) for r in backfill.resume_backfill(spark, folder, "20240106").collect())
    spark.conf.set("spark.convfunnel.store", store)
    assert resumed == whole
    assert {r[0] for r in whole} <= set(day_range("20240101", "20240106"))


def test_backfill_reports_follow_the_backfill(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in backfill.backfill_range(spark, folder).collect()]
    changes = {r.run_day: tuple(r)[1:] for r in backfill.feed_a_daily_changes(spark, folder).collect()}
    seen = set()
    for day in day_range(DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY):
        today = [r for r in rows if r[0] == day]
        new = {r[1] for r in today if r[1] is not None} - seen
        assert changes[day] == (len(today), sum(r[1] is None for r in today), len(new))
        seen |= {r[1] for r in today if r[1] is not None}
    history = {r.gclid: tuple(r)[1:] for r in backfill.reported_click_history(spark, folder).collect()}
    for gclid in {r[1] for r in rows if r[1] is not None}:
        days = sorted(r[0] for r in rows if r[1] == gclid)
        assert history[gclid] == (days[0], days[-1], len(set(days)), len(days))


# A chain of shared clicks, made up for this test. Day 1 reports A (click c1),
# which also records B, who shares c1. On day 2, B is held back, so B's click
# c2 is never reported and E (who shares c2) stays reportable on day 3; C is
# reported with c3, which records D, who is then held back on day 3.
def _chain_rows():
    def t(text):
        return datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)

    plan = [
        ("A", "S", "2024-01-05 00:00", None), ("A", "P", "2024-01-06 00:00", None),
        ("A", "P", "2024-01-09 12:00", "c1"),
        ("B", "O", "2023-06-01 00:00", "c1"), ("B", "S", "2024-01-08 00:00", None),
        ("B", "P", "2024-01-09 00:00", None), ("B", "P", "2024-01-10 06:00", "c2"),
        ("C", "S", "2024-01-08 00:00", None), ("C", "P", "2024-01-09 00:00", None),
        ("C", "P", "2024-01-10 06:00", "c3"),
        ("D", "O", "2023-06-01 00:00", "c3"), ("D", "S", "2024-01-09 00:00", None),
        ("D", "P", "2024-01-10 00:00", None), ("D", "P", "2024-01-11 06:00", "c5"),
        ("E", "O", "2023-06-01 00:00", "c2"), ("E", "S", "2024-01-09 00:00", None),
        ("E", "P", "2024-01-10 00:00", None), ("E", "P", "2024-01-11 06:00", "c4"),
    ]
    names = {"S": "Floodlight - Sign Up Completed", "P": "Floodlight - Publish Completed", "O": "Floodlight - Page View"}
    rows = []
    for i, (user, act, ts, click) in enumerate(plan):
        when = t(ts)
        rows.append((i, when, date(when.year, when.month, when.day), user, names[act], 1, click, None, "Mobile", 1, when))
    return rows


@pytest.fixture(scope="module")
def chain_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = T.StructType([T.StructField(c, t) for c, t in CONVERSION_LOG_TYPES.items()])
    for region in REGIONS:
        rows = _chain_rows() if region == "na" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/conversions_{region}.parquet")
    spark.createDataFrame([], "user_id string, partition_day string").write.parquet(f"{folder}/ledger_users.parquet")
    return folder


def test_shared_click_chain(spark, chain_tables, store):
    got = Counter(tuple(r)[:2] for r in backfill.backfill_range(spark, chain_tables, "20240110", "20240112").collect())
    assert got == Counter([("20240110", "c1"), ("20240111", "c3"), ("20240112", "c4")])
    ledger = shards(spark, store, "ledger", LEDGER_SCHEMA, ["20240110", "20240111", "20240112"])
    assert {d: sorted(u[0] for u in c) for d, c in ledger.items()} == {
        "20240110": ["A", "B"], "20240111": ["C", "D"], "20240112": ["E"],
    }
    seq = sequential_runs(spark, chain_tables, ["20240110", "20240111", "20240112"])
    seq_a = shards(spark, seq, "feed_a", daily.FEED_A_SCHEMA, ["20240110", "20240111", "20240112"])
    assert Counter((d, r[0]) for d, c in seq_a.items() for r in c.elements()) == got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_scope_diff_is_the_rerun_loss_of_each_day(spark, data_root, store, scale):
    """Earlier-shards feed A minus all-shards feed A, day by day, equals the reported rows."""
    folder = f"{data_root}/{scale}"
    diff = backfill.ledger_scope_diff(spark, folder).collect()
    inputs = Inputs(spark, folder)
    every_shard = Ledger(ShardStore(spark, store), inputs.ledger_table()).shards()
    backfilled = shards(spark, store, "feed_a", daily.FEED_A_SCHEMA, day_range(DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY))
    for day, earlier in backfilled.items():
        clicks = feeds.day_funnel(inputs.events(), day).clicks
        rerun = Counter(tuple(r) for r in feeds.primary_feed_rows(clicks, every_shard).collect())
        got = Counter((r.gclid, r.timestampMicros) for r in diff if r.run_day == day)
        assert earlier - rerun == got, day
    assert diff, "the range should hold rows a rerun would lose"
    assert all(r.first_shard_day >= r.run_day for r in diff)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_range_with_gaps_holds_each_event_once(spark, data_root, store, scale):
    events = Inputs(spark, f"{data_root}/{scale}").events()
    days = ["20240105", "20240110", "20240201"]
    funnel = bf.range_funnel(events, days, f"{store}/work")
    of_windows = events.where(fn.in_window(days[0]) | fn.in_window(days[1]) | fn.in_window(days[2]))
    assert funnel.events.count() == of_windows.count()
    plan = fn.clicks_by_run_day(funnel.events, funnel.clicks)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan  # events reach the join as they are, not once per run day
    clicks, merged = Counter(funnel.clicks.collect()), Counter(bf.range_merged_feed(funnel).collect())
    days_funnels = {day: feeds.day_funnel(events, day) for day in days}
    names = ["run_day", "user_id", "click", "activated_at"]
    rows = [tuple(r[n] for n in names) for r in clicks.elements()]
    assert Counter(rows) == Counter((d, *r) for d, f in days_funnels.items() for r in f.clicks.select(names[1:]).collect())
    daily_feeds = {d: feeds.merged_feed_rows(feeds.merged_latest(f)).collect() for d, f in days_funnels.items()}
    assert merged == Counter((d, *r) for d, found in daily_feeds.items() for r in found)
