"""Restarted ledger steps, delivery of written feeds, published files and linked users."""

import json
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from convfunnel.functions.time import day_range
from convfunnel.jobs import backfill, daily, delivery, reports
from convfunnel.jobs.inputs import DEFAULT_LAST_DAY, Inputs, run_start
from convfunnel.plans import feeds
from convfunnel.plans.backfill import feed_a_rows
from convfunnel.plans.user_groups import linked_users
from convfunnel.schema import CLICK, CONVERSION_ID, CONVERSION_LOG_TYPES, DAY_COLUMN, EVENT_COLUMNS, MODIFIED, REGIONS, TS, USER
from convfunnel.sources.store import ShardStore
from convfunnel.streaming.sources import LOG_SCHEMA


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def grouped(pairs):
    """Groups by following every link, in plain Python."""
    root = {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_click = defaultdict(set)
    for user, click in pairs:
        root[user] = user
        by_click[click].add(user)
    for users in by_click.values():
        first, *rest = sorted(users)
        for other in rest:
            a, b = sorted((find(first), find(other)))
            root[b] = a
    sizes = Counter(find(u) for u in root)
    return {(u, find(u), sizes[find(u)]) for u in root}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_linked_users_equal_a_plain_search(spark, data_root, store, tables):
    folder = f"{data_root}/{tables}"
    rows = Inputs(spark, folder).history().collect()
    pairs = {(r[USER], r[CLICK]) for r in rows if r[USER] not in (None, "undefined") and r[CLICK] is not None}
    assert bag(reports.linked_user_groups(spark, folder)) == Counter(grouped(pairs))


def test_linked_users_follow_long_chains_and_much_shared_clicks(spark, store):
    # Made-up ids: a chain of 40 users, one click of 500 users, and users without company.
    pairs = [(f"c{i * 7 % 40:02}", f"k{j}") for i in range(40) for j in (i, i + 1)]
    pairs += [(f"m{i}", "much") for i in range(500)] + [("", "own"), ("", "own"), ("alone", "other")]
    found = linked_users(spark.createDataFrame(pairs, f"{USER} string, {CLICK} string"), f"{store}/groups")
    assert bag(found) == Counter(grouped(pairs))
    nothing = spark.createDataFrame([], f"{USER} string, {CLICK} string")
    assert linked_users(nothing, f"{store}/none").collect() == []


def test_written_feed_is_delivered_whole_through_refusals_and_a_stop(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    seen = f"{store}/seen"
    os.makedirs(seen)

    def refuses_twice(batch, lines):
        # A made-up outage: each batch is accepted at its third attempt.
        with open(f"{seen}/{batch}", "a+") as log:
            log.seek(0)
            before = len(log.read())
            log.write("x")
        return "sent" if before >= 2 else "refused"

    with pytest.raises(RuntimeError):
        delivery.deliver_written_feed(spark, folder, max_bytes=700, send=refuses_twice, max_attempts=1)
    sent = delivery.deliver_written_feed(spark, folder, max_bytes=700, send=refuses_twice).collect()
    assert Counter((r.gclid, r.timestampMicros) for r in sent) == bag(daily.as_of_primary_click_feed(spark, folder))
    assert {r.attempts for r in sent} == {3} and len({r.batch for r in sent}) > 1
    assert delivery.deliver_written_feed(spark, folder, env="nowhere").collect() == []


def test_published_files_are_single_and_replaced(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    for _ in range(2):
        found = backfill.publish_outbound_files(spark, folder, "20240112").collect()
    names = {r.file for r in found}
    assert names == {n for n in os.listdir(f"{store}/outbound") if not n.startswith(".")}
    assert f"API[CM]_config[prod]_size[4]_{DEFAULT_LAST_DAY}.ndjson" in names and len(names) == 4
    rows = Counter(r.run_day for r in backfill.backfill_range(spark, folder, "20240112").collect())
    for r in found:
        with open(f"{store}/outbound/{r.file}") as file:
            assert len(file.read().splitlines()) == r.rows
        if r.kind == "ndjson":
            assert r.rows == rows[r.run_day]


def test_a_daily_run_names_its_exports_for_the_receivers(spark, data_root, store):
    folder, day = f"{data_root}/sf0.01", "20240114"
    names = {f"API[CM]_config[prod]_size[4]_{day}.ndjson", daily.MERGED_CSV_NAME}
    parts = {r.output: r.rows for r in daily.daily_run(spark, folder, day).collect()}
    assert parts["ndjson"] == parts["feed_a"] > 0 and parts["csv"] == parts["feed_b"]
    assert set(os.listdir(f"{store}/exports/outbound")) | set(os.listdir(f"{store}/exports/merged")) == names
    for _ in range(2):
        assert {r.output: r.rows for r in daily.daily_run(spark, folder, day, single_files=True).collect()} == parts
    assert {n for n in os.listdir(f"{store}/outbound") if not n.startswith(".")} == names
    assert os.listdir(f"{store}/_work") == []
    for name, output in zip(sorted(names), ("ndjson", "csv"), strict=True):
        with open(f"{store}/outbound/{name}") as file:
            assert len(file.read().splitlines()) == parts[output]


def test_catch_up_feed_holds_what_the_daily_runs_missed(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    days = day_range("20240111", "20240114")
    got = bag(backfill.catch_up_feed(spark, folder, days[0], days[-1]))
    inputs = Inputs(spark, folder)
    given = inputs.ledger_table().collect()
    outside = {(r[USER], r[DAY_COLUMN]) for r in given if r[DAY_COLUMN] not in days}
    users_then, sent = set(outside), set()
    history = {(r[USER], r[CLICK]) for r in inputs.history().collect() if None not in (r[USER], r[CLICK])}
    for day in days:
        start = run_start(day)
        then = {tuple(r) for r in inputs.history(visible_at=start).collect()}
        clicks = feeds.day_funnel(inputs.events(visible_at=start), day).clicks.collect()
        barred = {u for u, d in users_then if d < day}
        new = {r["click"] for r in clicks if r[USER] not in barred} - {None}
        users_then |= {(u, day) for u, c in then if c in new and u is not None}
        sent |= new
    reported = {u for u, d in outside if d < days[0]} | {u for u, c in history if c in sent}
    expected, done = Counter(), set()
    for day in days:
        rows = [r for r in daily.attribute_clicks(spark, folder, day).collect() if r["click"] is not None]
        rows = [r for r in rows if r[USER] not in reported | done]
        expected.update({(day, r[USER], r["click"], round(r["activated_at"].timestamp() * 1e6)) for r in rows})
        done |= {r[USER] for r in rows}
    assert got == expected and got
    ledger = inputs.ledger(ShardStore(spark, store))
    assert done <= {r[USER] for r in ledger.shards().where(f"{DAY_COLUMN} = '{days[-1]}'").collect()}

    # Neither a further call over some of the days nor the last day's run anew sends a click twice.
    again = backfill.catch_up_feed(spark, folder, "20240113", "20240115").collect()
    assert not {r.gclid for r in again} & {r[2] for r in got}
    daily.daily_run(spark, folder, days[-1]).collect()
    assert done <= {r[USER] for r in ledger.shards().where(f"{DAY_COLUMN} = '{days[-1]}'").collect()}


def test_restated_conversions_are_retracted(spark, data_root, store):
    days = day_range("20240113", "20240114")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for region in REGIONS:
        os.makedirs(f"{folder}/conversions_{region}.parquet")
        shutil.copy(f"{data_root}/sf0.01/conversions_{region}.parquet", f"{folder}/conversions_{region}.parquet/part-0.parquet")
    shutil.copy(f"{data_root}/sf0.01/ledger_users.parquet", folder)
    sent = {tuple(r) for r in daily.as_of_primary_click_feed(spark, folder, days[0]).collect() if r.gclid is not None}
    withdrawn = min(sent)
    rows = Inputs(spark, folder).log(list(CONVERSION_LOG_TYPES), with_source=False).where(F.col(CLICK) == withdrawn[0])
    # A made-up restatement, long after the runs: everything with this click happened an hour earlier.
    later = rows.withColumns({MODIFIED: F.col(MODIFIED) + F.expr("INTERVAL 90 DAYS"), TS: F.col(TS) - F.expr("INTERVAL 1 HOUR")})
    later.write.mode("append").parquet(f"{folder}/conversions_emea.parquet")
    got = {tuple(r) for r in backfill.retract_conversions(spark, folder, *days).collect()}
    assert (days[0], *withdrawn) in got

    versions = {}
    for r in Inputs(spark, folder).log(list(CONVERSION_LOG_TYPES), with_source=False).collect():
        versions.setdefault(r[CONVERSION_ID], set()).add(r)
    newest = [r for rows in versions.values() for r in rows if r[MODIFIED] == max(x[MODIFIED] for x in rows)]
    current = spark.createDataFrame(newest, LOG_SCHEMA).select(*EVENT_COLUMNS).where("user_id <> 'undefined'")
    upheld = set()
    for day in days:
        clicks = feeds.day_funnel(current, day).clicks.collect()
        upheld |= {(day, r["click"], round(r["activated_at"].timestamp() * 1e6)) for r in clicks}
    sent = {tuple(r) for r in feed_a_rows(ShardStore(spark, store), days).collect() if r.gclid is not None}
    assert got == sent - upheld and sent & upheld
