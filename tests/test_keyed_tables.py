"""Tables kept current batch by batch, and the stored event log."""

import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest

from convfunnel.jobs import backfill, daily, event_log, streaming
from convfunnel.jobs.inputs import DEFAULT_DAY, Inputs
from convfunnel.plans import feeds
from convfunnel.schema import CLICK, CONVERSION_LOG_TYPES, DAY_COLUMN, MODIFIED, REGIONS, USER
from convfunnel.sources.store import PartedTable, ShardStore
from convfunnel.streaming import current_conversions


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def growing(spark, data_root):
    """A copy of the tables whose logs are folders, to which files can be added."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for region in REGIONS:
        os.makedirs(f"{folder}/conversions_{region}.parquet")
        shutil.copy(f"{data_root}/sf0.01/conversions_{region}.parquet", f"{folder}/conversions_{region}.parquet/part-0.parquet")
    shutil.copy(f"{data_root}/sf0.01/ledger_users.parquet", folder)
    return folder


def expected_pairs(spark, folder):
    first = {}
    for r in Inputs(spark, folder).log([CLICK, USER, MODIFIED], with_source=False).collect():
        if r[CLICK] is not None and r[USER] is not None:
            first[r[CLICK], r[USER]] = min(r[MODIFIED], first.get((r[CLICK], r[USER]), r[MODIFIED]))
    return Counter((c, u, t) for (c, u), t in first.items())


def test_click_index_follows_the_log_and_gives_the_ledger(spark, data_root, growing, store):
    assert bag(streaming.click_user_index(spark, growing)) == expected_pairs(spark, growing)
    untouched = ShardStore(spark, store).table("click_users", "bucket")
    before = untouched._latest()[1]["parts"]
    few = spark.read.parquet(f"{data_root}/sf0.001/conversions_apac.parquet").limit(5)
    few.write.mode("append").parquet(f"{growing}/conversions_apac.parquet")
    assert bag(streaming.click_user_index(spark, growing)) == expected_pairs(spark, growing)
    changed = {part for part, slot in untouched._latest()[1]["parts"].items() if before.get(part) != slot}
    assert len(changed) <= 5  # five rows rewrite five buckets at most
    indexed = bag(daily.ledger_update(spark, growing, click_index=True))
    assert indexed == bag(daily.ledger_update(spark, growing)) and indexed


def test_outdated_conversions_leave_the_table(spark, growing, store):
    rows = streaming.streaming_current_conversions(spark, growing)
    table = ShardStore(spark, store).table("current_conversions", "bucket")
    stored = table.read(spark.createDataFrame([], "conversionId long, user_id string").schema)
    assert stored.count() == rows.count()


def test_event_log_holds_every_row_once_through_stops_and_repeats(spark, data_root, store, monkeypatch):
    folder = f"{data_root}/sf0.01"
    event_log.ingest_event_log(spark, folder, last="20240110", at_once=100)
    publish, calls = PartedTable._publish, []

    def stops_once(table, number, manifest):
        calls.append(number)
        if len(calls) == 1:
            raise KeyboardInterrupt
        publish(table, number, manifest)

    monkeypatch.setattr(PartedTable, "_publish", stops_once)
    with pytest.raises(KeyboardInterrupt):
        event_log.ingest_event_log(spark, folder)
    event_log.ingest_event_log(spark, folder)
    log = event_log.ingest_event_log(spark, folder)
    columns = ["source", *CONVERSION_LOG_TYPES]
    assert bag(log.select(columns)) == bag(Inputs(spark, folder).log(list(CONVERSION_LOG_TYPES)).select(columns))
    assert log.where("event_day is distinct from to_date(conversionTimestamp)").isEmpty()

    events = event_log.window_events(ShardStore(spark, store), DEFAULT_DAY)
    assert "PartitionFilters: [isnotnull(event_day" in events._jdf.queryExecution().executedPlan().toString()
    ledger = Inputs(spark, folder).ledger_table().where(f"{DAY_COLUMN} < '{DEFAULT_DAY}'")
    feed = feeds.primary_click_feed(events, ledger, DEFAULT_DAY)
    assert bag(feed) == bag(daily.primary_click_feed(spark, folder)) and not feed.isEmpty()


@pytest.mark.parametrize("frequent", [2, 10_000])
def test_current_rows_of_frequent_and_missing_ids(spark, store, monkeypatch, frequent):
    monkeypatch.setattr(current_conversions, "FREQUENT", frequent)
    # Made-up versions (id, write time, text): copies, ties, a missing id and missing write times.
    rows = [(1, 5, "a")] * 4 + [(1, 5, "b"), (1, 4, "c"), (2, 1, "d"), (2, None, "e"), (3, None, "f")]
    rows += [(None, 7, "g")] * 3 + [(None, 7, None), (None, 6, "h")]
    log = spark.createDataFrame(rows, f"conversionId long, {MODIFIED} long, text string")
    expected = Counter([(1, 5, "a"), (1, 5, "b"), (2, 1, "d"), (3, None, "f"), (None, 7, "g"), (None, 7, None)])
    assert bag(current_conversions.current_versions(log, store)) == expected


def test_divided_conversions_are_not_shuffled_again(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/conversions_na.parquet").selectExpr("*", "conversionId % 8 AS share")
    plan = current_conversions.newest_versions(rows.repartition("share"), "share")._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange ") == 1


def test_divided_conversions_are_merged_in_one_sort(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/conversions_na.parquet").selectExpr("*", "conversionId % 8 AS share")
    plan = current_conversions.newest_versions(rows.repartition("share"), "share")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort ") == 1 and "Aggregate" not in plan


def test_retraction_stores_the_log_only_as_current_conversions(spark, data_root, store):
    backfill.retract_conversions(spark, f"{data_root}/sf0.001", "20240108", "20240109").collect()
    aside = glob.glob(f"{store}/_work/*/current-*/*")
    assert aside and sum(spark.read.parquet(path).count() for path in aside) == 0
    assert ShardStore(spark, store).table("current_conversions", "bucket").parts()
