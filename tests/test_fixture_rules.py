"""The funnel's rules on a hand-written log whose results were derived by hand."""

import tempfile
from collections import Counter

import pytest

from convfunnel.jobs import daily
from tests import fixture_data as fx


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fx.write_tables(spark, folder)
    return folder


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_feed_a(spark, tables, store):
    assert bag(daily.primary_click_feed(spark, tables, fx.DAY)) == Counter(fx.FEED_A)


def test_ledger_shard(spark, tables, store):
    users = [r.user_id for r in daily.ledger_update(spark, tables, fx.DAY).collect()]
    assert sorted(users) == sorted(fx.LEDGER)


def test_feed_b(spark, tables, store):
    rows = daily.merged_click_feed(spark, tables, fx.DAY).collect()
    assert Counter((r.Microsoft_Click_ID, r.Conversion_Time) for r in rows) == Counter(fx.FEED_B)
    assert {r.Conversion_Name for r in rows} == {"Double Activation"}
    assert all(r.Conversion_Value is None and r.Conversion_Currency is None for r in rows)


def test_rerun_and_next_day(spark, tables, store):
    first = {r.output: r.rows for r in daily.daily_run(spark, tables, fx.DAY).collect()}
    assert first == {"feed_a": 8, "ndjson": 8, "ledger": 8, "feed_b": 10, "csv": 10}
    again = {r.output: r.rows for r in daily.daily_run(spark, tables, fx.DAY).collect()}
    assert again == first
    # The next day only the NULL-click user repeats: it never entered the ledger.
    daily.daily_run(spark, tables, "20240109").collect()
    from convfunnel.sources.store import ShardStore

    shard = ShardStore(spark, store).read_shard("feed_a", "20240109", daily.FEED_A_SCHEMA)
    assert [tuple(r)[:2] for r in shard.collect()] == [(None, 1704412800000000)]


def test_exports_round_trip(spark, tables, store):
    assert bag(daily.export_primary_ndjson(spark, tables, fx.DAY)) == Counter(fx.FEED_A)
    csv = daily.export_merged_csv(spark, tables, fx.DAY).collect()
    assert Counter((r.Microsoft_Click_ID, r.Conversion_Time) for r in csv) == Counter(fx.FEED_B)


def test_all_shards_scope_suppresses_own_day(spark, tables, store):
    # After day D's ledger shard exists, the all-shards scope drops the users it reported.
    daily.daily_run(spark, tables, fx.DAY).collect()
    from convfunnel.jobs.inputs import Inputs
    from convfunnel.plans import feeds

    inputs = Inputs(spark, tables)
    ledger = inputs.ledger(inputs.store("x"))
    rows = bag(feeds.primary_click_feed(inputs.events(), ledger.shards(), fx.DAY))
    assert rows == Counter([(None, 1704412800000000)])


def test_strict_not_in_empties_on_null_ledger_user(spark, tables):
    from convfunnel.jobs.inputs import Inputs
    from convfunnel.operators.suppression import suppress_reported_strict
    from convfunnel.plans import feeds

    inputs = Inputs(spark, tables)
    clicks = feeds.day_funnel(inputs.events(), fx.DAY).clicks
    # A ledger with a NULL user, made up for this test.
    ledger = spark.createDataFrame([("seen",), (None,)], "user_id string")
    assert suppress_reported_strict(clicks, ledger).count() == 0
    ledger_ok = spark.createDataFrame([("seen",)], "user_id string")
    assert suppress_reported_strict(clicks, ledger_ok).count() == len(fx.FEED_A)
