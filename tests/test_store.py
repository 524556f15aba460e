"""Tables with parts that are replaced as a whole, also when a write is cut off."""

from collections import Counter

import pytest

from convfunnel.jobs import daily, delivery
from convfunnel.jobs.inputs import DEFAULT_DAY
from convfunnel.schema import LEDGER_SCHEMA
from convfunnel.sources.store import PartedTable, ShardStore


def users(spark, *names):
    return spark.createDataFrame([(n,) for n in names], LEDGER_SCHEMA)


def held(store, day=None):
    rows = store.read("t", LEDGER_SCHEMA) if day is None else store.read_shard("t", day, LEDGER_SCHEMA)
    return sorted(tuple(r) for r in rows.collect())


@pytest.fixture
def stopped(monkeypatch):
    """Makes every write end after its rows and before it is published."""

    def stop(*_):
        raise KeyboardInterrupt

    def start():
        monkeypatch.setattr(PartedTable, "_publish", stop)
        return monkeypatch.undo

    return start


def test_a_cut_off_write_leaves_the_old_shard(spark, store, stopped):
    shards = ShardStore(spark, store)
    shards.write_shard(users(spark, "a", "b"), "t", "20240101", LEDGER_SCHEMA)
    more = spark.createDataFrame([("c", "20240101"), ("d", "20240102")], "user_id string, partition_day string")
    go_on = stopped()
    for write in (
        lambda: shards.write_shard(users(spark, "x"), "t", "20240101", LEDGER_SCHEMA),
        lambda: shards.write_shard(users(spark, "x"), "t", "20240103", LEDGER_SCHEMA),
        lambda: shards.write_shards(more, "t", ["20240101", "20240102", "20240103"], LEDGER_SCHEMA),
    ):
        with pytest.raises(KeyboardInterrupt):
            write()
        assert shards.days("t") == ["20240101"]
        assert held(shards) == [("a", "20240101"), ("b", "20240101")]
    go_on()
    shards.write_shards(more, "t", ["20240101", "20240102", "20240103"], LEDGER_SCHEMA)
    assert shards.days("t") == ["20240101", "20240102", "20240103"]
    assert held(shards) == [("c", "20240101"), ("d", "20240102")]
    assert held(shards, "20240103") == [] and held(shards, "20240104") == []


def test_shards_are_replaced_again_and_again_and_can_be_emptied(spark, store):
    shards = ShardStore(spark, store)
    for names in (["a"], ["b", "b"], [], ["c"], ["d"]):
        shards.write_shard(users(spark, *names), "t", "20240101", LEDGER_SCHEMA)
        assert held(shards) == [(n, "20240101") for n in names]
    nothing = spark.createDataFrame([], "user_id string, partition_day string")
    shards.write_shards(nothing, "t", ["20240101"], LEDGER_SCHEMA)
    assert shards.days("t") == ["20240101"] and held(shards) == []


def test_two_writers_cannot_publish_over_each_other(spark, store):
    table = ShardStore(spark, store).table("t")
    number, manifest = table._latest()
    table._publish(number + 1, manifest)
    with pytest.raises(Exception, match="exist"):
        table._publish(number + 1, manifest)


def test_delivery_after_a_cut_off_run_sends_the_whole_feed(spark, data_root, store, stopped):
    folder = f"{data_root}/sf0.01"
    go_on = stopped()
    with pytest.raises(KeyboardInterrupt):
        delivery.deliver_written_feed(spark, folder)
    go_on()
    assert ShardStore(spark, store).days(daily.FEED_A) == []
    sent = Counter((r.gclid, r.timestampMicros) for r in delivery.deliver_written_feed(spark, folder).collect())
    feed = daily.as_of_primary_click_feed(spark, folder, DEFAULT_DAY).collect()
    assert sent == Counter(tuple(r) for r in feed) and sent
