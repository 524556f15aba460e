"""Streaming jobs against the batch definition of each closed day, and restarts."""

import tempfile
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from convfunnel.functions.time import day_range, parse_day
from convfunnel.jobs import streaming
from convfunnel.jobs.inputs import Inputs
from convfunnel.operators import funnel as fn
from convfunnel.plans import feeds
from convfunnel.schema import DAY_COLUMN, MODIFIED, REGIONS, USER
from convfunnel.streaming.current_conversions import current_versions
from convfunnel.streaming.run_days import visible_to_run_day


def test_suppressed_feed_matches_a_sequential_fold_on_visible_rows(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    first, last = "20240105", "20240109"
    got = Counter(tuple(r) for r in streaming.streaming_suppressed_feed(spark, folder, first, last).collect())
    inputs = Inputs(spark, folder)
    ledger = inputs.ledger_table().select(USER, DAY_COLUMN)
    expected = Counter()
    for day in day_range(first, last):
        close = parse_day(day) + timedelta(hours=19)
        clicks = feeds.day_funnel(inputs.events(visible_at=close), day).clicks
        feed = feeds.primary_feed_rows(clicks, ledger.where(F.col(DAY_COLUMN) < day)).collect()
        expected.update((day, *tuple(r)) for r in feed)
        reported = spark.createDataFrame(feed, "gclid string, timestampMicros long")
        users = [(r[0], day) for r in feeds.ledger_update(inputs.history(visible_at=close), reported).collect()]
        ledger = ledger.unionByName(spark.createDataFrame(users, "user_id string, partition_day string"))
    assert got == expected


def test_activation_feed_restarts_without_repeating_or_losing_days(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.convfunnel.store", root)
    try:
        streaming.streaming_activation_feed(spark, folder, "20240101", "20240110").collect()
        again = Counter(tuple(r) for r in streaming.streaming_activation_feed(spark, folder, "20240101", "20240120").collect())
    finally:
        spark.conf.unset("spark.convfunnel.store")
    fresh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.convfunnel.store", fresh)
    try:
        whole = Counter(tuple(r) for r in streaming.streaming_activation_feed(spark, folder, "20240101", "20240120").collect())
    finally:
        spark.conf.unset("spark.convfunnel.store")
    assert again == whole
    assert max(again.values(), default=1) == 1


def test_current_conversions_do_not_depend_on_batches_or_restarts(spark, data_root, store):
    rows = spark.read.parquet(f"{data_root}/sf0.001/conversions_na.parquet")
    whole = Counter(tuple(r) for r in current_versions(rows, f"{store}/whole").collect())
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    later = rows.withColumns({MODIFIED: F.col(MODIFIED) + F.expr("INTERVAL 1 DAY"), "user_id": F.lit("restated")})
    for region in REGIONS:
        # A made-up arrival: newer versions come first, the older ones after a restart.
        later.limit(50).write.parquet(f"{folder}/conversions_{region}.parquet")
    first = streaming.streaming_current_conversions(spark, folder).collect()
    assert first and {r["user_id"] for r in first} == {"restated"}
    rows.write.mode("append").parquet(f"{folder}/conversions_na.parquet")
    got = Counter(tuple(r) for r in streaming.streaming_current_conversions(spark, folder).collect())
    everything = spark.read.parquet(*[f"{folder}/conversions_{r}.parquet" for r in REGIONS])
    assert got == Counter(tuple(r) for r in current_versions(everything, f"{store}/all").collect())
    restated = {r["conversionId"] for r in first}
    assert {r for r in got if r[0] not in restated} == {r for r in whole if r[0] not in restated}
    assert {r[3] for r in got if r[0] in restated} == {"restated"}


def test_a_run_sees_rows_written_by_its_start(spark):
    days = day_range("20240103", "20240106")
    starts = [parse_day(day) + timedelta(hours=19) for day in days]
    # Made-up write times on, just before and just after the starts of runs, and none.
    written = [start + timedelta(microseconds=shift) for start in starts for shift in (-1, 0, 1)] + [None]
    times = [parse_day("20240102") + timedelta(microseconds=shift) for shift in (-1, 0, 1)] + [parse_day("20231228")]
    rows = [(f"{i}-{j}", t, m) for i, t in enumerate(times) for j, m in enumerate(written)]
    log = spark.createDataFrame(rows, f"{USER} string, conversionTimestamp timestamp, {MODIFIED} timestamp")
    seen = streaming._visible_events(log, days).collect()
    assert len(seen) == len({r[USER] for r in seen})
    spans = {(r[USER], day) for r in seen for day in days if r[fn.FIRST_RUN] <= fn._epoch_day(day) <= r[fn.LAST_RUN]}
    expected = fn.window_for_days(log, days[0], days[-1]).where(visible_to_run_day())
    assert spans == {(r[USER], r[fn.RUN_DAY]) for r in expected.collect()} and spans
