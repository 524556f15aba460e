"""Upload records, size-bounded batches and receipts."""

import json
import os
import uuid
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from convfunnel.jobs import daily, delivery
from convfunnel.schema import MODIFIED, REGIONS


def test_batches_respect_the_cap_and_keep_every_record(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    cap = 700
    batches = [tuple(r) for r in delivery.size_bounded_batches(spark, folder, max_bytes=cap).collect()]
    feed = Counter(tuple(r) for r in daily.primary_click_feed(spark, folder).collect())
    assert Counter((g, t) for _, g, t, _ in batches) == feed
    sizes, counts = defaultdict(int), Counter()
    for batch, _, _, size in batches:
        sizes[batch] += size
        counts[batch] += 1
    assert all(sizes[b] <= cap or counts[b] == 1 for b in sizes)
    assert len(sizes) > 1
    again = [tuple(r) for r in delivery.size_bounded_batches(spark, folder, max_bytes=cap).collect()]
    assert Counter(again) == Counter(batches)


def test_every_batch_is_delivered_once_with_a_receipt(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    receipts = delivery.deliver_batches(spark, folder, max_bytes=700).collect()
    batches = {r.batch for r in delivery.size_bounded_batches(spark, folder, max_bytes=700).collect()}
    assert {r.batch for r in receipts} == batches
    assert {r.status for r in receipts} == {"sent"}
    outbox = f"{store}/outbox/prod/20240114"
    lines = sum(len(open(os.path.join(outbox, f)).read().splitlines()) for f in os.listdir(outbox))
    assert lines == sum(r.rows for r in receipts)


def test_a_failing_sender_gives_failed_receipts(spark, data_root, store):
    def refuse(batch, lines):
        raise ConnectionError("made-up outage for this test")

    receipts = delivery.deliver_batches(spark, f"{data_root}/sf0.01", send=refuse).collect()
    assert receipts and all(r.status.startswith("failed: ConnectionError") for r in receipts)


def test_unknown_environment_gives_no_payloads(spark, data_root, store):
    assert delivery.conversion_payloads(spark, f"{data_root}/sf0.01", env="nowhere").count() == 0


def test_redelivery_resends_exactly_the_failed_batches(spark, data_root, store):
    folder = f"{data_root}/sf0.01"

    def flaky(batch, lines):
        if batch % 2:
            raise TimeoutError("made-up timeout for this test")
        return "sent"

    first = delivery.deliver_batches(spark, folder, max_bytes=700, send=flaky).collect()
    failed = {r.batch for r in first if r.status != "sent"}
    assert failed and len(failed) < len(first)
    resent = delivery.redeliver_failed_batches(spark, folder, max_bytes=700).collect()
    assert {r.batch for r in resent} == failed
    assert {r.status for r in resent} == {"sent"} and {r.attempt for r in resent} == {1}
    assert sum(r.rows for r in resent) == sum(r.rows for r in first if r.batch in failed)
    assert delivery.redeliver_failed_batches(spark, folder, max_bytes=700).count() == 0


def test_redelivery_without_receipts_sends_every_batch(spark, data_root, store):
    folder = f"{data_root}/sf0.01"
    resent = delivery.redeliver_failed_batches(spark, folder, max_bytes=700).collect()
    batches = {r.batch for r in delivery.size_bounded_batches(spark, folder, max_bytes=700).collect()}
    assert {r.batch for r in resent} == batches and {r.attempt for r in resent} == {0}


def test_the_latest_attempt_decides_what_is_outstanding(spark):
    from convfunnel.operators.delivery import outstanding_batches

    batches = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (4, "e")], "batch long, line string"
    )
    receipts = spark.createDataFrame(
        [
            (1, "failed: TimeoutError", 0),
            (1, "sent", 1),  # failed, then sent: done
            (2, "sent", 0),
            (2, "failed: TimeoutError", 1),  # a later attempt failed: resend
            (3, "failed: TimeoutError", 0),
        ],
        "batch long, status string, attempt int",
    )
    rows = sorted(tuple(r) for r in outstanding_batches(batches, receipts).collect())
    assert rows == [(2, "c"), (3, "d"), (4, "e"), (4, "e")]


def test_late_rows_change_nothing_about_a_redelivery(spark, data_root, store, tmp_path):
    folder, accepted = f"{data_root}/sf0.01", f"{tmp_path}/accepted"
    early = tmp_path / "early"
    early.mkdir()
    for name in ("ledger_users", "delivery_profiles"):
        os.symlink(f"{folder}/{name}.parquet", early / f"{name}.parquet")
    for region in REGIONS:
        log = spark.read.parquet(f"{folder}/conversions_{region}.parquet")
        log.where(F.col(MODIFIED) <= "2024-01-14 19:00:00").write.parquet(f"{early}/conversions_{region}.parquet")
    os.mkdir(accepted)

    def flaky(batch, lines):
        if batch % 2:
            raise TimeoutError("made-up timeout for this test")
        return keep(batch, lines)

    def keep(batch, lines):
        with open(f"{accepted}/{batch}-{uuid.uuid4().hex}", "w") as out:
            out.write("\n".join(lines))
        return "sent"

    delivery.deliver_batches(spark, str(early), max_bytes=700, send=flaky).collect()
    feed = Counter(r.gclid for r in spark.read.parquet(f"{store}/feed_a/partition_day=20240114").collect())
    delivery.redeliver_failed_batches(spark, folder, max_bytes=700, send=keep).collect()
    sent = [json.loads(line) for f in os.listdir(accepted) for line in open(f"{accepted}/{f}").read().splitlines()]
    assert Counter(r.get("gclid") for r in sent) == feed
