"""Delivery jobs: profile checks, upload records, batches and receipts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.jobs.daily import _write_feed_a, stored_funnel, written_feed_a
from convfunnel.jobs.inputs import DEFAULT_DAY, DEFAULT_ENV, Inputs
from convfunnel.operators import delivery as dv
from convfunnel.plans import feeds
from convfunnel.sources.conversions import require_columns
from convfunnel.sources.store import ShardStore, path_exists, qualified

# Default byte cap of one upload batch.
DEFAULT_MAX_BYTES = 4_000_000

PROFILE_TYPES = {
    "env": T.StringType(),
    "api": T.StringType(),
    "cmAccountId": T.StringType(),
    "cmConfig": T.StructType(
        [
            T.StructField("idType", T.StringType()),
            T.StructField(
                "conversion",
                T.StructType(
                    [
                        T.StructField("floodlightConfigurationId", T.StringType()),
                        T.StructField("floodlightActivityId", T.StringType()),
                        T.StructField("quantity", T.LongType()),
                    ]
                ),
            ),
        ]
    ),
}


def _profiles(inputs: Inputs) -> DataFrame:
    return require_columns(inputs.table("delivery_profiles"), PROFILE_TYPES, "delivery_profiles")


def delivery_profile_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each environment's delivery profile has every field an upload needs."""
    return dv.profile_problems(_profiles(Inputs(spark, tables_dir)))


def _payloads(inputs: Inputs, day: str, env: str, label: str) -> DataFrame:
    store = inputs.store(label)
    clicks = stored_funnel(inputs, store, day).clicks
    feed = _write_feed_a(store, feeds.primary_feed_rows(clicks, inputs.ledger(store).before(day)), day)
    return dv.conversion_payloads(feed, _profiles(inputs), env)


def conversion_payloads(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, env: str = DEFAULT_ENV
) -> DataFrame:
    """Each feed A row of ``day`` with the constant fields of ``env``'s delivery profile."""
    return _payloads(Inputs(spark, tables_dir), day, env, "conversion_payloads")


def _batches(inputs: Inputs, day: str, env: str, max_bytes: int, label: str) -> DataFrame:
    return _cut(_payloads(inputs, day, env, label), max_bytes)


def _cut(payloads: DataFrame, max_bytes: int) -> DataFrame:
    lines = payloads.select(F.octet_length(dv.payload_line(payloads)).alias("b"))
    total = lines.agg(F.sum("b")).first()[0] or 0
    buckets = max(1, math.ceil(total / (64 * max_bytes)))
    return dv.size_bounded_batches(payloads, max_bytes, buckets)


def size_bounded_batches(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    env: str = DEFAULT_ENV,
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """The day's upload records split into batches of at most ``max_bytes`` serialized bytes."""
    batches = _batches(Inputs(spark, tables_dir), day, env, max_bytes, "size_bounded_batches")
    return batches.select("batch", "gclid", "timestampMicros", "bytes")


RECEIPT_COLUMNS = [f.name for f in dv.RECEIPT_SCHEMA.fields]
ATTEMPT = "attempt"
STORED_RECEIPT_SCHEMA = T.StructType(list(dv.RECEIPT_SCHEMA.fields) + [T.StructField(ATTEMPT, T.IntegerType())])


def _receipts_path(root: str, env: str, day: str) -> str:
    return f"{root}/receipts/{env}/{day}"


BATCH_SCHEMA = "batch bigint, line string, bytes bigint"


def _batches_path(root: str, env: str, day: str) -> str:
    return f"{root}/batches/{env}/{day}"


def _store_batches(store: ShardStore, batches: DataFrame, path: str) -> DataFrame:
    """Write the batches of a day's first delivery; every later attempt resends from this table."""
    batches.select("batch", "line", "bytes").write.mode("overwrite").parquet(path)
    return store.spark.read.schema(BATCH_SCHEMA).parquet(path)


def _outbox(store: ShardStore, env: str, day: str) -> dv.FolderSender:
    return dv.FolderSender(qualified(store.spark, f"{store.root}/outbox/{env}/{day}"))


def deliver_batches(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    env: str = DEFAULT_ENV,
    max_bytes: int = DEFAULT_MAX_BYTES,
    send=None,
) -> DataFrame:
    """Send each batch through ``send`` (default: NDJSON objects in the store's outbox).

    The batches are written before they are sent, and their receipts before
    they are returned (attempt 0, replacing earlier attempts), so
    ``redeliver_failed_batches`` can resend exactly what failed.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("deliver_batches")
    batches = _store_batches(store, _batches(inputs, day, env, max_bytes, "deliver_batches"), _batches_path(store.root, env, day))
    sender = send or _outbox(store, env, day)
    receipts = dv.deliver_batches(batches, sender).withColumn(ATTEMPT, F.lit(0))
    path = _receipts_path(store.root, env, day)
    receipts.write.mode("overwrite").partitionBy(ATTEMPT).parquet(path)
    return spark.read.schema(STORED_RECEIPT_SCHEMA).parquet(path).select(*RECEIPT_COLUMNS)


def redeliver_failed_batches(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    env: str = DEFAULT_ENV,
    max_bytes: int = DEFAULT_MAX_BYTES,
    send=None,
) -> DataFrame:
    """Resend the batches of ``day`` whose latest receipt failed, or that have none.

    The batches are those written at the first delivery, so rows that arrived
    since change nothing. The new receipts are written as the next attempt
    beside the earlier ones and returned with ``attempt``; once every batch
    is sent, a further call sends nothing. Without any receipts (no delivery
    yet, or one stopped before writing them) every batch is sent, which keeps
    delivery at least once.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("redeliver_failed_batches")
    written = _batches_path(store.root, env, day)
    if path_exists(spark, f"{written}/_SUCCESS"):
        batches = spark.read.schema(BATCH_SCHEMA).parquet(written)
    else:
        batches = _store_batches(store, _batches(inputs, day, env, max_bytes, "redeliver_failed_batches"), written)
    sender = send or _outbox(store, env, day)
    path = _receipts_path(store.root, env, day)
    attempt = 0
    if path_exists(spark, path):
        earlier = spark.read.schema(STORED_RECEIPT_SCHEMA).parquet(path)
        last = earlier.agg(F.max(ATTEMPT)).first()[0]
        if last is not None:
            attempt = last + 1
            batches = dv.outstanding_batches(batches, earlier)
    target = f"{path}/{ATTEMPT}={attempt}"
    dv.deliver_batches(batches, sender).write.mode("overwrite").parquet(target)
    return spark.read.schema(dv.RECEIPT_SCHEMA).parquet(target).withColumn(ATTEMPT, F.lit(attempt))


PAYLOAD_SCHEMA = (
    "gclid string, timestampMicros bigint, cmAccountId string, idType string, "
    "floodlightConfigurationId string, floodlightActivityId string, quantity bigint"
)


def deliver_written_feed(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    env: str = DEFAULT_ENV,
    max_bytes: int = DEFAULT_MAX_BYTES,
    send=None,
    max_attempts: int = 50,
) -> DataFrame:
    """Upload feed A as the run of ``day`` wrote it, until every batch is accepted.

    The records of each batch are stored before the first attempt, and a receipt
    per batch and attempt after it. So a refused batch is sent again with equal
    records, rows that arrived since change nothing, and a stopped delivery
    continues where it was. Raises if batches are still refused after
    ``max_attempts`` attempts of one call; a further call goes on with them.
    Returns each record with its ``batch`` and how often that was sent.
    """
    inputs = Inputs(spark, tables_dir)
    store = inputs.store("deliver_written_feed")
    root = f"{store.root}/written_feed_delivery/{env}/{day}"
    if path_exists(spark, f"{root}/batches/_SUCCESS"):
        batches = spark.read.schema(BATCH_SCHEMA).parquet(f"{root}/batches")
    else:
        payloads = dv.conversion_payloads(written_feed_a(inputs, store, day), _profiles(inputs), env)
        batches = _store_batches(store, _cut(payloads, max_bytes), f"{root}/batches")
    sender = send or _outbox(store, env, day)
    for tried in range(max_attempts + 1):
        receipts = spark.createDataFrame([], STORED_RECEIPT_SCHEMA)
        if path_exists(spark, f"{root}/receipts"):
            receipts = spark.read.schema(STORED_RECEIPT_SCHEMA).parquet(f"{root}/receipts")
        open_batches = dv.outstanding_batches(batches, receipts)
        if open_batches.isEmpty():
            break
        if tried == max_attempts:
            raise RuntimeError(f"batches of {day} are still refused after {max_attempts} attempts")
        attempt = (receipts.agg(F.max(ATTEMPT)).first()[0] or 0) + 1
        dv.deliver_batches(open_batches, sender).write.mode("overwrite").parquet(f"{root}/receipts/{ATTEMPT}={attempt}")
    attempts = receipts.groupBy("batch").agg(F.count(F.lit(1)).alias("attempts"))
    sent = batches.join(attempts, "batch").withColumn("record", F.from_json("line", PAYLOAD_SCHEMA))
    return sent.select("record.*", "batch", "attempts")
