"""Upload side of feed A: payload records, size-bounded batches and delivery receipts."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_COLUMNS = (
    "gclid",
    "timestampMicros",
    "cmAccountId",
    "idType",
    "floodlightConfigurationId",
    "floodlightActivityId",
    "quantity",
)

# The id type an upload of primary click ids must declare.
REQUIRED_ID_TYPE = "gclid"


def profile_problems(profiles: DataFrame) -> DataFrame:
    """Per environment: whether its profile has every field an upload needs.

    ``problem`` names the first missing field in upload order, NULL when complete.
    """
    conv = F.col("cmConfig.conversion")
    problem = (
        F.when(F.col("cmAccountId").isNull() | (F.col("cmAccountId") == ""), "cmAccountId")
        .when(F.col("cmConfig.idType").isNull() | (F.col("cmConfig.idType") != REQUIRED_ID_TYPE), "cmConfig.idType")
        .when(conv.isNull(), "cmConfig.conversion")
        .when(conv["floodlightConfigurationId"].isNull(), "cmConfig.conversion.floodlightConfigurationId")
        .when(conv["floodlightActivityId"].isNull(), "cmConfig.conversion.floodlightActivityId")
        .when(conv["quantity"].isNull(), "cmConfig.conversion.quantity")
    )
    return profiles.select("env", problem.isNull().alias("complete"), problem.alias("problem"))


def conversion_payloads(feed_a: DataFrame, profiles: DataFrame, env: str) -> DataFrame:
    """Each feed A row with the constant fields of environment ``env``'s profile.

    The profile table has one row per environment, so the joined side is at
    most one row and is broadcast; an unknown environment gives no rows.
    """
    profile = F.broadcast(
        profiles.where(F.col("env") == F.lit(env)).select(
            F.col("env").alias("_env"),
            "cmAccountId",
            F.col("cmConfig.idType").alias("idType"),
            F.col("cmConfig.conversion.floodlightConfigurationId").alias("floodlightConfigurationId"),
            F.col("cmConfig.conversion.floodlightActivityId").alias("floodlightActivityId"),
            F.col("cmConfig.conversion.quantity").alias("quantity"),
        )
    )
    return (
        feed_a.withColumn("_env", F.lit(env))
        .join(profile, "_env")
        .select(*PAYLOAD_COLUMNS)
    )


def payload_line(payloads: DataFrame) -> Column:
    """The JSON line an upload sends for one record."""
    return F.to_json(F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS]))


def size_bounded_batches(payloads: DataFrame, max_bytes: int, buckets: int) -> DataFrame:
    """Assign every record to a batch whose serialized bytes stay within ``max_bytes``.

    Records larger than half the cap travel alone. The rest are hashed into
    ``buckets`` by their content and cut by a running byte sum into chunks of
    half the cap; a chunk's records start within one half-cap span and are
    each at most half the cap, so every chunk stays under the cap. The hash and
    the order are functions of the content only, so batch numbers are stable
    on rerun. Returns ``batch, gclid, timestampMicros, bytes, line``.
    """
    half = max(1, max_bytes // 2)
    lines = payloads.select("*", payload_line(payloads).alias("line")).withColumn(
        "bytes", F.octet_length("line").cast("long")
    )
    bucket = F.pmod(F.xxhash64("line"), F.lit(buckets))
    lines = lines.withColumn("_bucket", bucket).withColumn("_big", F.col("bytes") > F.lit(half))
    order = Window.partitionBy("_big", "_bucket").orderBy("line", "gclid", "timestampMicros")
    running = F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = running - F.col("bytes")
    chunk = F.when(F.col("_big"), F.row_number().over(order) - 1).otherwise(
        F.floor(start / F.lit(half)).cast("long")
    )
    # Batch id: a side bit for big records, then the bucket, then the chunk.
    batch = (
        F.col("_big").cast("long") * F.lit(1 << 62)
        + F.col("_bucket").cast("long") * F.lit(1 << 32)
        + chunk
    )
    return lines.select(batch.alias("batch"), "gclid", "timestampMicros", "bytes", "line")


RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def deliver_batches(batches: DataFrame, send: Callable[[int, list[str]], str]) -> DataFrame:
    """Hand each batch to ``send(batch, lines)`` on the executors; one receipt per batch.

    Groups are batches, so each is bounded by the byte cap. Spark may retry a
    task, so delivery is at least once: the sender gets the stable batch id to
    make resends idempotent. A sender error becomes a failed receipt rather
    than failing the job, so the receipts say which batches to resend.
    """

    # Ship this module with the function, so executors need not have the
    # package installed to run the sender.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        batch = int(pdf["batch"].iloc[0])
        lines = pdf["line"].tolist()
        try:
            status = send(batch, lines)
        except Exception as exc:
            status = f"failed: {type(exc).__name__}: {exc}"
        return pd.DataFrame(
            {"batch": [batch], "rows": [len(lines)], "bytes": [int(pdf["bytes"].sum())], "status": [status]}
        )

    return batches.select("batch", "line", "bytes").groupBy("batch").applyInPandas(run, RECEIPT_SCHEMA)


def outstanding_batches(batches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Records of batches whose latest receipt is not ``sent``, or that have no receipt.

    ``receipts`` holds every delivery attempt (``batch, status, attempt``); a
    batch counts as delivered once its most recent attempt says so. Receipts
    are one row per batch and attempt, so the anti-join's right side is small.
    """
    latest = receipts.groupBy("batch").agg(F.max_by("status", "attempt").alias("status"))
    delivered = latest.where(F.col("status") == F.lit("sent")).select("batch")
    return batches.join(delivered, "batch", "left_anti")


class FolderSender:
    """Writes each batch as one NDJSON object in a folder (local or any pyarrow filesystem).

    The object is named by batch id, so a resend replaces it.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: int, lines: list[str]) -> str:
        from pyarrow import fs

        folder = self.folder
        if folder.startswith("file:") and "://" not in folder:
            folder = folder[len("file:"):]
        for scheme in ("s3a://", "s3n://"):  # Hadoop's names for the same store
            if folder.startswith(scheme):
                folder = "s3://" + folder[len(scheme):]
        if "://" in folder:
            filesystem, base = fs.FileSystem.from_uri(folder)
        else:
            filesystem, base = fs.LocalFileSystem(), folder
        filesystem.create_dir(base, recursive=True)
        path = f"{base}/batch-{batch}.ndjson"
        with filesystem.open_output_stream(path) as out:
            out.write(("\n".join(lines) + "\n").encode("utf-8"))
        return "sent"


__all__ = [
    "FolderSender",
    "conversion_payloads",
    "deliver_batches",
    "outstanding_batches",
    "payload_line",
    "profile_problems",
    "size_bounded_batches",
]
