"""Session settings the library relies on."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Optional session setting naming a durable folder for feeds, ledger shards
# and exports. When unset, each job run gets a fresh folder under
# ``spark.checkpoint.dir``.
STORE_CONF = "spark.convfunnel.store"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; run days and formats are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: lineage is cut by writing tables there, and a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    stamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/convfunnel/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession, label: str) -> str:
    """Where a job keeps its outputs: the configured store, else a fresh run folder."""
    configured = spark.conf.get(STORE_CONF, None)
    return configured.rstrip("/") if configured else run_folder(spark, label)
