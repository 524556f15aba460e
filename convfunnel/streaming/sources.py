"""Reading the regional conversion logs as streams."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.schema import CONVERSION_LOG_TYPES, REGIONS, SOURCE
from convfunnel.sources.conversions import read_table, require_columns, table_path
from convfunnel.sources.store import _hadoop_path

LOG_SCHEMA = T.StructType([T.StructField(c, t) for c, t in CONVERSION_LOG_TYPES.items()])


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table folder (or a single Parquet file in ``tables_dir``) as a file stream.

    New files landing in the table's folder arrive as new micro-batches. The
    schema is checked on the current contents and then fixed for the stream.
    """
    require_columns(read_table(spark, tables_dir, name), CONVERSION_LOG_TYPES, name)
    path = table_path(tables_dir, name)
    fs, hpath = _hadoop_path(spark, path)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(tables_dir)


def stream_conversions(
    spark: SparkSession,
    tables_dir: str,
    regions: Iterable[str] = REGIONS,
    prefix: str = "conversions_",
    max_files: int | None = None,
) -> DataFrame:
    """The regional logs as one stream with a ``source`` column."""
    streams = [
        stream_table(spark, tables_dir, f"{prefix}{r}", max_files).withColumn(SOURCE, F.lit(r))
        for r in regions
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
