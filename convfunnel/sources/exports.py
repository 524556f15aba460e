"""Feed exports: newline-delimited JSON and headerless CSV.

Spark writes folders of part files; each export is one folder named for its
content and replaced as a whole on rerun.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options: no header, text keeps its spaces, quotes doubled inside quoted
# fields, NULL written as an empty field and '' as a quoted empty string.
_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def outbound_file_name(api: str, env: str, day: str, size: int = 4) -> str:
    """Name by which the uploader recognises a day's export: target API, environment and machine size."""
    return f"API[{api}]_config[{env}]_size[{size}]_{day}.ndjson"


def publish_as_file(spark: SparkSession, folder: str, path: str) -> str:
    """Move the one part file of an export folder to ``path``, replacing an earlier file there.

    An export without rows may have no part file; it becomes an empty file.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.Path(folder), hadoop.Path(path)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target.getParent())
    parts = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
    if not parts:
        fs.create(target, True).close()
        return path
    if len(parts) > 1:
        raise ValueError(f"{folder} holds {len(parts)} part files, not one")
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), conf)
    files.rename(fs.makeQualified(parts[0]), fs.makeQualified(target), options)
    return path


def export_ndjson(df: DataFrame, path: str, single_file: bool = False) -> str:
    """One JSON object per row; NULL fields are left out of the object."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("compression", "none").json(path)
    return path


def _literal(path: str) -> str:
    """A path whose brackets and other pattern characters stand for themselves when Spark reads it."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(_literal(path))


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # An empty field takes the null value and a quoted one the empty value, so the two must differ.
    opts = dict(_CSV_OPTIONS, emptyValue="", nullValue="\x00", multiLine="true")
    return spark.read.schema(schema).options(**opts).csv(_literal(path))
