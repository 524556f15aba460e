"""Intermediate tables in the shared folder, and small helpers for Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from convfunnel.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Cuts lineage in a way that survives lost executors, and gives the planner
    the table's real size, so that only small tables are broadcast.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut by a batch's end."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if rest and rest[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(rest).combine_chunks()
            rest = []
        if cut:
            yield pa.concat_tables([*rest, table.slice(0, cut)]).combine_chunks()
            rest = []
        rest.append(table.slice(cut))
    if rest:
        yield pa.concat_tables(rest).combine_chunks()


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like those given that the frame doesn't have."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out
