"""Regional conversion logs: validated reads and consolidation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convfunnel.schema import (
    EVENT_COLUMNS,
    INVALID_USER,
    SOURCE,
    USER,
)


class SchemaMismatch(ValueError):
    """A table lacks a required column or holds it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, required: Mapping[str, T.DataType], table: str) -> DataFrame:
    """Fail fast when ``df`` lacks a required column or has it with another type.

    Extra columns are allowed; they are pruned by the later projections.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in actual:
            problems.append(f"missing column {name} ({dtype.simpleString()})")
        elif actual[name] != dtype:
            problems.append(
                f"column {name} is {actual[name].simpleString()}, expected {dtype.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


def valid_user(user: Column | None = None, invalid_user: str = INVALID_USER) -> Column:
    """A user id that is neither NULL nor the placeholder; '' and padded ids are valid."""
    user = F.col(USER) if user is None else user
    return user.isNotNull() & (user != F.lit(invalid_user))


def union_sources(
    sources: Mapping[str, DataFrame], columns: Iterable[str] = EVENT_COLUMNS
) -> DataFrame:
    """Bag union of the regional logs with a ``source`` column naming each row's table.

    Repeated rows stay. Each branch is projected first so that Catalyst prunes
    the scans to the columns that later steps read.
    """
    columns = list(columns)
    branches = [
        df.select(F.lit(region).alias(SOURCE), *[F.col(c) for c in columns])
        for region, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, branches)


def consolidate_sources(
    sources: Mapping[str, DataFrame],
    columns: Iterable[str] = EVENT_COLUMNS,
    invalid_user: str = INVALID_USER,
) -> DataFrame:
    """One event log from N regional logs, without NULL or placeholder users."""
    return union_sources(sources, columns).where(valid_user(invalid_user=invalid_user))


def latest_versions(sources: Mapping[str, DataFrame], columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per conversion id: its latest written version, exact copies collapsed.

    Copies share every column, so which copy survives does not matter; the pick
    is a grouped maximum of a struct ordered by write time, which combines
    map-side however many versions an id has. Returns ``source`` plus
    ``columns``, like :func:`union_sources`.
    """
    from convfunnel.schema import CONVERSION_ID, MODIFIED

    columns = list(columns)
    rows = union_sources(sources, [CONVERSION_ID, MODIFIED, *columns])
    picked = rows.groupBy(CONVERSION_ID).agg(F.max(F.struct(MODIFIED, SOURCE, *columns)).alias("v"))
    return picked.select(F.col(f"v.{SOURCE}").alias(SOURCE), *[F.col(f"v.{c}").alias(c) for c in columns])
