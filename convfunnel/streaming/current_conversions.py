"""The latest version of each conversion, kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convfunnel.plans.backfill import materialize
from convfunnel.schema import CONVERSION_ID, MODIFIED

# A conversion id with more rows than this has its copies merged before they are shuffled.
FREQUENT = 10_000


def merge_frequent(rows: DataFrame, work: str) -> DataFrame:
    """The rows, but of a conversion id with very many of them only the distinct latest ones.

    They are merged map-side, so neither a much copied conversion nor a NULL id
    gathers in one task later on. All other rows pass without a shuffle.
    """
    counts = rows.groupBy(CONVERSION_ID).agg(F.count(F.lit(1)).alias("n"), F.max(MODIFIED).alias("latest"))
    frequent = counts.where(F.col("n") > FREQUENT).select(F.col(CONVERSION_ID).alias("id"), "latest")
    frequent = F.broadcast(materialize(frequent, f"{work}/frequent"))
    same = F.col(CONVERSION_ID).eqNullSafe(F.col("id"))
    merged = rows.join(frequent, same & F.col(MODIFIED).eqNullSafe(F.col("latest")), "left_semi").distinct()
    return rows.join(frequent, same, "left_anti").unionByName(merged)


def newest_versions(rows: DataFrame, *by: str) -> DataFrame:
    """The distinct rows with the latest write time of their conversion id; ties all stay.

    Rows that are already divided by the columns ``by``, which follow from the id, aren't
    shuffled again. One sort finds both copies and outdated versions, so a task needn't hold
    its rows in hash tables as well. Applying this to parts of the rows and then to what is
    left of them gives the same as applying it to all.
    """
    others = [c for c in rows.columns if c not in (*by, CONVERSION_ID, MODIFIED)]
    versions = Window.partitionBy(CONVERSION_ID, *by).orderBy(F.desc_nulls_last(MODIFIED), *others)
    latest = F.col(MODIFIED).eqNullSafe(F.first(MODIFIED).over(versions))
    first_copy = F.rank().over(versions) == F.row_number().over(versions)
    return rows.withColumn("_current", latest & first_copy).where("_current").drop("_current")


def current_versions(rows: DataFrame, work: str) -> DataFrame:
    """The current rows of a log that isn't kept as a table."""
    return newest_versions(merge_frequent(rows, work))
