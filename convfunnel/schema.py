"""Column names, types and business constants of the conversion log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import types as T

# Columns of a regional conversion log.
CONVERSION_ID = "conversionId"
TS = "conversionTimestamp"
DATE = "conversionDate"
USER = "user_id"
ACTIVITY = "floodlightActivity"
ACTIVITY_ID = "floodlightActivityId"
CLICK = "conversionVisitExternalClickId"
REQUEST = "floodlightEventRequestString"
DEVICE = "deviceSegment"
QUANTITY = "conversionQuantity"
MODIFIED = "conversionLastModifiedTimestamp"

# Name of the column that tells which regional table a row came from.
SOURCE = "source"

# The regional conversion tables, in the order they are read.
REGIONS = ("na", "apac", "emea", "latam")

# Every column of a regional log with its required type.
CONVERSION_LOG_TYPES: dict[str, T.DataType] = {
    CONVERSION_ID: T.LongType(),
    TS: T.TimestampType(),
    DATE: T.DateType(),
    USER: T.StringType(),
    ACTIVITY: T.StringType(),
    ACTIVITY_ID: T.LongType(),
    CLICK: T.StringType(),
    REQUEST: T.StringType(),
    DEVICE: T.StringType(),
    QUANTITY: T.LongType(),
    MODIFIED: T.TimestampType(),
}

# The columns the funnel reads, in the order of the consolidated event log.
EVENT_COLUMNS = (USER, ACTIVITY, TS, CLICK, REQUEST, DATE)

EVENT_LOG_SCHEMA = T.StructType(
    [T.StructField(SOURCE, T.StringType())]
    + [T.StructField(c, CONVERSION_LOG_TYPES[c]) for c in EVENT_COLUMNS]
)

LEDGER_SCHEMA = T.StructType([T.StructField(USER, T.StringType())])
FEED_A_SCHEMA = T.StructType(
    [T.StructField("gclid", T.StringType()), T.StructField("timestampMicros", T.LongType())]
)
FEED_B_SCHEMA = T.StructType(
    [
        T.StructField("Microsoft_Click_ID", T.StringType()),
        T.StructField("Conversion_Name", T.StringType()),
        T.StructField("Conversion_Time", T.StringType()),
        T.StructField("Conversion_Value", T.DoubleType()),
        T.StructField("Conversion_Currency", T.StringType()),
    ]
)

# Partition column of every day-sharded table; values are yyyyMMdd strings.
DAY_COLUMN = "partition_day"

# Canonical activity names of the two funnel steps.
SIGNUP_ACTIVITY = "Floodlight - Sign Up Completed"
PUBLISH_ACTIVITY = "Floodlight - Publish Completed"

# Placeholder user id written by broken tags; never a real user.
INVALID_USER = "undefined"

# Conversion name and display offset of the merged (secondary) feed.
MERGED_CONVERSION_NAME = "Double Activation"
MERGED_TIME_OFFSET_HOURS = 11

# Request-string parameter that carries the secondary click id.
SECONDARY_CLICK_PARAM = "msclkid"

# The daily run starts at 06:00 Sydney daylight time, 19:00 UTC on the run day.
RUN_START_UTC_HOUR = 19


@dataclass(frozen=True)
class FunnelRules:
    """Parameters of the repeat-activation test.

    A user activates on run day ``D`` when, among its events between
    ``D - lookback`` and ``D`` (both inclusive), it has a sign-up and at least
    ``min_count`` dated publishes strictly after its earliest sign-up, and the
    last of those publishes is strictly more than ``min_gap`` after the first.
    """

    signup_activity: str = SIGNUP_ACTIVITY
    publish_activity: str = PUBLISH_ACTIVITY
    lookback: timedelta = timedelta(days=7)
    min_gap: timedelta = timedelta(hours=24)
    min_count: int = 2


DEFAULT_RULES = FunnelRules()
