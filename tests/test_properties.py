"""Feed A and the ledger update against a plain-Python reading of the rules.

The logs are random and made up for the test: a few users (including the
placeholder, '' and a padded id), instants on and around the window bounds,
NULL clicks and dates, spread over the four sources.
"""

from collections import Counter
from datetime import UTC, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from convfunnel.operators.suppression import suppress_reported
from convfunnel.plans import feeds
from convfunnel.schema import EVENT_COLUMNS, PUBLISH_ACTIVITY, REGIONS, SIGNUP_ACTIVITY
from convfunnel.sources.conversions import consolidate_sources, union_sources

DAY = "20240108"
END = datetime(2024, 1, 8, tzinfo=UTC)
START = END - timedelta(days=7)
US = timedelta(microseconds=1)
INSTANTS = [
    START - US, START, START + US, START + timedelta(hours=5), START + timedelta(days=1),
    START + timedelta(days=2, microseconds=1), START + timedelta(days=3), END - timedelta(days=1),
    END - timedelta(hours=23, minutes=59), END - US, END, END + US,
]
USERS = ["a", "b", "", " a", "undefined", None]
ACTIVITIES = [SIGNUP_ACTIVITY, PUBLISH_ACTIVITY, "Floodlight - Page View"]
CLICKS = ["g1", "g2", "g3", None]

row = st.tuples(
    st.sampled_from(REGIONS),
    st.sampled_from(USERS),
    st.sampled_from(ACTIVITIES),
    st.sampled_from(INSTANTS + [None]),
    st.sampled_from(CLICKS),
    st.booleans(),
)

SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("floodlightActivity", T.StringType()),
        T.StructField("conversionTimestamp", T.TimestampType()),
        T.StructField("conversionVisitExternalClickId", T.StringType()),
        T.StructField("floodlightEventRequestString", T.StringType()),
        T.StructField("conversionDate", T.DateType()),
    ]
)


def model(rows, reported):
    """Feed A rows and ledger users straight from the rules."""
    valid = [r for r in rows if r[1] is not None and r[1] != "undefined"]
    window = [r for r in valid if r[3] is not None and START <= r[3] <= END]
    feed = []
    for user in {r[1] for r in window}:
        mine = [r for r in window if r[1] == user]
        signups = [r[3] for r in mine if r[2] == SIGNUP_ACTIVITY]
        if not signups:
            continue
        anchor = min(signups)
        pubs = [r for r in mine if r[2] == PUBLISH_ACTIVITY and r[3] > anchor]
        if sum(r[5] for r in pubs) < 2:
            continue
        first, last = min(r[3] for r in pubs), max(r[3] for r in pubs)
        if last - first <= timedelta(hours=24) or user in reported:
            continue
        micros = (last - datetime(1970, 1, 1, tzinfo=UTC)) // US
        feed += [(c, micros) for c in {r[4] for r in mine if r[3] == last}]
    gclids = {c for c, _ in feed if c is not None}
    ledger = {r[1] for r in rows if r[1] is not None and r[4] in gclids}
    return Counter(feed), ledger


def frames(spark, rows, regions):
    out = {}
    for region in regions:
        data = [
            (u, a, t, c, None, t.date() if (d and t is not None) else None)
            for (src, u, a, t, c, d) in rows
            if src == region
        ]
        out[region] = spark.createDataFrame(data, SCHEMA)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30), reported=st.sets(st.sampled_from(["a", "b", ""]), max_size=1))
def test_feed_and_ledger_follow_the_rules(spark, rows, reported):
    sources = frames(spark, rows, REGIONS)
    ledger = spark.createDataFrame([(u,) for u in reported], "user_id string")
    events = consolidate_sources(sources, EVENT_COLUMNS)
    feed = feeds.primary_click_feed(events, ledger, DAY)
    got = Counter(tuple(r) for r in feed.collect())
    history = union_sources(sources, ["user_id", "conversionVisitExternalClickId"])
    users = {r.user_id for r in feeds.ledger_update(history, feed).collect()}
    want_feed, want_ledger = model(rows, reported)
    assert got == want_feed
    assert users == want_ledger
    # The same rows in one source give the same feed.
    merged = [("na", *r[1:]) for r in rows]
    one = consolidate_sources(frames(spark, merged, REGIONS), EVENT_COLUMNS)
    assert Counter(tuple(r) for r in feeds.primary_click_feed(one, ledger, DAY).collect()) == got


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(USERS), st.sampled_from(CLICKS)), max_size=12),
    ledger=st.lists(st.sampled_from(USERS), max_size=8),
)
def test_suppression_equals_a_plain_anti_join(spark, rows, ledger):
    """Random rows and ledgers made up for the test, with NULL and repeated users."""
    df = spark.createDataFrame(rows, "user_id string, click string")
    shards = spark.createDataFrame([(u, "20240101") for u in ledger], "user_id string, partition_day string")
    got = Counter(tuple(r) for r in suppress_reported(df, shards).collect())
    reported = {u for u in ledger if u is not None}
    assert got == Counter(r for r in rows if r[0] is None or r[0] not in reported)
