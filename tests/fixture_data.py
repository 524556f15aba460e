"""A small hand-written conversion log that pins down the funnel's edge cases.

All values are made up for the tests. Run day 20240108: window
[2024-01-01 00:00, 2024-01-08 00:00] UTC. The ledger starts with one shard,
20240107, holding the user ``seen``.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from convfunnel.schema import PUBLISH_ACTIVITY, REGIONS, SIGNUP_ACTIVITY

ACT = {"S": SIGNUP_ACTIVITY, "P": PUBLISH_ACTIVITY, "O": "Floodlight - Page View"}

# src, user_id, act, ts, click, request, dated (empty field = NULL)
ROWS = """\
1,ok,O,2024-01-01 06:00:00,,a=1;msclkid=m_ok;b=2,1
1,ok,S,2024-01-02 00:00:00,g_first,msclkid=m_pre;msclkid=m_second,1
2,ok,P,2024-01-03 00:00:00,g_mid,msclkid=;b=2,1
3,ok,P,2024-01-05 13:00:00.000001,g_ok,MSCLKID=m_upper,1
4,ok,O,2024-01-06 01:00:00,,msclkid=m_ok-x,1
1,edge,S,2024-01-01 00:00:00,,,1
1,edge,P,2024-01-02 00:00:00,,,1
1,edge,P,2024-01-08 00:00:00,g_edge,,1
1,edge,P,2024-01-08 00:00:00.000001,g_late,msclkid=m_late,1
2,old,S,2023-12-31 23:59:59.999999,,,1
2,old,P,2024-01-02 00:00:00,,,1
2,old,P,2024-01-05 00:00:00,g_old,,1
3,exact,S,2024-01-02 00:00:00,,msclkid=m_no,1
3,exact,P,2024-01-03 00:00:00,,,1
3,exact,P,2024-01-04 00:00:00,g_exact,,1
4,over,S,2024-01-02 00:00:00,,,1
4,over,P,2024-01-03 00:00:00,,,1
4,over,P,2024-01-04 00:00:00.000001,g_over,,1
1,twin,S,2024-01-02 00:00:00,,,1
1,twin,P,2024-01-03 00:00:00,,,1
1,twin,P,2024-01-04 00:00:00.000001,g_over,,1
2,same,S,2024-01-02 00:00:00,,,1
2,same,P,2024-01-02 00:00:00,,,1
2,same,P,2024-01-05 00:00:00,g_same,,1
3,nodate,S,2024-01-02 00:00:00,,,1
3,nodate,P,2024-01-03 00:00:00,,,0
3,nodate,P,2024-01-05 00:00:00,g_nodate,,1
1,tie,S,2024-01-02 00:00:00,,,1
1,tie,P,2024-01-03 00:00:00,,,1
1,tie,P,2024-01-05 00:00:00,g_tie1,,1
2,tie,P,2024-01-05 00:00:00,g_tie1,,1
3,tie,O,2024-01-05 00:00:00,g_tie2,,1
4,resign,S,2024-01-02 00:00:00,,,1
4,resign,P,2024-01-03 00:00:00,,,1
4,resign,S,2024-01-04 00:00:00,,,1
4,resign,P,2024-01-05 00:00:00,g_re,,1
1,noclick,S,2024-01-02 00:00:00,,,1
1,noclick,P,2024-01-03 00:00:00,,,1
1,noclick,P,2024-01-05 00:00:00,,,1
2,seen,S,2024-01-02 00:00:00,,,1
2,seen,P,2024-01-03 00:00:00,,,1
2,seen,P,2024-01-05 00:00:00,g_seen,,1
3,undefined,S,2024-01-02 00:00:00,,,1
3,undefined,P,2024-01-03 00:00:00,,,1
3,undefined,P,2024-01-07 00:00:00,g_ok,,1
4,,S,2024-01-02 00:00:00,,,1
4,,P,2024-01-03 00:00:00,,,1
4,,P,2024-01-07 00:00:00,g_ok,,1
1,shared,O,2023-06-01 00:00:00,g_ok,,1
"""

DAY = "20240108"

FEED_A = [
    ("g_ok", 1704459600000001),
    ("g_edge", 1704672000000000),
    ("g_over", 1704326400000001),
    ("g_over", 1704326400000001),
    ("g_tie1", 1704412800000000),
    ("g_tie2", 1704412800000000),
    ("g_re", 1704412800000000),
    (None, 1704412800000000),
]

LEDGER = ["ok", "edge", "over", "twin", "tie", "resign", "undefined", "shared"]

FEED_B = [
    ("g_ok", "2024-01-06 00:00:00"),
    ("m_ok", "2024-01-06 12:00:00"),
    ("m_pre", "2024-01-02 11:00:00"),
    ("g_edge", "2024-01-08 11:00:00"),
    ("g_over", "2024-01-04 11:00:00"),
    ("g_tie1", "2024-01-05 11:00:00"),
    ("g_tie2", "2024-01-05 11:00:00"),
    ("g_re", "2024-01-05 11:00:00"),
    ("g_seen", "2024-01-05 11:00:00"),
    (None, "2024-01-05 11:00:00"),
]


def _ts(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt).replace(tzinfo=UTC)


def conversion_rows() -> dict[str, list[tuple]]:
    """Rows of the four regional tables, full conversion-log schema."""
    tables: dict[str, list[tuple]] = {r: [] for r in REGIONS}
    for i, line in enumerate(ROWS.strip().splitlines()):
        src, user, act, ts, click, request, dated = line.split(",", 6)
        t = _ts(ts)
        tables[REGIONS[int(src) - 1]].append(
            (
                i + 1,
                t,
                date(t.year, t.month, t.day) if dated == "1" else None,
                user or None,
                ACT[act],
                100 + i,
                click or None,
                request or None,
                "Desktop",
                1,
                t,
            )
        )
    return tables


def write_tables(spark, folder: str) -> None:
    """Write the fixture as a folder of input tables named as the jobs expect."""
    from pyspark.sql import types as T

    from convfunnel.schema import CONVERSION_LOG_TYPES

    schema = T.StructType([T.StructField(c, t) for c, t in CONVERSION_LOG_TYPES.items()])
    for region, rows in conversion_rows().items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/conversions_{region}.parquet"
        )
    spark.createDataFrame([("seen", "20240107")], "user_id string, partition_day string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/ledger_users.parquet")
