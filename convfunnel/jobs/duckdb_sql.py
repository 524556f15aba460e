"""The same results in DuckDB SQL, as an independent cross-check of the jobs.

Each ``*_SQL`` constant is one statement over the input tables registered as
views under their table names (``conversions_na``, ..., ``ledger_users``,
``delivery_profiles``, ``run_requests``), computed with the jobs' default
parameters. Timestamps come out as naive UTC values. Tests run them with
DuckDB and compare the rows with the Spark jobs' output.

The SQL is written from the rules, not from the Spark code: a single run day
uses plain CTEs, and a range of run days expands each row to the days whose
window holds it with ``generate_series``.
"""

from __future__ import annotations

from datetime import timedelta

from convfunnel.functions.time import day_range, parse_day
from convfunnel.jobs.inputs import DEFAULT_DAY, DEFAULT_ENV, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from convfunnel.schema import PUBLISH_ACTIVITY, REGIONS, SIGNUP_ACTIVITY

D = DEFAULT_DAY
F_DAY, L_DAY = DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000

SIGNUP = f"'{SIGNUP_ACTIVITY}'"
PUBLISH = f"'{PUBLISH_ACTIVITY}'"
VALID = "user_id IS NOT NULL AND user_id <> 'undefined'"

_ALL_COLUMNS = (
    "conversionId, conversionTimestamp, conversionDate, user_id, floodlightActivity, "
    "floodlightActivityId, conversionVisitExternalClickId, floodlightEventRequestString, "
    "deviceSegment, conversionQuantity, conversionLastModifiedTimestamp"
)
_EVENT_COLUMNS = (
    "user_id, floodlightActivity, conversionTimestamp, conversionVisitExternalClickId, "
    "floodlightEventRequestString, conversionDate"
)


def _instant(day: str, shift: timedelta = timedelta(0)) -> str:
    return f"TIMESTAMPTZ '{(parse_day(day) + shift).strftime('%Y-%m-%d %H:%M:%S')}+00'"


def utc(col: str) -> str:
    """A TIMESTAMPTZ as a naive UTC timestamp."""
    return f"timezone('UTC', {col})"


def _union(columns: str, where: str = "") -> str:
    cond = f" WHERE {where}" if where else ""
    return "\n  UNION ALL ".join(
        f"SELECT '{r}' AS source, {columns} FROM conversions_{r}{cond}" for r in REGIONS
    )


RAW = f"raw AS (\n  {_union(_ALL_COLUMNS)}\n)"


def _fmt11(col: str) -> str:
    return f"strftime({utc(col)} + INTERVAL 11 HOUR, '%Y-%m-%d %H:%M:%S')"


def _hours(later: str, earlier: str) -> str:
    return f"CAST(epoch_us({later}) - epoch_us({earlier}) AS DOUBLE) / CAST({HOUR_US} AS DOUBLE)"


def funnel_ctes(
    day: str = D,
    lookback_days: int = 7,
    gap_hours: int = 24,
    min_count: int = 2,
    visible_at: str | None = None,
    p: str = "",
) -> str:
    """CTEs {p}ev, {p}win, {p}anchors, {p}stats, {p}acts and {p}clicks for one run day."""
    visible = f" AND conversionLastModifiedTimestamp <= {visible_at}" if visible_at else ""
    return f"""
{p}ev AS (
  {_union(_EVENT_COLUMNS, VALID + visible)}
),
{p}win AS (
  SELECT * FROM {p}ev
  WHERE conversionTimestamp BETWEEN {_instant(day, -timedelta(days=lookback_days))} AND {_instant(day)}
),
{p}anchors AS (
  SELECT user_id, min(conversionTimestamp) AS anchor FROM {p}win
  WHERE floodlightActivity = {SIGNUP} GROUP BY user_id
),
{p}stats AS (
  SELECT w.user_id, min(a.anchor) AS anchor, min(w.conversionTimestamp) AS first_publish,
         max(w.conversionTimestamp) AS last_publish, count(w.conversionDate) AS dated,
         count(*) AS publishes
  FROM {p}win w JOIN {p}anchors a ON w.user_id = a.user_id
  WHERE w.floodlightActivity = {PUBLISH} AND w.conversionTimestamp > a.anchor
  GROUP BY w.user_id
),
{p}acts AS (
  SELECT user_id, anchor, first_publish, last_publish AS activated_at, publishes FROM {p}stats
  WHERE dated >= {min_count}
    AND epoch_us(last_publish) - epoch_us(first_publish) > CAST({gap_hours} AS BIGINT) * {HOUR_US}
),
{p}clicks AS (
  SELECT DISTINCT w.user_id, w.conversionVisitExternalClickId AS click, a.activated_at
  FROM {p}win w JOIN {p}acts a ON w.user_id = a.user_id AND w.conversionTimestamp = a.activated_at
)"""


def _ledger_before(day: str) -> str:
    return f"(SELECT user_id FROM ledger_users WHERE partition_day < '{day}')"


def _feed_a(day: str, p: str = "") -> str:
    return (
        f"SELECT click AS gclid, epoch_us(activated_at) AS timestampMicros FROM {p}clicks "
        f"WHERE user_id NOT IN {_ledger_before(day)}"
    )


def _secondary(p: str = "") -> str:
    return f"""{p}secondary AS (
  SELECT w.user_id, nullif(regexp_extract(w.floodlightEventRequestString, 'msclkid=([A-Za-z0-9_]+)', 1), '') AS msclkid,
         w.conversionTimestamp AS ts
  FROM {p}win w WHERE w.user_id IN (SELECT user_id FROM {p}acts)
),
{p}latest AS (
  SELECT click_id, max(t) AS latest_at FROM (
    SELECT click AS click_id, activated_at AS t FROM {p}clicks
    UNION ALL SELECT msclkid, ts FROM {p}secondary WHERE msclkid IS NOT NULL
  ) GROUP BY click_id
)"""


def _merged(p: str = "") -> str:
    return f"""SELECT click_id AS Microsoft_Click_ID, 'Double Activation' AS Conversion_Name,
       {_fmt11('latest_at')} AS Conversion_Time,
       CAST(NULL AS DOUBLE) AS Conversion_Value, CAST(NULL AS VARCHAR) AS Conversion_Currency
FROM {p}latest"""


def _ledger_update(feed: str) -> str:
    return f"""SELECT DISTINCT user_id FROM ({_union('user_id, conversionVisitExternalClickId')})
WHERE user_id IS NOT NULL
  AND conversionVisitExternalClickId IN (SELECT gclid FROM {feed} WHERE gclid IS NOT NULL)"""


def range_ctes(first: str, last: str, visible: bool = False, lookback_days: int = 7) -> str:
    """CTEs rev, rwin, ranchors, rstats, racts, rclicks, rsecondary, rlatest keyed by run_day.

    Each row is expanded to the run days ``D`` with ``D - lookback <= t <= D``;
    with ``visible`` only rows written by ``D`` 19:00 UTC count for ``D``.
    """
    lo = (parse_day(first) - parse_day("19700101")).days
    hi = (parse_day(last) - parse_day("19700101")).days
    lb = lookback_days * DAY_US
    vis = f" AND epoch_us(conversionLastModifiedTimestamp) <= dn * {DAY_US} + 19 * {HOUR_US}" if visible else ""
    return f"""
rev AS (
  SELECT *, unnest(generate_series(
      greatest(CAST(ceil(epoch_us(conversionTimestamp) / {DAY_US}.0) AS BIGINT), {lo}),
      least(CAST(floor((epoch_us(conversionTimestamp) + {lb}) / {DAY_US}.0) AS BIGINT), {hi}))) AS dn
  FROM ({_union(_EVENT_COLUMNS + ', conversionLastModifiedTimestamp', VALID + ' AND conversionTimestamp IS NOT NULL')})
),
rwin AS (
  SELECT strftime(DATE '1970-01-01' + CAST(dn AS INTEGER), '%Y%m%d') AS run_day, * FROM rev
  WHERE true{vis}
),
ranchors AS (
  SELECT run_day, user_id, min(conversionTimestamp) AS anchor FROM rwin
  WHERE floodlightActivity = {SIGNUP} GROUP BY ALL
),
rstats AS (
  SELECT w.run_day, w.user_id, min(a.anchor) AS anchor, min(w.conversionTimestamp) AS first_publish,
         max(w.conversionTimestamp) AS last_publish, count(w.conversionDate) AS dated, count(*) AS publishes
  FROM rwin w JOIN ranchors a ON w.run_day = a.run_day AND w.user_id = a.user_id
  WHERE w.floodlightActivity = {PUBLISH} AND w.conversionTimestamp > a.anchor
  GROUP BY w.run_day, w.user_id
),
racts AS (
  SELECT run_day, user_id, anchor, first_publish, last_publish AS activated_at FROM rstats
  WHERE dated >= 2 AND epoch_us(last_publish) - epoch_us(first_publish) > 24 * {HOUR_US}
),
rclicks AS (
  SELECT DISTINCT w.run_day, w.user_id, w.conversionVisitExternalClickId AS click, a.activated_at
  FROM rwin w JOIN racts a ON w.run_day = a.run_day AND w.user_id = a.user_id
   AND w.conversionTimestamp = a.activated_at
),
rsecondary AS (
  SELECT w.run_day, nullif(regexp_extract(w.floodlightEventRequestString, 'msclkid=([A-Za-z0-9_]+)', 1), '') AS msclkid,
         w.conversionTimestamp AS ts
  FROM rwin w SEMI JOIN racts a ON w.run_day = a.run_day AND w.user_id = a.user_id
),
rlatest AS (
  SELECT run_day, click_id, max(t) AS latest_at FROM (
    SELECT run_day, click AS click_id, activated_at AS t FROM rclicks
    UNION ALL SELECT run_day, msclkid, ts FROM rsecondary WHERE msclkid IS NOT NULL
  ) GROUP BY ALL
)"""


def _days_values(first: str, last: str) -> str:
    return "(VALUES " + ", ".join(f"('{d}')" for d in day_range(first, last)) + ") AS days(run_day)"


# ---------------------------------------------------------------- funnel steps and feeds

CONSOLIDATE_SOURCES_SQL = f"""WITH {funnel_ctes()}
SELECT source, user_id, floodlightActivity, {utc('conversionTimestamp')}, conversionVisitExternalClickId,
       floodlightEventRequestString, conversionDate FROM ev"""

TRAILING_WINDOW_SLICE_SQL = f"""WITH {funnel_ctes()}
SELECT source, user_id, floodlightActivity, {utc('conversionTimestamp')}, conversionVisitExternalClickId,
       floodlightEventRequestString, conversionDate FROM win"""

SUPPRESS_REPORTED_SQL = f"""WITH {funnel_ctes()}
SELECT source, user_id, floodlightActivity, {utc('conversionTimestamp')}, conversionVisitExternalClickId,
       floodlightEventRequestString, conversionDate FROM win WHERE user_id NOT IN {_ledger_before(D)}"""

SIGNUP_ANCHORS_SQL = f"WITH {funnel_ctes()} SELECT user_id, {utc('anchor')} FROM anchors"

FOLLOWUP_SUMMARY_SQL = f"""WITH {funnel_ctes()}
SELECT user_id, {utc('first_publish')}, {utc('last_publish')}, dated FROM stats WHERE dated >= 2"""

REPEAT_ACTIVATIONS_SQL = f"WITH {funnel_ctes()} SELECT user_id, {utc('anchor')}, {utc('activated_at')} FROM acts"

ATTRIBUTE_CLICKS_SQL = f"WITH {funnel_ctes()} SELECT user_id, click, {utc('activated_at')} FROM clicks"

EXTRACT_SECONDARY_CLICK_IDS_SQL = f"""WITH {funnel_ctes()}, {_secondary()}
SELECT user_id, msclkid, {utc('ts')} FROM secondary WHERE msclkid IS NOT NULL"""

LATEST_PER_CLICK_SQL = f"WITH {funnel_ctes()}, {_secondary()} SELECT click_id, {utc('latest_at')} FROM latest"

PRIMARY_CLICK_FEED_SQL = f"WITH {funnel_ctes()} {_feed_a(D)}"

STRICT_NOT_IN_SUPPRESSION_SQL = PRIMARY_CLICK_FEED_SQL

EXPORT_PRIMARY_NDJSON_SQL = PRIMARY_CLICK_FEED_SQL

BOOTSTRAP_EMPTY_STATE_SQL = (
    f"WITH {funnel_ctes()} SELECT click AS gclid, epoch_us(activated_at) AS timestampMicros FROM clicks"
)

PRIMARY_CLICK_FEED_ALL_SHARDS_SQL = f"""WITH {funnel_ctes()}
SELECT click AS gclid, epoch_us(activated_at) AS timestampMicros
FROM clicks WHERE user_id NOT IN (SELECT user_id FROM ledger_users)"""

AS_OF_PRIMARY_CLICK_FEED_SQL = (
    f"WITH {funnel_ctes(visible_at=_instant(D, timedelta(hours=19)))} {_feed_a(D)}"
)

MERGED_CLICK_FEED_SQL = f"WITH {funnel_ctes()}, {_secondary()} {_merged()}"

EXPORT_MERGED_CSV_SQL = MERGED_CLICK_FEED_SQL

LEDGER_UPDATE_SQL = f"WITH {funnel_ctes()}, feed AS ({_feed_a(D)}) {_ledger_update('feed')}"

REPLACE_LEDGER_SHARD_SQL = f"""WITH {funnel_ctes()}, feed AS ({_feed_a(D)})
SELECT user_id, partition_day FROM ledger_users WHERE partition_day <> '{D}'
UNION ALL
SELECT user_id, '{D}' FROM ({_ledger_update('feed')})"""

def _latest_funnel() -> str:
    latest = f"""latest_rows AS (
  SELECT * FROM ({_union(_ALL_COLUMNS)})
  QUALIFY row_number() OVER (PARTITION BY conversionId ORDER BY conversionLastModifiedTimestamp DESC) = 1
)"""
    return latest + "," + funnel_ctes().replace(
        f"ev AS (\n  {_union(_EVENT_COLUMNS, VALID)}\n)",
        f"ev AS (SELECT source, {_EVENT_COLUMNS} FROM latest_rows WHERE {VALID})",
    )


PRIMARY_CLICK_FEED_DEDUPLICATED_SQL = f"WITH {_latest_funnel()} {_feed_a(D)}"

CONVERSION_PAYLOADS_SQL = f"""WITH {funnel_ctes()}, feed AS ({_feed_a(D)})
SELECT f.gclid, f.timestampMicros, p.cmAccountId, p.cmConfig.idType AS idType,
       p.cmConfig.conversion.floodlightConfigurationId AS floodlightConfigurationId,
       p.cmConfig.conversion.floodlightActivityId AS floodlightActivityId,
       p.cmConfig.conversion.quantity AS quantity
FROM feed f JOIN delivery_profiles p ON p.env = '{DEFAULT_ENV}'"""

# ---------------------------------------------------------------- audits over all history

CROSS_SOURCE_DUPLICATE_EVENTS_SQL = f"""WITH {RAW},
per AS (SELECT {_ALL_COLUMNS}, source, count(*) AS n FROM raw GROUP BY ALL)
SELECT conversionId, {utc('conversionTimestamp')}, user_id, sum(n) AS copies, count(*) AS sources
FROM per GROUP BY {_ALL_COLUMNS} HAVING sum(n) >= 2"""

STREAMING_CURRENT_CONVERSIONS_SQL = f"""WITH {RAW},
newest AS (SELECT {_ALL_COLUMNS} FROM raw QUALIFY conversionLastModifiedTimestamp IS NOT DISTINCT FROM
  max(conversionLastModifiedTimestamp) OVER (PARTITION BY conversionId))
SELECT DISTINCT conversionId, {utc('conversionTimestamp')}, conversionDate, user_id, floodlightActivity,
  floodlightActivityId, conversionVisitExternalClickId, floodlightEventRequestString, deviceSegment,
  conversionQuantity, {utc('conversionLastModifiedTimestamp')} FROM newest"""

CLICK_USER_INDEX_SQL = f"""WITH {RAW}
SELECT conversionVisitExternalClickId AS click, user_id, {utc('min(conversionLastModifiedTimestamp)')} AS first_written
FROM raw WHERE conversionVisitExternalClickId IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

INGEST_EVENT_LOG_SQL = f"""WITH {RAW}
SELECT source, CAST({utc('conversionTimestamp')} AS DATE) AS event_day, conversionId, {utc('conversionTimestamp')}, conversionDate,
  user_id, floodlightActivity, floodlightActivityId, conversionVisitExternalClickId, floodlightEventRequestString,
  deviceSegment, conversionQuantity, {utc('conversionLastModifiedTimestamp')} FROM raw"""

USER_SOURCE_SPREAD_SQL = f"""WITH {RAW}
SELECT sources, count(*) AS users FROM (
  SELECT user_id, count(DISTINCT source) AS sources FROM raw WHERE {VALID} GROUP BY user_id
) GROUP BY sources"""

LATE_CONVERSIONS_MISSED_SQL = f"""WITH {RAW}
SELECT source, floodlightActivity, count(*) AS missed FROM raw
WHERE conversionTimestamp IS NOT NULL
  AND epoch_us(conversionLastModifiedTimestamp)
      > ((epoch_us(conversionTimestamp) + 7 * {DAY_US}) // {DAY_US}) * {DAY_US} + 19 * {HOUR_US}
GROUP BY ALL"""

CONVERSION_RESTATEMENT_AUDIT_SQL = f"""WITH {RAW},
v AS (SELECT conversionId, conversionLastModifiedTimestamp, count(*) AS n FROM raw GROUP BY {_ALL_COLUMNS})
SELECT conversionId, count(*) AS versions, sum(n) AS rows,
       {utc('min(conversionLastModifiedTimestamp)')}, {utc('max(conversionLastModifiedTimestamp)')}
FROM v GROUP BY conversionId HAVING count(*) >= 2"""

REQUEST_STRING_PARSE_AUDIT_SQL = f"""WITH {RAW}
SELECT source, CASE
    WHEN floodlightEventRequestString IS NULL THEN 'null'
    WHEN regexp_matches(floodlightEventRequestString, 'msclkid=[A-Za-z0-9_]') THEN 'match'
    WHEN contains(floodlightEventRequestString, 'msclkid=') THEN 'empty'
    WHEN contains(lower(floodlightEventRequestString), 'msclkid=') THEN 'other_case'
    ELSE 'absent' END AS outcome, count(*) AS rows
FROM raw GROUP BY ALL"""

ACTIVITY_NAME_AUDIT_SQL = f"""WITH {RAW},
names AS (SELECT floodlightActivity AS a, count(*) AS rows FROM raw GROUP BY 1),
n AS (SELECT a, rows, lower(trim(regexp_replace(a, '[\\s\\p{{Z}}]+', ' ', 'g'))) AS k FROM names),
c AS (SELECT a, rows, CASE WHEN k = lower({SIGNUP}) THEN {SIGNUP}
                           WHEN k = lower({PUBLISH}) THEN {PUBLISH} END AS canonical FROM n)
SELECT a AS floodlightActivity, canonical, rows FROM c WHERE canonical IS NOT NULL AND a <> canonical"""

INVALID_USER_SHARE_SQL = f"""WITH {RAW}
SELECT source, CAST({utc('conversionTimestamp')} AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_users,
       count(*) FILTER (WHERE user_id = 'undefined') AS undefined_users,
       count(*) FILTER (WHERE user_id = '') AS empty_users,
       count(*) FILTER (WHERE user_id <> ''
         AND user_id <> regexp_replace(user_id, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS padded_users
FROM raw GROUP BY ALL"""

TOP_USERS_PER_DAY_SQL = f"""WITH {RAW},
c AS (SELECT CAST({utc('conversionTimestamp')} AS DATE) AS day, user_id, count(*) AS rows FROM raw
      WHERE conversionTimestamp IS NOT NULL AND {VALID} GROUP BY ALL),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY rows DESC, user_id ASC) AS rank, user_id, rows FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, rows FROM r WHERE rank <= 10"""

CONVERSION_DATE_MISMATCH_SQL = f"""WITH {RAW}
SELECT source, CAST({utc('conversionTimestamp')} AS DATE) AS utc_day, count(*) AS rows,
       count(*) FILTER (WHERE conversionDate IS NULL) AS null_dates,
       count(*) FILTER (WHERE conversionDate IS NOT NULL
                          AND conversionDate <> CAST({utc('conversionTimestamp')} AS DATE)) AS other_dates
FROM raw WHERE floodlightActivity = {PUBLISH} AND conversionTimestamp IS NOT NULL GROUP BY ALL"""

SHARED_CLICK_USERS_SQL = f"""WITH {RAW}
SELECT conversionVisitExternalClickId AS click, count(DISTINCT user_id) AS users,
       {utc('min(conversionTimestamp)')}, {utc('max(conversionTimestamp)')}
FROM raw WHERE conversionVisitExternalClickId IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2"""

# ---------------------------------------------------------------- ledger and profiles

LEDGER_COMPACTION_SQL = """SELECT user_id, min(partition_day) AS first_day, max(partition_day) AS last_day,
       count(DISTINCT partition_day) AS shards
FROM ledger_users GROUP BY user_id"""

LEDGER_SHARD_SIZES_SQL = """WITH p AS (SELECT DISTINCT user_id, partition_day FROM ledger_users),
f AS (SELECT user_id, min(partition_day) AS fd FROM p GROUP BY 1)
SELECT p.partition_day, count(*) AS users, count(*) FILTER (WHERE f.fd = p.partition_day) AS new_users
FROM p JOIN f USING (user_id) GROUP BY 1"""

DELIVERY_PROFILE_CHECK_SQL = """SELECT env, problem IS NULL AS complete, problem FROM (
  SELECT env, CASE
    WHEN cmAccountId IS NULL OR cmAccountId = '' THEN 'cmAccountId'
    WHEN cmConfig.idType IS NULL OR cmConfig.idType <> 'gclid' THEN 'cmConfig.idType'
    WHEN cmConfig.conversion IS NULL THEN 'cmConfig.conversion'
    WHEN cmConfig.conversion.floodlightConfigurationId IS NULL THEN 'cmConfig.conversion.floodlightConfigurationId'
    WHEN cmConfig.conversion.floodlightActivityId IS NULL THEN 'cmConfig.conversion.floodlightActivityId'
    WHEN cmConfig.conversion.quantity IS NULL THEN 'cmConfig.conversion.quantity'
  END AS problem FROM delivery_profiles)"""

_TRIGGERS = """msg AS (
  SELECT DISTINCT ON (message_id) message_id, publish_time, task_id,
         CASE WHEN json_valid(data) THEN json_extract_string(data, '$.partitionDay') END AS txt
  FROM run_requests
),
parsed AS (
  SELECT message_id, publish_time, task_id,
         CASE WHEN regexp_full_match(txt, '[0-9]{8}')
               AND strftime(try_strptime(txt, '%Y%m%d'), '%Y%m%d') = txt THEN txt END AS partition_day
  FROM msg
),
classified AS (
  SELECT message_id, partition_day, CASE
      WHEN task_id <> 'start' THEN 'ignored'
      WHEN partition_day IS NULL THEN 'invalid'
      WHEN row_number() OVER (PARTITION BY task_id = 'start' AND partition_day IS NOT NULL, partition_day
                              ORDER BY publish_time, message_id) = 1 THEN 'run'
      ELSE 'rerun' END AS status
  FROM parsed
)"""

SCHEDULED_TRIGGER_RUNS_SQL = f"WITH {_TRIGGERS} SELECT message_id, partition_day, status FROM classified"

MISSING_RUN_DAYS_SQL = f"""WITH {_TRIGGERS},
valid AS (SELECT DISTINCT strptime(partition_day, '%Y%m%d')::DATE AS d FROM classified WHERE status = 'run'),
spine AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM valid HAVING count(*) > 0)
SELECT strftime(d, '%Y%m%d') AS day FROM spine WHERE d NOT IN (SELECT d FROM valid)"""

# ---------------------------------------------------------------- one run day, analytics

ACTIVATION_LATENCY_SQL = f"""WITH {funnel_ctes()}
SELECT user_id, {utc('anchor')}, {utc('first_publish')}, {utc('activated_at')},
       {_hours('first_publish', 'anchor')} AS hours_to_first,
       {_hours('activated_at', 'anchor')} AS hours_to_activation
FROM acts"""

PUBLISH_COUNT_HISTOGRAM_SQL = f"WITH {funnel_ctes()} SELECT publishes, count(*) AS users FROM acts GROUP BY 1"

TIED_ACTIVATION_CLICKS_SQL = f"""WITH {funnel_ctes()}
SELECT user_id, count(*) AS clicks, bool_or(click IS NULL) AS null_click FROM clicks
GROUP BY 1 HAVING count(*) >= 2"""

SECONDARY_ID_COLLISIONS_SQL = f"""WITH {funnel_ctes()}, {_secondary()}
SELECT msclkid, count(DISTINCT user_id) AS users, count(*) AS rows FROM secondary
WHERE msclkid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) >= 2"""

ACTIVATIONS_BY_REGION_SQL = f"""WITH {funnel_ctes()}
SELECT w.source, count(DISTINCT w.user_id) AS users
FROM win w JOIN acts a ON w.user_id = a.user_id AND w.conversionTimestamp = a.activated_at
WHERE w.floodlightActivity = {PUBLISH} GROUP BY 1"""

SUPPRESSED_ACTIVATIONS_SQL = f"""WITH {funnel_ctes()}
SELECT a.user_id, {utc('a.activated_at')}, min(l.partition_day) AS first_reported_day
FROM acts a JOIN ledger_users l ON l.user_id = a.user_id AND l.partition_day < '{D}'
GROUP BY a.user_id, a.activated_at"""

NULL_CLICK_ACTIVATIONS_SQL = f"""WITH {funnel_ctes()}
SELECT user_id, {utc('max(activated_at)')} FROM clicks WHERE user_id NOT IN {_ledger_before(D)}
GROUP BY 1 HAVING count(click) = 0"""

LEDGER_OVERREACH_SQL = f"""WITH {funnel_ctes()}, feed AS ({_feed_a(D)})
SELECT user_id FROM ({_ledger_update('feed')})
WHERE user_id NOT IN (SELECT user_id FROM acts WHERE user_id NOT IN {_ledger_before(D)})"""

FEED_B_ID_KINDS_SQL = f"""WITH {funnel_ctes()}, {_secondary()},
ids AS (SELECT click AS id, 1 AS p, 0 AS s FROM clicks
        UNION ALL SELECT msclkid, 0, 1 FROM secondary WHERE msclkid IS NOT NULL),
flags AS (SELECT id, max(p) AS p, max(s) AS s FROM ids GROUP BY id)
SELECT CASE WHEN p = 1 AND s = 1 THEN 'both' WHEN p = 1 THEN 'primary' ELSE 'secondary' END AS kind,
       count(*) AS ids FROM flags GROUP BY 1"""

FEED_RECONCILIATION_SQL = f"""WITH {funnel_ctes()}, {_secondary()}, feed AS ({_feed_a(D)}),
a AS (SELECT gclid, max(timestampMicros) AS m FROM feed WHERE gclid IS NOT NULL GROUP BY 1),
b AS ({_merged()})
SELECT a.gclid, strftime(make_timestamp(a.m) + INTERVAL 11 HOUR, '%Y-%m-%d %H:%M:%S') AS feed_a_time,
       b.Conversion_Time AS feed_b_time
FROM a LEFT JOIN b ON b.Microsoft_Click_ID = a.gclid"""


def _sweep() -> str:
    parts, ctes = [], []
    for lookback in (3, 7, 14):
        for gap in (12, 24, 48):
            for count in (2, 3):
                p = f"s{lookback}_{gap}_{count}_"
                ctes.append(funnel_ctes(D, lookback, gap, count, p=p))
                parts.append(
                    f"SELECT {lookback} AS lookback_days, {gap} AS min_gap_hours, {count} AS min_count, "
                    f"count(*) AS activated_users FROM {p}acts"
                )
    return "WITH " + ",".join(ctes) + "\n" + "\nUNION ALL ".join(parts)


ACTIVATION_PARAMETER_SWEEP_SQL = _sweep()

LATE_ACTIVATION_CHANGES_SQL = f"""WITH {funnel_ctes(visible_at=_instant(D, timedelta(hours=19)), p='rt_')},
{funnel_ctes(p='full_')},
j AS (SELECT coalesce(r.user_id, f.user_id) AS user_id, r.activated_at AS run_time_at, f.activated_at AS full_at
      FROM rt_acts r FULL OUTER JOIN full_acts f ON r.user_id = f.user_id)
SELECT user_id, CASE WHEN run_time_at IS NULL THEN 'gained' WHEN full_at IS NULL THEN 'lost' ELSE 'moved' END AS change,
       {utc('run_time_at')}, {utc('full_at')}
FROM j WHERE run_time_at IS NULL OR full_at IS NULL OR run_time_at <> full_at"""

# ---------------------------------------------------------------- ranges of run days

MERGED_FEED_BACKFILL_SQL = f"""WITH {range_ctes(F_DAY, L_DAY)}
SELECT run_day, click_id AS Microsoft_Click_ID, 'Double Activation' AS Conversion_Name,
       {_fmt11('latest_at')} AS Conversion_Time,
       CAST(NULL AS DOUBLE) AS Conversion_Value, CAST(NULL AS VARCHAR) AS Conversion_Currency
FROM rlatest"""

FEED_B_REPEAT_REPORTING_SQL = f"""WITH {range_ctes(F_DAY, L_DAY)}
SELECT click_id AS Microsoft_Click_ID, count(DISTINCT run_day) AS days, min(run_day) AS first_day,
       max(run_day) AS last_day
FROM rlatest GROUP BY 1"""

ACTIVATION_FUNNEL_COUNTS_SQL = f"""WITH {range_ctes(F_DAY, L_DAY)},
w AS (SELECT run_day, count(DISTINCT user_id) AS n FROM rwin GROUP BY 1),
s AS (SELECT run_day, count(*) AS n FROM ranchors GROUP BY 1),
p AS (SELECT run_day, count(*) AS n, count(*) FILTER (WHERE dated >= 2) AS r,
             count(*) FILTER (WHERE dated >= 2
               AND epoch_us(last_publish) - epoch_us(first_publish) > 24 * {HOUR_US}) AS a
      FROM rstats GROUP BY 1)
SELECT days.run_day, coalesce(w.n, 0) AS window_users, coalesce(s.n, 0) AS signup_users,
       coalesce(p.n, 0) AS publish_users, coalesce(p.r, 0) AS repeat_users, coalesce(p.a, 0) AS activated_users
FROM {_days_values(F_DAY, L_DAY)}
LEFT JOIN w ON w.run_day = days.run_day LEFT JOIN s ON s.run_day = days.run_day
LEFT JOIN p ON p.run_day = days.run_day"""

STREAMING_ACTIVATION_FEED_SQL = f"""WITH {range_ctes('20231202', '20240301', visible=True)}
SELECT run_day, user_id, {utc('activated_at')} FROM racts"""

STREAMING_ACTIVITY_COUNTS_SQL = f"""WITH {RAW},
h AS (SELECT source, date_trunc('hour', {utc('conversionTimestamp')}) AS hour, floodlightActivity,
             {utc('conversionLastModifiedTimestamp')} AS written FROM raw WHERE conversionTimestamp IS NOT NULL)
SELECT source, hour, floodlightActivity,
       count(*) FILTER (WHERE written <= hour + INTERVAL 49 HOUR) AS events,
       count(*) FILTER (WHERE written IS NULL OR written > hour + INTERVAL 49 HOUR) AS late_dropped
FROM h GROUP BY ALL"""


def _cohorts() -> str:
    # Run days from the first cohort to a week after the last one.
    return f"""WITH c0 AS (
  SELECT user_id, min(conversionTimestamp) AS first_signup
  FROM ({_union(_EVENT_COLUMNS, VALID)}) WHERE floodlightActivity = {SIGNUP} GROUP BY user_id
),
cohorts AS (SELECT user_id, CAST({utc('first_signup')} AS DATE) AS cohort_day FROM c0),
{range_ctes('20230101', '20240601')},
hits AS (SELECT DISTINCT c.user_id FROM cohorts c JOIN racts a ON a.user_id = c.user_id
         AND strptime(a.run_day, '%Y%m%d')::DATE BETWEEN c.cohort_day AND c.cohort_day + 7)
SELECT cohort_day, count(*) AS signups, count(h.user_id) AS activated
FROM cohorts c LEFT JOIN hits h ON h.user_id = c.user_id GROUP BY cohort_day"""


SIGNUP_COHORT_ACTIVATION_SQL = _cohorts()
