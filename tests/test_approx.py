"""Approximate aggregates stay within their stated error of the exact values."""

from collections import defaultdict

from convfunnel.jobs import reports
from tests.compare import duck

RAW = " UNION ALL ".join(
    f"SELECT '{r}' AS source, * FROM conversions_{r}" for r in ("na", "apac", "emea", "latam")
)


def test_distinct_users_per_day(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {(r.day, r.activity): r.users for r in reports.approx_distinct_users_per_day(spark, folder).collect()}
    exact = duck(folder).execute(f"""
        SELECT CAST(timezone('UTC', conversionTimestamp) AS DATE),
               CASE floodlightActivity WHEN 'Floodlight - Sign Up Completed' THEN 'signup' ELSE 'publish' END,
               count(DISTINCT user_id)
        FROM ({RAW}) WHERE user_id IS NOT NULL AND user_id <> 'undefined' AND conversionTimestamp IS NOT NULL
          AND floodlightActivity IN ('Floodlight - Sign Up Completed', 'Floodlight - Publish Completed')
        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(d, a) for d, a, _ in exact}
    for day, activity, n in exact:
        est = got[(day, activity)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_click_cardinality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.source: (r.primary_ids, r.secondary_ids) for r in reports.approx_click_cardinality(spark, folder).collect()}
    exact = duck(folder).execute(f"""
        SELECT source, count(DISTINCT conversionVisitExternalClickId),
               count(DISTINCT nullif(regexp_extract(floodlightEventRequestString, 'msclkid=([A-Za-z0-9_]+)', 1), ''))
        FROM ({RAW}) GROUP BY 1""").fetchall()
    for source, primary, secondary in exact:
        assert abs(got[source][0] - primary) <= 0.03 * primary
        assert abs(got[source][1] - secondary) <= 0.03 * secondary


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    tolerance = max(1, int(0.01 * n))
    target = max(0, min(n - 1, int(round(q * n)) - 1))
    ranks = [i for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(i - target) for i in ranks) <= tolerance + 1


def test_arrival_lag_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lags = defaultdict(list)
    for source, lag in duck(folder).execute(f"""
            SELECT source, (epoch_us(conversionLastModifiedTimestamp) - epoch_us(conversionTimestamp)) / 1e6
            FROM ({RAW}) WHERE conversionTimestamp IS NOT NULL AND conversionLastModifiedTimestamp IS NOT NULL""").fetchall():
        lags[source].append(lag)
    for r in reports.arrival_lag_quantiles(spark, folder).collect():
        assert r.rows == len(lags[r.source])
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(lags[r.source], est, q)


def test_activation_latency_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    from convfunnel.functions.time import day_range
    from convfunnel.jobs.inputs import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY

    got = {r.run_day: r for r in reports.approx_activation_latency_quantiles(spark, folder).collect()}
    for day in day_range(DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY):
        hours = [r.hours_to_activation for r in reports.activation_latency(spark, folder, day).collect()]
        if not hours:
            assert day not in got
            continue
        row = got[day]
        assert row.users == len(hours)
        assert min(hours) > 24 and max(hours) <= 168
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(hours, est, q)
