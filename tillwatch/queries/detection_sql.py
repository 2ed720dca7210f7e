"""DuckDB reference SQL for the queries in ``detection``."""

from tillwatch.queries.common_sql import EVENTS, FAILURE_COUNT, NOW, last, to_utc

IN_BASELINE = f"event_time BETWEEN ({NOW})::DATE - 7 AND {NOW} - INTERVAL 15 MINUTE"

ALERT_COLUMNS = """n AS txns_15m, f AS failed_15m, failure_rate_15m, baseline_rate, baseline_source,
             z_score"""


def z_test(
    counts: str,
    prior: str = "coalesce(decline_rate::DOUBLE, 0)",
    pooled: str = "m >= 50",
) -> str:
    """Build SQL for the unrounded z-score of the recent failure rate against the baseline.

    ``counts`` must provide ``f`` failures in ``n`` recent events and ``g`` failures in ``m``
    baseline events.
    """
    return f"""(
    SELECT counts.*, coalesce(industry, '') AS industry,
           if(m >= 50, 'observed 7d', 'configured prior') AS baseline_source,
           if(m >= 50, g / m, {prior}) AS b,
           if({pooled}, (f + g) / (n + m), b) AS p,
           if({pooled}, 1 / n + 1 / m, 1 / n) AS w,
           (f / n - b) / sqrt(greatest(p * (1 - p), 1e-4) * w) AS z
    FROM {counts} AS counts LEFT JOIN merchants USING (merchant_id))"""


def listed(scores: str, min_z: float = 3.5) -> str:
    """Build SQL that rounds ``z_test`` results and keeps rows meeting the alert thresholds."""
    return f"""(
    SELECT *, round_even(f / n * 1e4, 0) / 1e4 AS failure_rate_15m,
           round_even(b * 1e4, 0) / 1e4 AS baseline_rate, round_even(z * 1e2, 0) / 1e2 AS z_score
    FROM {scores}
    WHERE z_score >= {min_z} AND failure_rate_15m >= baseline_rate + 5e-2)"""


def tick_windows(minutes: int) -> str:
    """Build SQL counting events (``n``) and failures (``f``) per merchant and sliding window.

    Windows end at 30-second ticks. Empty windows are omitted.
    """
    return f"""(
    SELECT tick, merchant_id, count(*) AS n, {FAILURE_COUNT} AS f
    FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, event_time)
                    + to_seconds(30 * unnest(range({2 * minutes + 1}))) AS tick
          FROM {EVENTS})
    WHERE event_time > tick - INTERVAL {minutes} MINUTE AND event_time <= tick
    GROUP BY 1, 2)"""


def with_run_ids(ticks: str) -> str:
    """Build SQL that numbers each merchant's runs of consecutive ticks (gaps and islands)."""
    return f"""(
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY merchant_id ORDER BY tick) AS run
    FROM (SELECT *, lag(tick) OVER (PARTITION BY merchant_id ORDER BY tick)
                    IS DISTINCT FROM tick - INTERVAL 30 SECOND AS starts
          FROM {ticks}))"""


RECENT_FAILURES = f"""
SELECT *, failed_15m / txns_15m AS failure_rate_15m
FROM (SELECT merchant_id, count(*) AS txns_15m, {FAILURE_COUNT} AS failed_15m
      FROM {EVENTS} WHERE {last('15 MINUTE')} GROUP BY 1)
WHERE txns_15m >= 20 AND failed_15m >= 5
"""

TRAILING_BASELINE = f"""
SELECT merchant_id, count(*) AS baseline_txns, {FAILURE_COUNT} AS baseline_failed,
       baseline_failed / baseline_txns AS observed_rate
FROM {EVENTS}
WHERE {IN_BASELINE}
GROUP BY 1
"""

CURRENT_COUNTS = f"""(
    SELECT merchant_id, txns_15m AS n, failed_15m AS f,
           coalesce(baseline_txns, 0) AS m, coalesce(baseline_failed, 0) AS g
    FROM ({RECENT_FAILURES}) LEFT JOIN ({TRAILING_BASELINE}) USING (merchant_id))"""

ANOMALY_SCORES = f"""
SELECT merchant_id, industry, n AS txns_15m, f AS failed_15m, f / n AS failure_rate_15m,
       m AS baseline_txns, g AS baseline_failed, b AS baseline_rate, baseline_source, z AS z_score
FROM {z_test(CURRENT_COUNTS)}
"""

MERCHANT_ANOMALIES = f"""
SELECT merchant_id, industry, {ALERT_COLUMNS}
FROM {listed(z_test(CURRENT_COUNTS))}
ORDER BY z_score DESC, merchant_id
"""

ANOMALY_WATCHLIST = f"{MERCHANT_ANOMALIES} LIMIT 50"

FAILURE_BURSTS = f"""
SELECT merchant_id, count(*) AS txns, {FAILURE_COUNT} AS failed, failed / txns AS failure_rate
FROM {EVENTS}
WHERE {last('10 MINUTE')}
GROUP BY 1
HAVING txns >= 100 AND failed * 5 > txns * 2
"""

INCIDENT_DRILLDOWN = f"""
WITH recent AS (
    SELECT merchant_id, payment_method, failure_reason, count(*) AS failed,
           sum(amount) AS failed_amount, min(event_time) AS first_time
    FROM {EVENTS} WHERE status = 'Failed' AND {last('15 MINUTE')} GROUP BY ALL
), earlier AS (
    SELECT merchant_id, payment_method, failure_reason, count(*) AS usual
    FROM {EVENTS} WHERE status = 'Failed' AND {IN_BASELINE} GROUP BY ALL
)
SELECT recent.*, failed / failed_15m AS failure_share, coalesce(usual, 0) AS baseline_failed
FROM recent
JOIN ({MERCHANT_ANOMALIES}) USING (merchant_id)
LEFT JOIN earlier USING (merchant_id, payment_method, failure_reason)
"""

TICK_BASELINE = """event_time >= tick::DATE - 7
                   AND (event_time < tick::DATE OR event_time <= tick - INTERVAL 15 MINUTE)"""

TICK_COUNTS = f"""(
    SELECT tick, windows.merchant_id, n, f, count(status) AS m, {FAILURE_COUNT} AS g
    FROM (SELECT * FROM {tick_windows(15)} WHERE n >= 20 AND f >= 5) AS windows
    LEFT JOIN {EVENTS} AS past ON past.merchant_id = windows.merchant_id AND {TICK_BASELINE}
    GROUP BY ALL)"""

WATCHLIST_BACKTEST = (
    f"SELECT tick, merchant_id, {ALERT_COLUMNS} FROM {listed(z_test(TICK_COUNTS))}"
)

BURST_TICKS = f"""
SELECT tick, merchant_id, n AS txns, f AS failed, f / n AS failure_rate
FROM {tick_windows(10)}
WHERE n >= 100 AND f * 5 > n * 2
"""

ALERT_EPISODES = f"""
SELECT merchant_id, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS ticks,
       max(z_score) AS peak_z, first(tick ORDER BY z_score DESC, tick) AS peak_tick
FROM {with_run_ids(f'({WATCHLIST_BACKTEST})')}
GROUP BY merchant_id, run
"""

BURST_DETECTION_AUDIT = f"""
SELECT merchant_id, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS burst_ticks,
       count(z_score) AS listed_ticks,
       date_diff('second', min(tick), min(tick) FILTER (z_score IS NOT NULL)) AS delay_seconds
FROM {with_run_ids(f'({BURST_TICKS})')}
LEFT JOIN ({WATCHLIST_BACKTEST}) USING (merchant_id, tick)
GROUP BY merchant_id, run
"""

DETECTOR_VARIANTS = f"""
WITH merchant_ticks AS MATERIALIZED {TICK_COUNTS},
platform AS (
    SELECT tick, coalesce({FAILURE_COUNT} / nullif(count(status), 0), 0) AS platform_rate
    FROM (SELECT DISTINCT tick FROM merchant_ticks) LEFT JOIN {EVENTS} ON {TICK_BASELINE}
    GROUP BY 1
),
ticks AS MATERIALIZED (SELECT * FROM merchant_ticks JOIN platform USING (tick)),
alerts AS (
    SELECT 'current' AS variant, tick, merchant_id FROM {listed(z_test('ticks'))}
    UNION ALL SELECT 'three_sigma', tick, merchant_id FROM {listed(z_test('ticks'), 3.0)}
    UNION ALL SELECT 'exact_baseline', tick, merchant_id
              FROM {listed(z_test('ticks', pooled='false'))}
    UNION ALL SELECT 'platform_fallback', tick, merchant_id
              FROM {listed(z_test('ticks', prior='platform_rate'))}
),
usual AS (SELECT tick, merchant_id, true AS shared FROM alerts WHERE variant = 'current')
SELECT variant, count(tick) AS alerts, count(DISTINCT merchant_id) AS merchants,
       count(tick) - count(shared) AS extra_alerts,
       (SELECT count(*) FROM usual) - count(shared) AS lost_alerts
FROM (SELECT unnest(['current', 'three_sigma', 'exact_baseline', 'platform_fallback']) AS variant)
LEFT JOIN alerts USING (variant)
LEFT JOIN usual USING (tick, merchant_id)
GROUP BY 1
"""

TUNE_WATCHLIST_THRESHOLD = f"""
WITH alerts AS MATERIALIZED (
    SELECT *, if(tick < DATE '2027-11-20', 'train', 'test') AS phase
    FROM {listed(z_test(TICK_COUNTS), 2.0)}
),
reports AS (
    SELECT merchant_id, {to_utc('started_at')} AS opens,
           coalesce({to_utc('ended_at')}, opens + INTERVAL 7 MINUTE) + INTERVAL 15 MINUTE AS closes,
           if(opens < DATE '2027-11-20', 'train', 'test') AS phase
    FROM incident_reports
),
judged_alerts AS (
    SELECT *, EXISTS (FROM reports r WHERE r.merchant_id = a.merchant_id
                                       AND tick BETWEEN opens AND closes) AS is_true
    FROM alerts a
),
judged_reports AS (
    SELECT *, (SELECT max(z_score) FROM alerts a WHERE r.merchant_id = a.merchant_id
                                                   AND tick BETWEEN opens AND closes) AS best_z
    FROM reports r
),
cells AS (
    SELECT threshold, unnest(['train', 'test']) AS phase
    FROM (SELECT (unnest(range(4, 13)) / 2)::DECIMAL(2, 1) AS threshold)
),
scored AS (
    SELECT threshold, phase,
           (SELECT count(*) FROM judged_alerts a
            WHERE a.phase = c.phase AND z_score >= threshold) AS alerts,
           (SELECT count(*) FROM judged_alerts a
            WHERE a.phase = c.phase AND z_score >= threshold AND is_true) AS true_alerts,
           (SELECT count(*) FROM judged_reports r WHERE r.phase = c.phase) AS reports,
           (SELECT count(*) FROM judged_reports r
            WHERE r.phase = c.phase AND best_z >= threshold) AS caught_reports
    FROM cells c
),
rated AS (
    SELECT *, if(true_alerts * caught_reports = 0, 0,
                 2 / (alerts / true_alerts + reports / caught_reports)) AS f1
    FROM scored
)
SELECT *, threshold = (SELECT threshold FROM rated WHERE phase = 'train'
                       ORDER BY round(f1, 12) DESC, threshold DESC LIMIT 1) AS chosen
FROM rated
"""

BURST_FREE_BASELINES = f"""
WITH RECURSIVE windows AS (
    SELECT merchant_id, count(*) AS n, {FAILURE_COUNT} AS f
    FROM {EVENTS}
    GROUP BY merchant_id, time_bucket(INTERVAL 15 MINUTE, event_time)
),
passes AS (
    SELECT merchant_id, 0 AS pass, n, f FROM windows
    UNION ALL
    SELECT merchant_id, pass + 1, n, f
    FROM (SELECT *, n >= 20 AND f >= 5 AND f / n >= b + 5e-2
                    AND (f / n - b) / sqrt(greatest(b * (1 - b), 1e-4) / n) >= 3.5 AS burst
          FROM (SELECT *, sum(f) OVER merchant / sum(n) OVER merchant AS b
                FROM passes WINDOW merchant AS (PARTITION BY merchant_id)))
    QUALIFY bool_or(burst) OVER (PARTITION BY merchant_id) AND NOT burst
)
SELECT merchant_id, arg_min(f / n, pass) AS raw_rate, arg_max(f / n, pass) AS clean_rate,
       max(kept) - min(kept) AS removed_windows, (max(n) - min(n))::BIGINT AS removed_txns,
       max(pass)::BIGINT AS rounds
FROM (SELECT merchant_id, pass, count(*) AS kept, sum(n) AS n, sum(f) AS f FROM passes GROUP BY ALL)
GROUP BY 1
"""
