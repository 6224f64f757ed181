WITH versions AS (SELECT *, ts::DATE AS session_date FROM market_candles WHERE bar_interval IN ('1m', '5m')),
bars AS (
    SELECT ts::DATE AS session_date, bar_interval, bool_or(source = 'yahoo_finance') AS raw,
           bool_or(source = 'spark_streaming') AS calculated, bool_or(source = 'reconciled') AS reconciled,
           count(*) FILTER ({{is_unsound}}) AS unsound
    FROM {{current_candles}} GROUP BY symbol, bar_interval, ts
),
tied AS (
    SELECT session_date, bar_interval
    FROM (
        SELECT * FROM versions QUALIFY created_at = max(created_at) OVER (PARTITION BY symbol, bar_interval, ts, source)
    )
    GROUP BY session_date, symbol, bar_interval, ts, source HAVING count(DISTINCT (open, high, low, close, volume)) > 1
),
latencies AS (
    SELECT ts::DATE AS session_date, count(*) AS ticks, quantile_cont({{latency}}, 0.5::DOUBLE) AS p50,
           quantile_cont({{latency}}, 0.95::DOUBLE) AS p95, max({{latency}}) AS slowest
    FROM market_ticks GROUP BY ALL
),
sessions AS (
    SELECT session_date, unnest(['1m', '5m']) AS bar_interval
    FROM (SELECT session_date FROM versions UNION SELECT session_date FROM latencies)
),
figures AS (
    SELECT session_date, bar_interval, count(*) FILTER (raw) AS raw_candles,
           count(*) FILTER (calculated) AS calculated_candles, count(*) FILTER (reconciled) AS reconciled_candles,
           count(*) FILTER (raw AND reconciled) / nullif(raw_candles, 0) AS coverage,
           count(*) FILTER (calculated AND NOT reconciled) AS unchecked,
           coalesce(sum(unsound), 0)::BIGINT AS violations,
           coalesce(max(ties), 0) AS ambiguous, coalesce(max(ticks), 0) AS tick_count, max(p50) AS p50_seconds,
           max(p95) AS p95_seconds, max(slowest) AS max_seconds
    FROM sessions
    LEFT JOIN bars USING (session_date, bar_interval)
    LEFT JOIN (SELECT *, count(*) AS ties FROM tied GROUP BY ALL) USING (session_date, bar_interval)
    LEFT JOIN latencies USING (session_date)
    GROUP BY session_date, bar_interval
)
SELECT *, (calculated_candles > 0 AND coverage >= 0.99 AND p95_seconds <= 5 AND unchecked + violations + ambiguous = 0)
          IS TRUE AS passed
FROM figures
