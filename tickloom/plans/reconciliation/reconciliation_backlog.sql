SELECT symbol, bar_interval, ts::DATE AS bar_date,
       count(DISTINCT ts) FILTER (r.created_at IS NULL) AS never_reconciled,
       count(DISTINCT ts) FILTER (r.created_at IS NOT NULL) AS outdated,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM market_candles c
LEFT JOIN (SELECT * FROM {{current_candles}} WHERE source = 'reconciled') r USING (symbol, bar_interval, ts)
WHERE bar_interval IN ('1m', '5m') AND c.source IN ('yahoo_finance', 'spark_streaming')
  AND (r.created_at IS NULL OR r.created_at < c.created_at)
GROUP BY 1, 2, 3
