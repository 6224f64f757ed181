SELECT symbol, bar_interval,
       count(DISTINCT ts) FILTER (source = 'reconciled') AS reconciled_candles,
       count(DISTINCT ts) FILTER (source = 'yahoo_finance') AS raw_candles,
       CASE WHEN reconciled_candles > 0 THEN 'reconciled' WHEN raw_candles > 0
           THEN 'yahoo_finance' END AS chosen_source,
       coalesce(chosen_source = 'yahoo_finance', false) AS fallback,
       coalesce(max(last_reconciled), max(ts) FILTER (source = 'yahoo_finance')) AS latest_ts,
       count(DISTINCT ts) FILTER (source = 'yahoo_finance' AND ts > last_reconciled) AS hidden_newer
FROM (
    SELECT *, max(ts) FILTER (source = 'reconciled') OVER (PARTITION BY symbol, bar_interval) AS last_reconciled
    FROM market_candles
)
GROUP BY 1, 2
