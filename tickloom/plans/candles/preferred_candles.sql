SELECT event_id, symbol, bar_interval, ts, open, high, low, close, volume, source, recency::INT AS recency,
       source = 'yahoo_finance' AS fallback
FROM {{trusted_bars}}
WHERE recency <= 50
