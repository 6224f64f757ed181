SELECT symbol, max(ts) AS last_ts, last(price ORDER BY ts, ingestion_timestamp, price) AS last_price,
    count(ts) AS tick_count,
       (epoch_us({{now}}) - epoch_us(last_ts)) / 1e6 AS age_seconds, coalesce(age_seconds <= 120, false) AS fresh
FROM {{watched_symbols}} LEFT JOIN market_ticks USING (symbol)
GROUP BY symbol
