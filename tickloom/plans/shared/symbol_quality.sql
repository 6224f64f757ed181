SELECT symbol, count(ts) AS candle_count, candle_count >= 1 AS complete, count(ts) - count(DISTINCT ts) AS duplicates,
       max(ts) AS latest_ts, round((epoch_us({{now}}) - epoch_us(latest_ts)) / 600000) / 100 AS age_minutes,
       coalesce(latest_ts >= {{now}} - INTERVAL 10 MINUTE, false) AS fresh,
       count(*) FILTER {{is_unsound}} AS invalid_count,
       coalesce(array_to_string((list(event_id ORDER BY ts DESC) FILTER {{is_unsound}})[:10], ','), '') AS invalid_ids,
       complete AND fresh AND duplicates = 0 AND invalid_count = 0 AS all_passed
FROM {{watched_symbols}} LEFT JOIN (SELECT * FROM {{trusted_minutes}} WHERE recency <= 100) USING (symbol)
GROUP BY symbol
