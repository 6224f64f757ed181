SELECT symbol, max(ts) AS last_ts, arg_max(price, place) AS last_price,
       arg_max(t.bid, place) FILTER (quoted) AS bid, arg_max(t.ask, place) FILTER (quoted) AS ask,
       arg_min(price, place) FILTER (today) AS day_open, max(price) FILTER (today) AS day_high,
       min(price) FILTER (today) AS day_low, coalesce(sum(volume) FILTER (today), 0) AS day_volume,
       arg_max(price, place) FILTER (NOT today) AS previous_close,
       (last_price - previous_close) / nullif(previous_close, 0) AS day_return
FROM (
    SELECT *, bid IS NOT NULL AND ask IS NOT NULL AS quoted, ts::DATE = max(ts::DATE)
        OVER (PARTITION BY symbol) AS today,
           row_number() OVER (ORDER BY ts, ingestion_timestamp, price, bid NULLS FIRST, ask NULLS FIRST) AS place
    FROM market_ticks
) t
GROUP BY symbol
