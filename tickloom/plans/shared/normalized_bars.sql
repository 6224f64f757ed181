SELECT bar_id, {{event_id}} AS event_id, * EXCLUDE (bar_id),
       coalesce(ts IS NOT NULL AND {{is_symbol symbol}} AND bar_interval IN ('1m', '5m', '15m', '30m', '1h', '1d')
                AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0, false) AS valid
FROM (
    SELECT bar_id, symbol, bar_interval, {{read_time bar_time}} AS ts,
           if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
           if(isfinite(volume), volume, NULL) AS volume, 'yahoo_finance' AS source, fetched_at AS created_at
    FROM fetched_bars
)
