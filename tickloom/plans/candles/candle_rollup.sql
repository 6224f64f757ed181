SELECT symbol, bar_interval, {{bar_start m.ts}} AS ts, arg_min(open, m.ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, m.ts) AS close, sum(volume) AS volume, count(*) AS minute_count
FROM (SELECT * EXCLUDE (bar_interval), unnest(['5m', '15m', '30m', '1h', '1d']) AS bar_interval
    FROM {{trusted_minutes}}) m
GROUP BY 1, 2, 3
