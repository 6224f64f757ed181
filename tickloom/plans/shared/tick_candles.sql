-- Candles of all intervals from a relation named ticks; ticks at one time are ordered by $1.
SELECT {{event_id}} AS event_id, * EXCLUDE (tick_count), 'spark_streaming' AS source, tick_count
FROM (
    SELECT symbol, bar_interval, {{bar_start t.ts}} AS ts,
           first(price ORDER BY t.ts, $1) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY t.ts, $1) AS close, coalesce(sum(volume), 0) AS volume, count(*) AS tick_count
    FROM (SELECT *, unnest(['1m', '5m', '15m', '30m', '1h', '1d']) AS bar_interval FROM ticks) t
    GROUP BY 1, 2, 3
)
