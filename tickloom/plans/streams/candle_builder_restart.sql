WITH logged AS (
    SELECT t.*, published_at < '2026-11-03 19:55:15+00' AS in_first_run
        FROM {{priced_ticks}} t JOIN topic_messages USING (message_id)
),
closed AS (
    SELECT coalesce(max(ts) FILTER (in_first_run) - INTERVAL 70 SECOND, '-infinity') AS by_first_run,
           max(ts) - INTERVAL 70 SECOND AS by_second_run
    FROM logged
),
ticks AS (SELECT * FROM logged WHERE in_first_run OR date_trunc('minute', ts) > (SELECT by_first_run FROM closed))
SELECT symbol, ts, open, high, low, close, volume, tick_count,
    if(ts <= (SELECT by_first_run FROM closed), 1, 2) AS run_number
FROM {{tick_candles message_id}}
WHERE bar_interval = '1m' AND ts <= (SELECT by_second_run FROM closed)
