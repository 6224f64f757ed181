WITH ticks AS (SELECT * FROM market_ticks),
stored AS (SELECT * FROM {{current_candles}} WHERE source = 'spark_streaming')
SELECT symbol, bar_interval, ts::DATE AS bar_date,
       count(*) FILTER {{sides_agree}} AS agreeing, count(*) FILTER (NOT {{sides_agree}}) AS differing,
       count(*) FILTER (b.open IS NULL) AS replay_only, count(*) FILTER (a.open IS NULL) AS stored_only,
       agreeing / nullif(count(b.open), 0) AS reproduced_share
FROM {{tick_candles ingestion_timestamp, price}} a FULL JOIN stored b USING (symbol, bar_interval, ts)
WHERE bar_interval IN ('1m', '5m')
GROUP BY 1, 2, 3
