SELECT symbol, ts::DATE AS tick_date, ts::DATE < {{now}}::DATE AS closed, count(*) AS tick_count, min(ts) AS first_ts,
       max(ts) AS last_ts, sum(price) AS price_sum, coalesce(sum(volume), 0) AS volume_sum,
       count(DISTINCT date_trunc('hour', ingestion_timestamp)) AS files_before,
       if(closed, 1, files_before) AS files_after
FROM market_ticks
GROUP BY symbol, ts::DATE
