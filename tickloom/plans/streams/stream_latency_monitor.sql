SELECT symbol, date_trunc('minute', ingestion_timestamp) - to_minutes(back) AS window_start, count(*) AS tick_count,
       count(*) FILTER ({{latency}} > 5) AS slow_ticks, max({{latency}}) AS max_seconds,
           20 * slow_ticks > tick_count AS breached
FROM (SELECT *, unnest(range(5)) AS back FROM market_ticks)
GROUP BY 1, 2
