WITH judged AS (
    SELECT symbol, date_trunc('minute', ts) AS bar_start, unnest([0, 5, 10, 30, 60, 300, 3600]) AS lateness_seconds,
           max(ts) OVER (ORDER BY epoch_us(ingestion_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING
               AND 1 PRECEDING) AS newest_seen
    FROM market_ticks
)
SELECT lateness_seconds, count(*) AS tick_count, count(*) FILTER (dropped) AS dropped_ticks,
       count(DISTINCT (symbol, bar_start)) FILTER (dropped) AS affected_candles,
           dropped_ticks / tick_count AS dropped_share
FROM (SELECT *, bar_start + to_seconds(60 + lateness_seconds) <= newest_seen AS dropped FROM judged)
GROUP BY lateness_seconds
