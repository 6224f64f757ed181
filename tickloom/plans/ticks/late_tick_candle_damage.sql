WITH judged AS (
    SELECT *, date_trunc('minute', ts) AS bar_start,
           coalesce(bar_start + INTERVAL 70 SECOND <= max(ts) OVER (
               ORDER BY epoch_us(ingestion_timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   false) AS dropped
    FROM market_ticks
),
bars AS (
    SELECT symbol, bar_start, count(*) FILTER (dropped) AS dropped_ticks, count(*) FILTER (NOT dropped) AS kept_ticks,
           coalesce(sum(volume) FILTER (dropped), 0) AS lost_volume,
           list(price ORDER BY ts, ingestion_timestamp, price) AS whole,
           list(price ORDER BY ts, ingestion_timestamp, price) FILTER (NOT dropped) AS kept
    FROM judged GROUP BY symbol, bar_start
)
SELECT symbol, bar_start AS ts, dropped_ticks, kept_ticks, lost_volume,
       CASE WHEN kept_ticks = 0 THEN 'lost'
            WHEN [kept[1], list_max(kept), list_min(kept), kept[-1]] <> [whole[1], list_max(whole), list_min(whole),
                whole[-1]] THEN 'prices'
            ELSE 'no_price_change' END AS damage
FROM bars
WHERE dropped_ticks > 0
