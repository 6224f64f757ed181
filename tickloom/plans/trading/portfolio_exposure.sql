WITH snapshots AS (
    SELECT *, date_trunc('minute', updated_at) AS valid_from,
           lead(valid_from, 1, 'infinity') OVER (PARTITION BY symbol ORDER BY updated_at, ingest_seq) AS valid_until
    FROM market_positions
)
SELECT minute_start, count(*) FILTER (quantity <> 0) AS open_positions,
       sum(if(quantity > 0, quantity * current_price, 0)) AS long_exposure,
       sum(if(quantity < 0, -quantity * current_price, 0)) AS short_exposure,
       long_exposure + short_exposure AS gross_exposure, long_exposure - short_exposure AS net_exposure
FROM (SELECT DISTINCT valid_from AS minute_start FROM snapshots)
JOIN snapshots ON valid_from <= minute_start AND minute_start < valid_until
GROUP BY minute_start
