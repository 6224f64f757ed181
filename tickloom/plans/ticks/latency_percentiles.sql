SELECT if(grouping(t.symbol) = 1, 'all', 'symbol') AS scope, coalesce(t.symbol, '') AS symbol, count(*) AS tick_count,
       quantile_cont({{latency}}, 0.5::DOUBLE) AS p50_seconds, quantile_cont({{latency}}, 0.95::DOUBLE) AS p95_seconds,
       max({{latency}}) AS max_seconds, p95_seconds <= 5 AS passed
FROM market_ticks t
GROUP BY ROLLUP (t.symbol)
HAVING tick_count > 0
