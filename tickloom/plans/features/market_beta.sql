WITH bars AS (SELECT * FROM {{trusted_minutes}} WHERE close > 0),
moves AS (
    SELECT b.symbol, b.ts, (b.close - p.close) / p.close AS y
    FROM bars b JOIN bars p ON p.symbol = b.symbol AND p.ts = b.ts - INTERVAL 1 MINUTE
)
SELECT symbol, count(*) AS pair_count, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
       if(count(DISTINCT y) > 1, pow(corr(y, x), 2), NULL) AS r_squared
FROM moves JOIN (SELECT ts, y AS x FROM moves WHERE symbol = 'SPY') USING (ts)
GROUP BY symbol
HAVING pair_count >= 20 AND count(DISTINCT x) > 1
