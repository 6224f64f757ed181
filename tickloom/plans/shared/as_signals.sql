-- The valid signals of strategy $1 in a relation named decided, which has each bar's signal and move.
SELECT symbol, ts + INTERVAL 1 MINUTE AS ts, '$1' AS strategy, signal, close AS price,
       abs(move) / (abs(move) + 1e-3 * abs(close)) AS confidence
FROM decided
WHERE signal IS NOT NULL AND close >= 0 AND {{is_symbol symbol}}
