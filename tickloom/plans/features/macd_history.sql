WITH RECURSIVE bars AS MATERIALIZED {{trusted_bars}},
averages AS (
    SELECT symbol, bar_interval, ts, place, close AS fast, close AS slow, 0::DOUBLE AS signal_line FROM bars
        WHERE place = 1
    UNION ALL
    SELECT b.symbol, b.bar_interval, b.ts, b.place,
           fast + (close - fast) * 2 / 13 AS next_fast, slow + (close - slow) * 2 / 27 AS next_slow,
           signal_line + (next_fast - next_slow - signal_line) * 2 / 10
    FROM averages a JOIN bars b ON b.symbol = a.symbol AND b.bar_interval = a.bar_interval AND b.place = a.place + 1
)
SELECT symbol, bar_interval, ts, fast - slow AS macd, signal_line, macd - signal_line AS histogram FROM averages
    WHERE place >= 26
