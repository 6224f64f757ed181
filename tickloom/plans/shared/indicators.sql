-- Every indicator at every trusted bar but a series' first, each folded afresh from its window.
SELECT symbol, bar_interval, ts, source, close, recency, len(closes) AS bar_count,
       if(p > 0, (close - p) / p, NULL) AS context_return,
       if(p = 0, 0, (close - p) / p) AS return_1,
       (close - closes[-6]) / nullif(closes[-6], 0) AS return_5,
       CASE WHEN p <= 0 THEN 0 WHEN close = 0 THEN '-inf'::DOUBLE WHEN close < 0 THEN 'nan'::DOUBLE
            ELSE ln(close / p) END AS log_return_1,
       abs(close - open) AS candle_body,
       high - greatest(open, close) AS upper_wick,
       least(open, close) - low AS lower_wick,
       {{ema 9}} AS ema_9,
       {{ema 21}} AS ema_21,
       if({{wilder losses}} = 0, 100, 100 - 100 / (1 + {{wilder gains}} / {{wilder losses}})) AS rsi_14,
       {{wilder ranges}} AS atr_14,
       list_stddev_pop(returns[-10:]) AS rolling_std_10,
       if(list_sum(volumes[-21:-2]) > 0, volume / list_avg(volumes[-21:-2]), NULL) AS relative_volume,
       if(list_sum(volumes) > 0, list_sum(turnovers) / list_sum(volumes), NULL) AS vwap
FROM (
    SELECT *, list(close) OVER bars AS closes, list(volume) OVER bars AS volumes,
           list((high + low + close) / 3 * volume) OVER bars AS turnovers,
           list(greatest(close - p, 0)) FILTER (place > 1) OVER steps AS gains,
           list(greatest(p - close, 0)) FILTER (place > 1) OVER steps AS losses,
           list(greatest(high - low, abs(high - p), abs(low - p))) FILTER (place > 1) OVER steps AS ranges,
           list((close - p) / nullif(p, 0)) OVER steps AS returns
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, bar_interval ORDER BY ts) AS p FROM {{trusted_bars}})
    WINDOW bars AS (PARTITION BY symbol, bar_interval ORDER BY ts ROWS 49 PRECEDING),
           steps AS (PARTITION BY symbol, bar_interval ORDER BY ts ROWS 48 PRECEDING)
)
WHERE place > 1
