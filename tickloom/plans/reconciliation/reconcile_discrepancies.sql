WITH cells AS (UNPIVOT {{current_candles}} ON open, high, low, close, volume INTO NAME field_name VALUE amount)
SELECT symbol, bar_interval, ts, field_name, a.amount AS official_value, b.amount AS calculated_value,
       b.amount - a.amount AS difference,
       if(field_name = 'volume', 5e-2 * greatest(abs(a.amount), abs(b.amount), 1), 1e-2 + 1e-9) AS allowed
FROM cells a JOIN cells b USING (symbol, bar_interval, ts, field_name)
WHERE a.source = 'yahoo_finance' AND b.source = 'spark_streaming' AND abs(difference) > allowed
