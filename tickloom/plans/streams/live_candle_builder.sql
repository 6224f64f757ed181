WITH ticks AS {{priced_ticks}}
SELECT * EXCLUDE (tick_count) FROM {{tick_candles message_id}}
WHERE bar_interval IN ('1m', '5m')
  AND ts + to_microseconds({{interval_micros}}) <= (SELECT max(ts) FROM ticks) - INTERVAL 10 SECOND
