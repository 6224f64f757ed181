SELECT symbol, bar_interval, ts, source, event_id,
       concat_ws(',', if(low > open, 'low_above_open', NULL), if(low > close, 'low_above_close', NULL),
                 if(high < open, 'high_below_open', NULL), if(high < close, 'high_below_close', NULL),
                 if(volume < 0, 'negative_volume', NULL)) AS violations,
       len(string_split(violations, ','))::INT AS violation_count
FROM {{current_candles}}
WHERE {{is_unsound}}
