WITH ticks AS (SELECT * FROM {{read_frames}} WHERE stage = 'tick'),
calculated AS {{tick_candles message_id}},
official AS {{official_bars}}
SELECT * EXCLUDE (event_id) FROM {{reconciled_sides}}
