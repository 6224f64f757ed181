SELECT message_id, received_at AS rejected_at, stage,
       CASE stage
           WHEN 'malformed' THEN 'the frame is not one strict JSON object'
           WHEN 'time' THEN 'time is not epoch milliseconds between 1970 and 9999'
           ELSE 'the tick schema is broken by ' || concat_ws(', ',
               if({{is_symbol symbol}}, NULL, 'symbol'),
               if(price >= 0, NULL, 'price'),
               if({{json_blank volume}} OR volume >= 0, NULL, 'volume'),
               if({{json_blank bid}} OR bid >= 0, NULL, 'bid'),
               if({{json_blank ask}} OR ask >= 0, NULL, 'ask'))
       END AS reason,
       payload AS original
FROM {{read_frames}}
WHERE stage NOT IN ('tick', 'heartbeat')
