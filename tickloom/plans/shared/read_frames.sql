-- Feed frames with their tick columns and the stage at which each ends.
SELECT *, {{event_id}} AS event_id,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN ts IS NULL THEN 'time'
            WHEN {{json_blank price}} THEN 'heartbeat'
            WHEN {{is_symbol symbol}} AND price >= 0 AND ({{json_blank volume}} OR volume >= 0)
                 AND ({{json_blank bid}} OR bid >= 0) AND ({{json_blank ask}} OR ask >= 0) THEN 'tick'
            ELSE 'schema' END AS stage
FROM (
    SELECT *, if({{json_blank id}} OR {{json_text id}} = '', {{json_text symbol}}, {{json_text id}}) AS symbol,
           CASE WHEN json_type(doc, '$.time') IS NULL THEN 0
                WHEN {{json_number time}} >= 0 OR regexp_full_match({{json_text time}}, '\d+(\.\d+)?')
                THEN try_cast(doc ->> '$.time' AS DECIMAL(28, 9)) END AS millis,
           make_timestamptz(round(if(millis < 253402300800000, millis, NULL) * 1000)::BIGINT) AS ts,
           {{json_number price}} AS price, {{json_number volume}} AS volume,
           {{json_number bid}} AS bid, {{json_number ask}} AS ask
    FROM {{parsed feed_messages}}
)
