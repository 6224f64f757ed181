SELECT message_id, doc IS NOT NULL AS well_formed, {{json_text event_id}} AS event_id, {{json_text symbol}} AS symbol,
       {{json_time timestamp}} AS ts, {{json_time ingestion_timestamp}} AS ingestion_timestamp,
       {{json_number price}} AS price, {{json_number volume}} AS volume, {{json_number bid}} AS bid,
       {{json_number ask}} AS ask, {{json_text source}} AS source
FROM {{parsed topic_messages}}
WHERE topic = 'market.ticks'
