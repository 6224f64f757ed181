SELECT * EXCLUDE (message_id, well_formed),
    'raw/ticks/symbol=' || symbol || strftime(ts, '/year=%Y/month=%m/day=%d') AS folder
FROM {{decoded_ticks}}
SEMI JOIN (
    SELECT message_id FROM {{parsed topic_messages}}
    WHERE ({{json_blank volume}} OR {{json_number volume}} >= 0) AND ({{json_blank bid}} OR {{json_number bid}} >= 0)
      AND ({{json_blank ask}} OR {{json_number ask}} >= 0)
) USING (message_id)
WHERE event_id <> '' AND source <> '' AND {{is_symbol symbol}} AND price >= 0 AND ts IS NOT NULL
    AND ingestion_timestamp IS NOT NULL
