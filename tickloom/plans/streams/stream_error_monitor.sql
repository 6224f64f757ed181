SELECT date_trunc('hour', published_at) AS hour_start, coalesce({{json_text reason}}, 'unreadable') AS reason,
       count(*) AS message_count, min(published_at) AS first_seen, max(published_at) AS last_seen,
           min(message_id) AS example_id
FROM {{parsed topic_messages}}
WHERE topic = 'market.errors'
GROUP BY 1, 2
