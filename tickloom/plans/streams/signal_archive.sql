SELECT {{json_text event_id}} AS event_id, {{json_text symbol}} AS symbol, {{json_time timestamp}} AS ts,
       {{json_text strategy}} AS strategy, {{json_text signal}} AS signal, {{json_number confidence}} AS confidence,
       {{json_number price}} AS price, published_at AS created_at
FROM {{validated signal}}
WHERE strictly_valid
