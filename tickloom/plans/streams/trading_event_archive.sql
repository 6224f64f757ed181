WITH kept AS (
    SELECT message_id, 'order' AS kind, doc, {{json_time timestamp}} AS ts FROM {{validated order}} WHERE strictly_valid
    UNION ALL
    SELECT message_id, 'trade', doc, {{json_time timestamp}} FROM {{validated trade}} WHERE strictly_valid
    UNION ALL
    SELECT * FROM (
        SELECT message_id, 'position', doc, {{json_time updated_at}} AS ts FROM {{validated position}}
        WHERE strictly_valid
    )
    QUALIFY row_number() OVER (PARTITION BY {{json_text symbol}} ORDER BY ts DESC, message_id DESC) = 1
)
SELECT message_id, kind, {{json_text symbol}} AS symbol, ts, {{json_number quantity}} AS quantity,
       {{json_text order_id}} AS order_id, {{json_text trade_id}} AS trade_id, {{json_text side}} AS side,
       {{json_text order_type}} AS order_type, {{json_number limit_price}} AS limit_price,
       {{json_text status}} AS status, if(kind = 'order', coalesce({{json_text strategy}}, ''), NULL) AS strategy,
       {{json_number price}} AS price, {{json_number commission}} AS commission,
       {{json_number average_entry_price}} AS average_entry_price, {{json_number current_price}} AS current_price,
       {{json_number unrealized_pnl}} AS unrealized_pnl
FROM kept
